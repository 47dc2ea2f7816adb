-- include: _common
SELECT thing_cd, min_de, max_de, split_de FROM splits
