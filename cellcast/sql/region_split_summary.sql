-- include: _common
, cell_sides AS (
    SELECT thing_cd, mtr_no, max(CASE WHEN side = 'history' THEN 1 ELSE 0 END) AS has_hist,
           max(CASE WHEN side = 'train' THEN 1 ELSE 0 END) AS has_train
    FROM sides WHERE mtr_no IS NOT NULL GROUP BY thing_cd, mtr_no
)
SELECT s.thing_cd, s.split_de,
       (SELECT count(*) FROM sides x WHERE x.thing_cd = s.thing_cd AND x.side = 'history') AS history_rows,
       (SELECT count(*) FROM sides x WHERE x.thing_cd = s.thing_cd AND x.side = 'train') AS train_rows,
       (SELECT count(*) FROM cell_sides c WHERE c.thing_cd = s.thing_cd AND c.has_train = 1) AS train_cells,
       (SELECT count(*) FROM cell_sides c WHERE c.thing_cd = s.thing_cd AND c.has_train = 1 AND c.has_hist = 0) AS cold_cells
FROM splits s
