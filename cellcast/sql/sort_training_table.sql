-- include: _training_table
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, beta_level, alpha_level,
       rank() OVER (PARTITION BY thing_cd ORDER BY stdr_de ASC NULLS LAST, stdr_tm ASC NULLS LAST, mtr_no ASC NULLS LAST) AS pos
FROM tt
