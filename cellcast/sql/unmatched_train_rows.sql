-- include: _training_table
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, 'beta' AS target FROM beta_all WHERE beta_level IS NULL
UNION ALL
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, 'alpha' AS target FROM alpha_all WHERE alpha_level IS NULL
