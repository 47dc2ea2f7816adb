-- include: _common
SELECT thing_cd, mtr_no, stdr_tm, avg(dcr_estn_scr) AS ext_tm_scr, avg(falpha_co) AS tm_alpha, count(*) AS n_rows
FROM obs WHERE mtr_no IS NOT NULL AND stdr_tm IS NOT NULL GROUP BY thing_cd, mtr_no, stdr_tm
