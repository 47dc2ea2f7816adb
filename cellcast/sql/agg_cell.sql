-- include: _common
SELECT thing_cd, mtr_no, avg(dcr_estn_scr) AS ext_mtr_scr, CAST(max(falpha_co) AS DOUBLE) AS mtr_alpha_max, avg(falpha_co) AS mtr_alpha_mean, count(*) AS n_rows
FROM obs WHERE mtr_no IS NOT NULL GROUP BY thing_cd, mtr_no
