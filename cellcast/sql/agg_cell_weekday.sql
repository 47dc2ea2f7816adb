-- include: _common
SELECT thing_cd, mtr_no, day_nm, avg(dcr_estn_scr) AS ext_day_scr, avg(falpha_co) AS day_alpha, count(*) AS n_rows
FROM obs WHERE mtr_no IS NOT NULL AND day_nm IS NOT NULL GROUP BY thing_cd, mtr_no, day_nm
