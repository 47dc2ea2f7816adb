-- include: _common
SELECT thing_cd, mtr_no, atp_val, avg(dcr_estn_scr) AS ext_apt_scr, count(*) AS n_rows
FROM obs WHERE mtr_no IS NOT NULL AND atp_val IS NOT NULL GROUP BY thing_cd, mtr_no, atp_val
