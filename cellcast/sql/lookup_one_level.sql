-- include: _training_table
SELECT t.thing_cd, t.stdr_de, t.stdr_tm, t.mtr_no, t.admd_cd, t.day_nm, coalesce(t.dcr_estn_scr, -1) AS dcr_estn_scr,
       coalesce(l1.ext_apt_scr, -1) AS ext_apt_scr, coalesce(l1.ext_mtr_scr, -1) AS ext_mtr_scr, coalesce(l1.ext_hd_scr, -1) AS ext_hd_scr, coalesce(l1.ext_tm_scr, -1) AS ext_tm_scr, coalesce(l1.ext_day_scr, -1) AS ext_day_scr,
       coalesce(l1.ext_apt_scr, -1) <> -1 AS hit
FROM train t LEFT JOIN l1 ON t.thing_cd = l1.thing_cd AND t.mtr_no = l1.mtr_no
     AND t.stdr_tm = l1.stdr_tm AND t.day_nm = l1.day_nm
