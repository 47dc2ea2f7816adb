-- include: _training_table
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, dcr_estn_scr, ext_apt_scr, ext_mtr_scr, ext_hd_scr, ext_tm_scr, ext_day_scr, beta_level FROM bp
