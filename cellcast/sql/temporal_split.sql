-- include: _common
SELECT thing_cd, thing_nm, admd_cd, mtr_no, stdr_de, stdr_tm, day_nm, hd_val, atp_val, dcr_estn_scr, falpha_co, load_ts, split_de, side FROM sides
