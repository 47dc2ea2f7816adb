-- include: _training_table
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, falpha_co, tm_alpha, day_alpha, mtr_alpha_mean, mtr_alpha_max, alpha_level FROM ap
