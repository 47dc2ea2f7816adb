-- include: _training_table
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, 'beta' AS target,
       [CAST(ext_apt_scr AS DOUBLE), ext_mtr_scr, ext_hd_scr, ext_tm_scr, ext_day_scr] AS features,
       CAST(dcr_estn_scr AS DOUBLE) AS label
FROM tt
UNION ALL
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, 'alpha' AS target,
       [CAST(mtr_alpha_max AS DOUBLE), mtr_alpha_mean, tm_alpha, day_alpha] AS features,
       CAST(falpha_co AS DOUBLE) AS label
FROM tt WHERE alpha_level IS NOT NULL
