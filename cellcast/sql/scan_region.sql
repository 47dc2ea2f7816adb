SELECT thing_cd, thing_nm, admd_cd, mtr_no, stdr_de, stdr_tm, day_nm,
       CASE WHEN isnan(hd_val) THEN NULL ELSE hd_val END AS hd_val,
       atp_val, dcr_estn_scr, falpha_co, load_ts
FROM grid_observations
WHERE thing_cd IN (SELECT thing_cd FROM regions WHERE in_run)
  AND regexp_full_match(stdr_de, '[0-9]{8}') AND strftime(try_strptime(stdr_de, '%Y%m%d'), '%Y%m%d') = stdr_de
  AND stdr_de BETWEEN strftime(DATE '2026-01-01' - INTERVAL 365 DAY, '%Y%m%d')
                  AND strftime(DATE '2026-01-01' - INTERVAL 1 DAY, '%Y%m%d')
