SELECT thing_cd, thing_nm, admd_cd, mtr_no, stdr_de, stdr_tm, day_nm,
       CASE WHEN hd_val IS NULL OR isnan(hd_val) THEN -1 ELSE hd_val END AS hd_val,
       CASE WHEN atp_val IS NULL OR isnan(atp_val) THEN -1 ELSE atp_val END AS atp_val,
       CASE WHEN dcr_estn_scr IS NULL OR isnan(dcr_estn_scr) THEN -1 ELSE dcr_estn_scr END AS dcr_estn_scr,
       coalesce(falpha_co, -1) AS falpha_co, load_ts
FROM grid_observations
