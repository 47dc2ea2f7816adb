-- include: _common
, enr AS (
    SELECT s.*,
           CASE WHEN mtr_no IS NOT NULL AND stdr_tm IS NOT NULL THEN avg(dcr_estn_scr) OVER (PARTITION BY thing_cd, mtr_no, stdr_tm) END AS ext_tm_scr,
           CASE WHEN mtr_no IS NOT NULL AND stdr_tm IS NOT NULL THEN avg(falpha_co) OVER (PARTITION BY thing_cd, mtr_no, stdr_tm) END AS tm_alpha,
           CASE WHEN mtr_no IS NOT NULL AND day_nm IS NOT NULL THEN avg(dcr_estn_scr) OVER (PARTITION BY thing_cd, mtr_no, day_nm) END AS ext_day_scr,
           CASE WHEN mtr_no IS NOT NULL AND day_nm IS NOT NULL THEN avg(falpha_co) OVER (PARTITION BY thing_cd, mtr_no, day_nm) END AS day_alpha,
           CASE WHEN mtr_no IS NOT NULL AND hd_val IS NOT NULL THEN avg(dcr_estn_scr) OVER (PARTITION BY thing_cd, mtr_no, (hd_val + 0.0)) END AS ext_hd_scr,
           CASE WHEN mtr_no IS NOT NULL AND atp_val IS NOT NULL THEN avg(dcr_estn_scr) OVER (PARTITION BY thing_cd, mtr_no, (atp_val + 0.0)) END AS ext_apt_scr,
           CASE WHEN mtr_no IS NOT NULL THEN avg(dcr_estn_scr) OVER (PARTITION BY thing_cd, mtr_no) END AS ext_mtr_scr,
           CAST(CASE WHEN mtr_no IS NOT NULL THEN max(falpha_co) OVER (PARTITION BY thing_cd, mtr_no) END AS DOUBLE) AS mtr_alpha_max,
           CASE WHEN mtr_no IS NOT NULL THEN avg(falpha_co) OVER (PARTITION BY thing_cd, mtr_no) END AS mtr_alpha_mean
    FROM obs s
)
SELECT thing_cd, thing_nm, admd_cd, mtr_no, stdr_de, stdr_tm, day_nm, hd_val, atp_val, dcr_estn_scr, falpha_co, load_ts, ext_tm_scr, tm_alpha, ext_day_scr, day_alpha, ext_hd_scr, ext_apt_scr, ext_mtr_scr, mtr_alpha_max, mtr_alpha_mean, CASE WHEN mtr_alpha_max <> 0 THEN round_even((CAST(falpha_co AS DOUBLE) / mtr_alpha_max) * 100, 0) / 100 END AS alpha_rate
FROM enr
