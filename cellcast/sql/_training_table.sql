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
    FROM sides s
),
enr_hist AS (SELECT * FROM enr WHERE side = 'history'),
train AS (SELECT * FROM enr WHERE side = 'train'),
l1 AS (
    SELECT thing_cd, mtr_no, stdr_tm, day_nm, avg(ext_apt_scr) AS ext_apt_scr, avg(ext_mtr_scr) AS ext_mtr_scr, avg(ext_hd_scr) AS ext_hd_scr, avg(ext_tm_scr) AS ext_tm_scr, avg(ext_day_scr) AS ext_day_scr, avg(tm_alpha) AS tm_alpha, avg(day_alpha) AS day_alpha, avg(mtr_alpha_mean) AS mtr_alpha_mean, avg(mtr_alpha_max) AS mtr_alpha_max, count(*) AS n_rows
    FROM enr_hist WHERE mtr_no IS NOT NULL AND stdr_tm IS NOT NULL AND day_nm IS NOT NULL
    GROUP BY thing_cd, mtr_no, stdr_tm, day_nm
),
l2 AS (
    SELECT thing_cd, mtr_no, stdr_tm, avg(ext_apt_scr) AS ext_apt_scr, avg(ext_mtr_scr) AS ext_mtr_scr, avg(ext_hd_scr) AS ext_hd_scr, avg(ext_tm_scr) AS ext_tm_scr, avg(ext_day_scr) AS ext_day_scr, avg(tm_alpha) AS tm_alpha, avg(day_alpha) AS day_alpha, avg(mtr_alpha_mean) AS mtr_alpha_mean, avg(mtr_alpha_max) AS mtr_alpha_max, count(*) AS n_rows
    FROM enr_hist WHERE mtr_no IS NOT NULL AND stdr_tm IS NOT NULL
    GROUP BY thing_cd, mtr_no, stdr_tm
),
l3 AS (
    SELECT thing_cd, mtr_no, day_nm, avg(ext_apt_scr) AS ext_apt_scr, avg(ext_mtr_scr) AS ext_mtr_scr, avg(ext_hd_scr) AS ext_hd_scr, avg(ext_tm_scr) AS ext_tm_scr, avg(ext_day_scr) AS ext_day_scr, avg(tm_alpha) AS tm_alpha, avg(day_alpha) AS day_alpha, avg(mtr_alpha_mean) AS mtr_alpha_mean, avg(mtr_alpha_max) AS mtr_alpha_max, count(*) AS n_rows
    FROM enr_hist WHERE mtr_no IS NOT NULL AND day_nm IS NOT NULL
    GROUP BY thing_cd, mtr_no, day_nm
),
l4 AS (
    SELECT thing_cd, mtr_no, avg(ext_apt_scr) AS ext_apt_scr, avg(ext_mtr_scr) AS ext_mtr_scr, avg(ext_hd_scr) AS ext_hd_scr, avg(ext_tm_scr) AS ext_tm_scr, avg(ext_day_scr) AS ext_day_scr, avg(tm_alpha) AS tm_alpha, avg(day_alpha) AS day_alpha, avg(mtr_alpha_mean) AS mtr_alpha_mean, avg(mtr_alpha_max) AS mtr_alpha_max, count(*) AS n_rows
    FROM enr_hist WHERE mtr_no IS NOT NULL
    GROUP BY thing_cd, mtr_no
),
l5 AS (
    SELECT thing_cd, admd_cd, avg(ext_apt_scr) AS ext_apt_scr, avg(ext_mtr_scr) AS ext_mtr_scr, avg(ext_hd_scr) AS ext_hd_scr, avg(ext_tm_scr) AS ext_tm_scr, avg(ext_day_scr) AS ext_day_scr, avg(tm_alpha) AS tm_alpha, avg(day_alpha) AS day_alpha, avg(mtr_alpha_mean) AS mtr_alpha_mean, avg(mtr_alpha_max) AS mtr_alpha_max, count(*) AS n_rows
    FROM enr_hist WHERE admd_cd IS NOT NULL
    GROUP BY thing_cd, admd_cd
),
beta_all AS (
    SELECT t.thing_cd, t.stdr_de, t.stdr_tm, t.mtr_no, t.admd_cd, t.day_nm, coalesce(t.dcr_estn_scr, -1) AS dcr_estn_scr,
           coalesce(CASE WHEN coalesce(l1.ext_apt_scr, -1) <> -1 THEN l1.ext_apt_scr WHEN coalesce(l2.ext_apt_scr, -1) <> -1 THEN l2.ext_apt_scr WHEN coalesce(l3.ext_apt_scr, -1) <> -1 THEN l3.ext_apt_scr WHEN coalesce(l4.ext_apt_scr, -1) <> -1 THEN l4.ext_apt_scr WHEN coalesce(l5.ext_apt_scr, -1) <> -1 THEN l5.ext_apt_scr END, -1) AS ext_apt_scr, coalesce(CASE WHEN coalesce(l1.ext_apt_scr, -1) <> -1 THEN l1.ext_mtr_scr WHEN coalesce(l2.ext_apt_scr, -1) <> -1 THEN l2.ext_mtr_scr WHEN coalesce(l3.ext_apt_scr, -1) <> -1 THEN l3.ext_mtr_scr WHEN coalesce(l4.ext_apt_scr, -1) <> -1 THEN l4.ext_mtr_scr WHEN coalesce(l5.ext_apt_scr, -1) <> -1 THEN l5.ext_mtr_scr END, -1) AS ext_mtr_scr, coalesce(CASE WHEN coalesce(l1.ext_apt_scr, -1) <> -1 THEN l1.ext_hd_scr WHEN coalesce(l2.ext_apt_scr, -1) <> -1 THEN l2.ext_hd_scr WHEN coalesce(l3.ext_apt_scr, -1) <> -1 THEN l3.ext_hd_scr WHEN coalesce(l4.ext_apt_scr, -1) <> -1 THEN l4.ext_hd_scr WHEN coalesce(l5.ext_apt_scr, -1) <> -1 THEN l5.ext_hd_scr END, -1) AS ext_hd_scr, coalesce(CASE WHEN coalesce(l1.ext_apt_scr, -1) <> -1 THEN l1.ext_tm_scr WHEN coalesce(l2.ext_apt_scr, -1) <> -1 THEN l2.ext_tm_scr WHEN coalesce(l3.ext_apt_scr, -1) <> -1 THEN l3.ext_tm_scr WHEN coalesce(l4.ext_apt_scr, -1) <> -1 THEN l4.ext_tm_scr WHEN coalesce(l5.ext_apt_scr, -1) <> -1 THEN l5.ext_tm_scr END, -1) AS ext_tm_scr, coalesce(CASE WHEN coalesce(l1.ext_apt_scr, -1) <> -1 THEN l1.ext_day_scr WHEN coalesce(l2.ext_apt_scr, -1) <> -1 THEN l2.ext_day_scr WHEN coalesce(l3.ext_apt_scr, -1) <> -1 THEN l3.ext_day_scr WHEN coalesce(l4.ext_apt_scr, -1) <> -1 THEN l4.ext_day_scr WHEN coalesce(l5.ext_apt_scr, -1) <> -1 THEN l5.ext_day_scr END, -1) AS ext_day_scr, CASE WHEN coalesce(l1.ext_apt_scr, -1) <> -1 THEN 1 WHEN coalesce(l2.ext_apt_scr, -1) <> -1 THEN 2 WHEN coalesce(l3.ext_apt_scr, -1) <> -1 THEN 3 WHEN coalesce(l4.ext_apt_scr, -1) <> -1 THEN 4 WHEN coalesce(l5.ext_apt_scr, -1) <> -1 THEN 5 END AS beta_level
    FROM train t
        LEFT JOIN l1 ON t.thing_cd = l1.thing_cd AND t.mtr_no = l1.mtr_no AND t.stdr_tm = l1.stdr_tm AND t.day_nm = l1.day_nm
    LEFT JOIN l2 ON t.thing_cd = l2.thing_cd AND t.mtr_no = l2.mtr_no AND t.stdr_tm = l2.stdr_tm
    LEFT JOIN l3 ON t.thing_cd = l3.thing_cd AND t.mtr_no = l3.mtr_no AND t.day_nm = l3.day_nm
    LEFT JOIN l4 ON t.thing_cd = l4.thing_cd AND t.mtr_no = l4.mtr_no
    LEFT JOIN l5 ON t.thing_cd = l5.thing_cd AND t.admd_cd = l5.admd_cd
),
alpha_all AS (
    SELECT t.thing_cd, t.stdr_de, t.stdr_tm, t.mtr_no, t.admd_cd, t.day_nm, coalesce(t.falpha_co, -1) AS falpha_co,
           coalesce(CASE WHEN coalesce(l1.tm_alpha, -1) <> -1 THEN l1.tm_alpha WHEN coalesce(l2.tm_alpha, -1) <> -1 THEN l2.tm_alpha WHEN coalesce(l3.tm_alpha, -1) <> -1 THEN l3.tm_alpha WHEN coalesce(l4.tm_alpha, -1) <> -1 THEN l4.tm_alpha WHEN coalesce(l5.tm_alpha, -1) <> -1 THEN l5.tm_alpha END, -1) AS tm_alpha, coalesce(CASE WHEN coalesce(l1.tm_alpha, -1) <> -1 THEN l1.day_alpha WHEN coalesce(l2.tm_alpha, -1) <> -1 THEN l2.day_alpha WHEN coalesce(l3.tm_alpha, -1) <> -1 THEN l3.day_alpha WHEN coalesce(l4.tm_alpha, -1) <> -1 THEN l4.day_alpha WHEN coalesce(l5.tm_alpha, -1) <> -1 THEN l5.day_alpha END, -1) AS day_alpha, coalesce(CASE WHEN coalesce(l1.tm_alpha, -1) <> -1 THEN l1.mtr_alpha_mean WHEN coalesce(l2.tm_alpha, -1) <> -1 THEN l2.mtr_alpha_mean WHEN coalesce(l3.tm_alpha, -1) <> -1 THEN l3.mtr_alpha_mean WHEN coalesce(l4.tm_alpha, -1) <> -1 THEN l4.mtr_alpha_mean WHEN coalesce(l5.tm_alpha, -1) <> -1 THEN l5.mtr_alpha_mean END, -1) AS mtr_alpha_mean, coalesce(CASE WHEN coalesce(l1.tm_alpha, -1) <> -1 THEN l1.mtr_alpha_max WHEN coalesce(l2.tm_alpha, -1) <> -1 THEN l2.mtr_alpha_max WHEN coalesce(l3.tm_alpha, -1) <> -1 THEN l3.mtr_alpha_max WHEN coalesce(l4.tm_alpha, -1) <> -1 THEN l4.mtr_alpha_max WHEN coalesce(l5.tm_alpha, -1) <> -1 THEN l5.mtr_alpha_max END, -1) AS mtr_alpha_max, CASE WHEN coalesce(l1.tm_alpha, -1) <> -1 THEN 1 WHEN coalesce(l2.tm_alpha, -1) <> -1 THEN 2 WHEN coalesce(l3.tm_alpha, -1) <> -1 THEN 3 WHEN coalesce(l4.tm_alpha, -1) <> -1 THEN 4 WHEN coalesce(l5.tm_alpha, -1) <> -1 THEN 5 END AS alpha_level
    FROM train t
        LEFT JOIN l1 ON t.thing_cd = l1.thing_cd AND t.mtr_no = l1.mtr_no AND t.stdr_tm = l1.stdr_tm AND t.day_nm = l1.day_nm
    LEFT JOIN l2 ON t.thing_cd = l2.thing_cd AND t.mtr_no = l2.mtr_no AND t.stdr_tm = l2.stdr_tm
    LEFT JOIN l3 ON t.thing_cd = l3.thing_cd AND t.mtr_no = l3.mtr_no AND t.day_nm = l3.day_nm
    LEFT JOIN l4 ON t.thing_cd = l4.thing_cd AND t.mtr_no = l4.mtr_no
    LEFT JOIN l5 ON t.thing_cd = l5.thing_cd AND t.admd_cd = l5.admd_cd
),
bp AS (SELECT * FROM beta_all WHERE beta_level IS NOT NULL),
ap AS (SELECT * FROM alpha_all WHERE alpha_level IS NOT NULL),
tt AS (
    SELECT bp.thing_cd, bp.stdr_de, bp.stdr_tm, bp.mtr_no, bp.admd_cd, bp.day_nm, bp.dcr_estn_scr, bp.ext_apt_scr, bp.ext_mtr_scr, bp.ext_hd_scr, bp.ext_tm_scr, bp.ext_day_scr,
           ap.falpha_co, ap.tm_alpha, ap.day_alpha, ap.mtr_alpha_mean, ap.mtr_alpha_max, bp.beta_level, ap.alpha_level
    FROM bp LEFT JOIN ap ON bp.thing_cd IS NOT DISTINCT FROM ap.thing_cd AND bp.stdr_de IS NOT DISTINCT FROM ap.stdr_de AND bp.stdr_tm IS NOT DISTINCT FROM ap.stdr_tm AND bp.mtr_no IS NOT DISTINCT FROM ap.mtr_no AND bp.admd_cd IS NOT DISTINCT FROM ap.admd_cd AND bp.day_nm IS NOT DISTINCT FROM ap.day_nm
)
