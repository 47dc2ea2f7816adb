WITH d AS (SELECT DISTINCT * FROM grid_observations),
keyed AS (
    SELECT * FROM d WHERE thing_cd IS NOT NULL AND mtr_no IS NOT NULL AND stdr_de IS NOT NULL AND stdr_tm IS NOT NULL
),
latest AS (
    SELECT *, max(load_ts) OVER (PARTITION BY thing_cd, mtr_no, stdr_de, stdr_tm) AS latest_ts FROM keyed
)
SELECT thing_cd, thing_nm, admd_cd, mtr_no, stdr_de, stdr_tm, day_nm, hd_val, atp_val, dcr_estn_scr, falpha_co, load_ts
FROM latest WHERE load_ts = latest_ts
UNION ALL
SELECT * FROM d WHERE thing_cd IS NULL OR mtr_no IS NULL OR stdr_de IS NULL OR stdr_tm IS NULL
