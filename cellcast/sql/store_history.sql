WITH slots AS (
    SELECT DISTINCT * FROM grid_observations
    WHERE thing_cd IS NOT NULL AND mtr_no IS NOT NULL AND stdr_de IS NOT NULL AND stdr_tm IS NOT NULL
),
numbered AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY thing_cd, mtr_no, stdr_de, stdr_tm ORDER BY load_ts) AS INTEGER) AS version
    FROM slots
),
times AS (SELECT DISTINCT thing_cd, mtr_no, stdr_de, stdr_tm, version, load_ts AS replaced_ts FROM numbered)
SELECT n.*, t.replaced_ts,
       CASE WHEN n.version > 1 THEN NOT EXISTS (
           SELECT 1 FROM numbered p
           WHERE p.thing_cd = n.thing_cd AND p.mtr_no = n.mtr_no AND p.stdr_de = n.stdr_de AND p.stdr_tm = n.stdr_tm
             AND p.version = n.version - 1
             AND p.thing_nm IS NOT DISTINCT FROM n.thing_nm AND p.admd_cd IS NOT DISTINCT FROM n.admd_cd
             AND p.day_nm IS NOT DISTINCT FROM n.day_nm AND p.hd_val IS NOT DISTINCT FROM n.hd_val
             AND p.atp_val IS NOT DISTINCT FROM n.atp_val AND p.dcr_estn_scr IS NOT DISTINCT FROM n.dcr_estn_scr
             AND p.falpha_co IS NOT DISTINCT FROM n.falpha_co) END AS corrected
FROM numbered n
LEFT JOIN times t
  ON t.thing_cd = n.thing_cd AND t.mtr_no = n.mtr_no AND t.stdr_de = n.stdr_de AND t.stdr_tm = n.stdr_tm
 AND t.version = n.version + 1
