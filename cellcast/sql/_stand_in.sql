-- include: _training_table
, folds5 AS (SELECT CAST(range AS INTEGER) AS k FROM range(5)),
beta_sides AS (
    SELECT tt.*, k AS foldNumber,
           CASE WHEN ('0x' || substr(md5(concat_ws(':', '2019', CAST(k AS VARCHAR), coalesce(CAST(thing_cd AS VARCHAR), ''), coalesce(CAST(stdr_de AS VARCHAR), ''), coalesce(CAST(stdr_tm AS VARCHAR), ''), coalesce(CAST(mtr_no AS VARCHAR), ''), coalesce(CAST(admd_cd AS VARCHAR), ''), coalesce(CAST(day_nm AS VARCHAR), ''))), 1, 8))::BIGINT < 0.2 * 4294967296 THEN 'test set' ELSE 'train set' END AS data_set
    FROM tt, folds5
),
alpha_sides AS (
    SELECT tt.*, k AS foldNumber,
           CASE WHEN ('0x' || substr(md5(concat_ws(':', '2019', coalesce(CAST(thing_cd AS VARCHAR), ''), coalesce(CAST(stdr_de AS VARCHAR), ''), coalesce(CAST(stdr_tm AS VARCHAR), ''), coalesce(CAST(mtr_no AS VARCHAR), ''), coalesce(CAST(admd_cd AS VARCHAR), ''), coalesce(CAST(day_nm AS VARCHAR), ''))), 1, 8))::BIGINT % 5 = k THEN 'test set' ELSE 'train set' END AS data_set
    FROM tt, folds5 WHERE alpha_level IS NOT NULL
),
cand AS (
    SELECT thing_cd, 'beta' AS target, 'ext_apt_scr' AS model, foldNumber, data_set, CAST(dcr_estn_scr AS DOUBLE) AS y, CAST(ext_apt_scr AS DOUBLE) AS p FROM beta_sides UNION ALL SELECT thing_cd, 'beta' AS target, 'ext_mtr_scr' AS model, foldNumber, data_set, CAST(dcr_estn_scr AS DOUBLE) AS y, CAST(ext_mtr_scr AS DOUBLE) AS p FROM beta_sides UNION ALL SELECT thing_cd, 'beta' AS target, 'ext_hd_scr' AS model, foldNumber, data_set, CAST(dcr_estn_scr AS DOUBLE) AS y, CAST(ext_hd_scr AS DOUBLE) AS p FROM beta_sides UNION ALL SELECT thing_cd, 'beta' AS target, 'ext_tm_scr' AS model, foldNumber, data_set, CAST(dcr_estn_scr AS DOUBLE) AS y, CAST(ext_tm_scr AS DOUBLE) AS p FROM beta_sides UNION ALL SELECT thing_cd, 'beta' AS target, 'ext_day_scr' AS model, foldNumber, data_set, CAST(dcr_estn_scr AS DOUBLE) AS y, CAST(ext_day_scr AS DOUBLE) AS p FROM beta_sides
    UNION ALL
    SELECT thing_cd, 'alpha' AS target, 'mtr_alpha_max' AS model, foldNumber, data_set, CAST(falpha_co AS DOUBLE) AS y, CAST(mtr_alpha_max AS DOUBLE) AS p FROM alpha_sides UNION ALL SELECT thing_cd, 'alpha' AS target, 'mtr_alpha_mean' AS model, foldNumber, data_set, CAST(falpha_co AS DOUBLE) AS y, CAST(mtr_alpha_mean AS DOUBLE) AS p FROM alpha_sides UNION ALL SELECT thing_cd, 'alpha' AS target, 'tm_alpha' AS model, foldNumber, data_set, CAST(falpha_co AS DOUBLE) AS y, CAST(tm_alpha AS DOUBLE) AS p FROM alpha_sides UNION ALL SELECT thing_cd, 'alpha' AS target, 'day_alpha' AS model, foldNumber, data_set, CAST(falpha_co AS DOUBLE) AS y, CAST(day_alpha AS DOUBLE) AS p FROM alpha_sides
),
r2 AS (
    SELECT thing_cd, target, model, foldNumber, data_set,
           CASE WHEN count(*) * var_pop(y) = 0
                THEN CASE WHEN count(*) FILTER (WHERE y <> p) = 0 THEN 1.0 ELSE 0.0 END
                ELSE 1 - sum((y - p) * (y - p)) / (count(*) * var_pop(y)) END AS r2_score
    FROM cand GROUP BY ALL
)
