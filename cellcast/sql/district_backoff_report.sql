-- include: _training_table
, levels AS (
    SELECT thing_cd, admd_cd, 'beta' AS target, beta_level AS level FROM beta_all
    UNION ALL
    SELECT thing_cd, admd_cd, 'alpha' AS target, alpha_level AS level FROM alpha_all
)
SELECT thing_cd, admd_cd, target, count(*) AS train_rows,
       count(*) FILTER (WHERE level = 5) AS district_rows,
       count(*) FILTER (WHERE level IS NULL) AS dropped_rows,
       CAST(count(*) FILTER (WHERE level = 5) AS DOUBLE) / count(*) AS district_share
FROM levels GROUP BY thing_cd, admd_cd, target
