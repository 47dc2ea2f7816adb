-- include: _training_table
SELECT thing_cd, 'beta' AS target, coalesce(beta_level, 0) AS level, count(*) AS n_rows
FROM beta_all GROUP BY ALL
UNION ALL
SELECT thing_cd, 'alpha' AS target, coalesce(alpha_level, 0) AS level, count(*) AS n_rows
FROM alpha_all GROUP BY ALL
