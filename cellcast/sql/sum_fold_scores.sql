-- include: _stand_in
SELECT thing_cd, target, model, sum(r2_score) AS score_sum, CAST(count(*) AS INTEGER) AS n_folds
FROM r2 WHERE data_set = 'test set' GROUP BY ALL
