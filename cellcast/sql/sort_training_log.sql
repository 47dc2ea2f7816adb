SELECT *, row_number() OVER (PARTITION BY target ORDER BY thing_nm, model, data_set, foldNumber) AS pos
FROM (
-- include: training_log
) log
