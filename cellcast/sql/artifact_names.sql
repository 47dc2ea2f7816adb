WITH r AS (SELECT thing_nm FROM regions WHERE in_run),
t AS (SELECT * FROM (VALUES ('beta'), ('alpha')) v(target)),
f AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5))
SELECT thing_nm, target, fold,
       'models/' || thing_nm || '/' || target || '_model_' || lower(thing_nm) || '_20260101_' || fold || 'fold' AS model_path,
       'logs/' || target || '_log_20260101.csv' AS log_path
FROM r, t, f
