-- include: _stand_in
, names AS (
    SELECT o.thing_cd, coalesce(r.thing_nm, min(o.thing_nm)) AS thing_nm
    FROM obs o LEFT JOIN regions r ON o.thing_cd = r.thing_cd GROUP BY o.thing_cd, r.thing_nm
)
SELECT '20260101' AS learning_date, n.thing_nm, r2.target, r2.model, r2.data_set, r2.foldNumber,
       round_even(r2.r2_score * 1000, 0) / 1000 AS r2_score
FROM r2 JOIN names n ON r2.thing_cd = n.thing_cd
