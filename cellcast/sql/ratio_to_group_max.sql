-- include: _common
, cell_max AS (
    SELECT thing_cd, mtr_no, CAST(max(falpha_co) AS DOUBLE) AS mtr_alpha_max
    FROM obs WHERE mtr_no IS NOT NULL GROUP BY thing_cd, mtr_no
)
SELECT o.thing_cd, o.mtr_no, o.stdr_de, o.stdr_tm, o.falpha_co, c.mtr_alpha_max,
       CASE WHEN c.mtr_alpha_max <> 0 THEN round_even((CAST(o.falpha_co AS DOUBLE) / c.mtr_alpha_max) * 100, 0) / 100 END AS alpha_rate
FROM obs o LEFT JOIN cell_max c ON o.thing_cd = c.thing_cd AND o.mtr_no = c.mtr_no
