-- include: _stand_in
, sums AS (
    SELECT thing_cd, target, model, sum(r2_score) AS score_sum FROM r2 WHERE data_set = 'test set' GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY thing_cd, target ORDER BY score_sum DESC, CASE model WHEN 'ext_apt_scr' THEN 0 WHEN 'ext_mtr_scr' THEN 1 WHEN 'ext_hd_scr' THEN 2 WHEN 'ext_tm_scr' THEN 3 WHEN 'ext_day_scr' THEN 4 WHEN 'mtr_alpha_max' THEN 0 WHEN 'mtr_alpha_mean' THEN 1 WHEN 'tm_alpha' THEN 2 WHEN 'day_alpha' THEN 3 END) AS rn FROM sums
)
SELECT thing_cd, target, model, score_sum FROM ranked WHERE rn = 1
