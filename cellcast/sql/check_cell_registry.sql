WITH g AS (
    SELECT thing_cd, mtr_no, admd_cd, count(*) AS n_rows, min(load_ts) AS first_load, max(load_ts) AS last_load
    FROM grid_observations WHERE mtr_no IS NOT NULL GROUP BY thing_cd, mtr_no, admd_cd
),
issues AS (
    SELECT g.*, CASE WHEN c.mtr_no IS NULL THEN 'unknown_cell'
                     WHEN g.thing_cd <> c.thing_cd THEN 'other_region'
                     WHEN g.admd_cd IS NULL OR g.admd_cd <> c.admd_cd THEN 'other_district' END AS issue
    FROM g LEFT JOIN grid_cells c ON g.mtr_no = c.mtr_no
)
SELECT thing_cd, mtr_no, admd_cd, issue, n_rows, first_load, last_load FROM issues WHERE issue IS NOT NULL
