-- include: _training_table
, ordered AS (
    SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm,
           row_number() OVER (PARTITION BY thing_cd ORDER BY ('0x' || substr(md5(concat_ws(':', '2019', coalesce(CAST(thing_cd AS VARCHAR), ''), coalesce(CAST(stdr_de AS VARCHAR), ''), coalesce(CAST(stdr_tm AS VARCHAR), ''), coalesce(CAST(mtr_no AS VARCHAR), ''), coalesce(CAST(admd_cd AS VARCHAR), ''), coalesce(CAST(day_nm AS VARCHAR), ''))), 1, 8))::BIGINT, stdr_de ASC NULLS FIRST, stdr_tm ASC NULLS FIRST, mtr_no ASC NULLS FIRST, admd_cd ASC NULLS FIRST, day_nm ASC NULLS FIRST) - 1 AS p,
           count(*) OVER (PARTITION BY thing_cd) AS n
    FROM tt WHERE alpha_level IS NOT NULL
)
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm,
       CAST(CASE WHEN p < (n % 5) * (n // 5 + 1) THEN p // (n // 5 + 1)
                 ELSE (n % 5) + (p - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
FROM ordered
