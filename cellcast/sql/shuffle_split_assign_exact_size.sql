-- include: _training_table
, splits5 AS (SELECT * FROM range(5) r(k)),
ordered AS (
    SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, k,
           row_number() OVER (PARTITION BY thing_cd, k ORDER BY ('0x' || substr(md5(concat_ws(':', '2019', CAST(k AS VARCHAR), coalesce(CAST(thing_cd AS VARCHAR), ''), coalesce(CAST(stdr_de AS VARCHAR), ''), coalesce(CAST(stdr_tm AS VARCHAR), ''), coalesce(CAST(mtr_no AS VARCHAR), ''), coalesce(CAST(admd_cd AS VARCHAR), ''), coalesce(CAST(day_nm AS VARCHAR), ''))), 1, 8))::BIGINT, stdr_de ASC NULLS FIRST, stdr_tm ASC NULLS FIRST, mtr_no ASC NULLS FIRST, admd_cd ASC NULLS FIRST, day_nm ASC NULLS FIRST) AS p,
           count(*) OVER (PARTITION BY thing_cd, k) AS n
    FROM tt, splits5
)
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, CAST(k AS INTEGER) AS foldNumber,
       CASE WHEN p <= CAST(ceil(n / 5.0) AS BIGINT) THEN 'test set' ELSE 'train set' END AS data_set
FROM ordered
