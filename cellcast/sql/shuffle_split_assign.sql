-- include: _training_table
, splits5 AS (SELECT * FROM range(5) r(k))
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, CAST(k AS INTEGER) AS foldNumber,
       CASE WHEN ('0x' || substr(md5(concat_ws(':', '2019', CAST(k AS VARCHAR), coalesce(CAST(thing_cd AS VARCHAR), ''), coalesce(CAST(stdr_de AS VARCHAR), ''), coalesce(CAST(stdr_tm AS VARCHAR), ''), coalesce(CAST(mtr_no AS VARCHAR), ''), coalesce(CAST(admd_cd AS VARCHAR), ''), coalesce(CAST(day_nm AS VARCHAR), ''))), 1, 8))::BIGINT < 0.2 * 4294967296 THEN 'test set' ELSE 'train set' END AS data_set
FROM tt, splits5
