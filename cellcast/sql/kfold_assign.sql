-- include: _training_table
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, CAST(('0x' || substr(md5(concat_ws(':', '2019', coalesce(CAST(thing_cd AS VARCHAR), ''), coalesce(CAST(stdr_de AS VARCHAR), ''), coalesce(CAST(stdr_tm AS VARCHAR), ''), coalesce(CAST(mtr_no AS VARCHAR), ''), coalesce(CAST(admd_cd AS VARCHAR), ''), coalesce(CAST(day_nm AS VARCHAR), ''))), 1, 8))::BIGINT % 5 AS INTEGER) AS fold FROM tt WHERE alpha_level IS NOT NULL
