-- include: _common
SELECT thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM obs d
          WHERE d.thing_cd IS NOT DISTINCT FROM g.thing_cd AND d.stdr_de IS NOT DISTINCT FROM g.stdr_de AND d.stdr_tm IS NOT DISTINCT FROM g.stdr_tm AND d.mtr_no IS NOT DISTINCT FROM g.mtr_no AND d.admd_cd IS NOT DISTINCT FROM g.admd_cd AND d.day_nm IS NOT DISTINCT FROM g.day_nm)) AS n_distinct
FROM obs g GROUP BY thing_cd, stdr_de, stdr_tm, mtr_no, admd_cd, day_nm HAVING count(*) >= 2
