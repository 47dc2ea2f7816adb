SELECT stdr_de,
       coalesce(regexp_full_match(stdr_de, '[0-9]{8}') AND strftime(try_strptime(stdr_de, '%Y%m%d'), '%Y%m%d') = stdr_de, false) AS is_valid,
       CASE WHEN regexp_full_match(stdr_de, '[0-9]{8}') AND strftime(try_strptime(stdr_de, '%Y%m%d'), '%Y%m%d') = stdr_de THEN CAST(strptime(stdr_de, '%Y%m%d') AS DATE) END AS obs_date,
       CASE WHEN regexp_full_match(stdr_de, '[0-9]{8}') AND strftime(try_strptime(stdr_de, '%Y%m%d'), '%Y%m%d') = stdr_de THEN strftime(strptime(stdr_de, '%Y%m%d'), '%a') END AS weekday,
       count(*) AS n_rows
FROM grid_observations WHERE stdr_de IS NOT NULL GROUP BY stdr_de
