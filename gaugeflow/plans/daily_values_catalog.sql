-- daily_values_catalog: expected result, as DuckDB SQL over the gauge tables.
SELECT site_no, parameter_cd, stat_cd, min(obs_date) AS begin_date, max(obs_date) AS end_date,
       count(DISTINCT obs_date) FILTER (WHERE value IS NOT NULL) AS n_days, count(*) AS n_rows
FROM daily_values GROUP BY ALL
