-- site_water_year_coverage: expected result, as DuckDB SQL over the gauge tables.
SELECT site_no, CAST(year(CAST((date_time AT TIME ZONE 'UTC') AS DATE)) + CASE WHEN month(CAST((date_time AT TIME ZONE 'UTC') AS DATE)) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS wy, count(*) AS n_rows,
       count(DISTINCT CAST((date_time AT TIME ZONE 'UTC') AS DATE)) AS n_days,
       count(*) - count(x_00010_00000) AS n_missing_temp,
       count(*) - count(x_00060_00000) AS n_missing_discharge,
       count(*) - count(x_00065_00000) AS n_missing_stage,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM uv_readings GROUP BY ALL
