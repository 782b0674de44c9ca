-- export_daily_means_csv: expected result, as DuckDB SQL over the gauge tables.
SELECT site_no, CAST((date_time AT TIME ZONE 'UTC') AS DATE) AS date,
       CASE WHEN count(x_00010_00000) = count(*) THEN avg(x_00010_00000) END AS mean_temp,
       CASE WHEN count(x_00060_00000) = count(*) THEN avg(x_00060_00000) END AS mean_discharge,
       CASE WHEN count(x_00065_00000) = count(*) THEN avg(x_00065_00000) END AS mean_stage
FROM uv_readings GROUP BY ALL
