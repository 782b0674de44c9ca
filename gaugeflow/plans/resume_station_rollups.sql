-- resume_station_rollups: expected result, as DuckDB SQL over the gauge tables.
SELECT site_no, 'hour' AS grain, date_trunc('hour', (date_time AT TIME ZONE 'UTC')) AS bucket_start, count(*) AS n_readings, CASE WHEN count(x_00010_00000) = count(*) THEN avg(x_00010_00000) END AS mean_temp, CASE WHEN count(x_00060_00000) = count(*) THEN avg(x_00060_00000) END AS mean_discharge, CASE WHEN count(x_00065_00000) = count(*) THEN avg(x_00065_00000) END AS mean_stage
FROM uv_readings GROUP BY ALL
UNION ALL
SELECT site_no, 'day' AS grain, date_trunc('day', (date_time AT TIME ZONE 'UTC')) AS bucket_start, count(*) AS n_readings, CASE WHEN count(x_00010_00000) = count(*) THEN avg(x_00010_00000) END AS mean_temp, CASE WHEN count(x_00060_00000) = count(*) THEN avg(x_00060_00000) END AS mean_discharge, CASE WHEN count(x_00065_00000) = count(*) THEN avg(x_00065_00000) END AS mean_stage
FROM uv_readings GROUP BY ALL
UNION ALL
SELECT site_no, 'month' AS grain, date_trunc('month', (date_time AT TIME ZONE 'UTC')) AS bucket_start, count(*) AS n_readings, CASE WHEN count(x_00010_00000) = count(*) THEN avg(x_00010_00000) END AS mean_temp, CASE WHEN count(x_00060_00000) = count(*) THEN avg(x_00060_00000) END AS mean_discharge, CASE WHEN count(x_00065_00000) = count(*) THEN avg(x_00065_00000) END AS mean_stage
FROM uv_readings GROUP BY ALL
