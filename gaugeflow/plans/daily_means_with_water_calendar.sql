-- daily_means_with_water_calendar: expected result, as DuckDB SQL over the gauge tables.
WITH d AS (
    SELECT site_no, CAST((date_time AT TIME ZONE 'UTC') AS DATE) AS day, CASE WHEN count(x_00010_00000) = count(*) THEN avg(x_00010_00000) END AS mean_temp, CASE WHEN count(x_00060_00000) = count(*) THEN avg(x_00060_00000) END AS mean_discharge, CASE WHEN count(x_00065_00000) = count(*) THEN avg(x_00065_00000) END AS mean_stage
    FROM uv_readings GROUP BY ALL
)
SELECT site_no, day, CAST(year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS wy, CAST(datediff('day', make_date(CAST(year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END - 1 AS BIGINT), 10, 1), day) + 1 AS INTEGER) AS dowy, mean_temp, mean_discharge, mean_stage FROM d
