-- land_uv_readings: expected result, as DuckDB SQL over the gauge tables.
SELECT *, CAST(year(CAST((date_time AT TIME ZONE 'UTC') AS DATE)) + CASE WHEN month(CAST((date_time AT TIME ZONE 'UTC') AS DATE)) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year
FROM uv_readings WHERE site_no IS NOT NULL AND date_time IS NOT NULL
