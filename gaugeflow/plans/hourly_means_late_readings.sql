-- hourly_means_late_readings: expected result, as DuckDB SQL over the gauge tables.
WITH found AS (
    SELECT *, max(date_time) OVER (PARTITION BY site_no ORDER BY epoch_us(received_at)
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_time
    FROM uv_deliveries
)
SELECT site_no, received_at, date_time, x_00010_00000, x_00060_00000, x_00065_00000, newest_time
FROM found WHERE date_trunc('hour', date_time) + INTERVAL 7 HOUR <= newest_time
