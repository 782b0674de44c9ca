-- tidally_filtered_discharge: expected result, as DuckDB SQL over the gauge tables.
WITH hourly AS (
    SELECT site_no, date_trunc('hour', CAST(date_time AS TIMESTAMP)) AS hour_start, avg(x_00060_00000) AS q
    FROM uv_readings WHERE x_00060_00000 IS NOT NULL AND NOT isnan(x_00060_00000) GROUP BY ALL
),
-- How often each hour counts in three successive sums of 24, 24 and 25 hours.
weights AS (
    SELECT a.i + b.i + c.i - 35 AS away, count(*) AS weight
    FROM range(24) a(i), range(24) b(i), range(25) c(i) GROUP BY ALL
)
-- Each hour counts in the 71 hours around it.
SELECT h.site_no, h.hour_start - to_hours(w.away) AS hour_start, sum(h.q * w.weight) / 14400 AS filtered_discharge
FROM hourly h CROSS JOIN weights w
GROUP BY ALL HAVING count(*) = 71
