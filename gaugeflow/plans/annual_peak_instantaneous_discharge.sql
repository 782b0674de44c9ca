-- annual_peak_instantaneous_discharge: expected result, as DuckDB SQL over the gauge tables.
WITH r AS (
    SELECT site_no, date_time, x_00060_00000 AS q, CAST(year(CAST((date_time AT TIME ZONE 'UTC') AS DATE)) + CASE WHEN month(CAST((date_time AT TIME ZONE 'UTC') AS DATE)) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS wy
    FROM uv_readings WHERE x_00060_00000 IS NOT NULL
),
m AS (SELECT site_no, wy, max(q) AS peak_discharge, count(*) AS n_readings FROM r GROUP BY ALL)
SELECT m.site_no, m.wy, min(r.date_time) AS peak_time, m.peak_discharge, m.n_readings
FROM m JOIN r ON r.site_no = m.site_no AND r.wy = m.wy AND r.q = m.peak_discharge
GROUP BY m.site_no, m.wy, m.peak_discharge, m.n_readings
