-- annual_peak_daily_discharge: expected result, as DuckDB SQL over the gauge tables.
WITH r AS (
    SELECT site_no, obs_date, value, CAST(year(obs_date) + CASE WHEN month(obs_date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS wy
    FROM daily_values WHERE parameter_cd = '00060' AND stat_cd = '00003' AND value IS NOT NULL
),
m AS (SELECT site_no, wy, max(value) AS peak_value, count(DISTINCT obs_date) AS n_days FROM r GROUP BY ALL)
SELECT m.site_no, m.wy, min(r.obs_date) AS peak_date, m.peak_value, m.n_days
FROM m JOIN r ON r.site_no = m.site_no AND r.wy = m.wy AND r.value = m.peak_value
GROUP BY m.site_no, m.wy, m.peak_value, m.n_days
