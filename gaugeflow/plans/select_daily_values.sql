-- select_daily_values: expected result, as DuckDB SQL over the gauge tables.
WITH d AS (
    SELECT DISTINCT * FROM daily_values WHERE parameter_cd = '00060' AND stat_cd = '00003'
)
SELECT d.site_no, d.agency_cd, d.obs_date, CAST(year(d.obs_date) + CASE WHEN month(d.obs_date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year, p.short_label AS label,
       d.value, d.value_cd
FROM d LEFT JOIN parameter_codes p ON p.parameter_cd = d.parameter_cd
