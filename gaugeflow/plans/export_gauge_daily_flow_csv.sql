-- export_gauge_daily_flow_csv: expected result (one gauge's daily mean discharge read back
-- from CSV), as DuckDB SQL over the gauge tables.  Text that is empty or NA reads back as missing.
WITH d AS (
    SELECT DISTINCT * FROM daily_values
    WHERE site_no = '11999501' AND parameter_cd = '00060' AND stat_cd = '00003'
)
SELECT CASE WHEN d.site_no NOT IN ('', 'NA') THEN d.site_no END AS site_no,
       CASE WHEN d.agency_cd NOT IN ('', 'NA') THEN d.agency_cd END AS agency_cd,
       d.obs_date,
       CAST(year(d.obs_date) + CASE WHEN month(d.obs_date) >= 10 THEN 1 ELSE 0 END AS INTEGER)
           AS water_year,
       CASE WHEN p.short_label NOT IN ('', 'NA') THEN p.short_label END AS label,
       d.value,
       CASE WHEN d.value_cd NOT IN ('', 'NA') THEN d.value_cd END AS value_cd
FROM d LEFT JOIN parameter_codes p ON p.parameter_cd = d.parameter_cd
