-- series_catalog: expected result, as DuckDB SQL over the gauge tables.
WITH RECURSIVE long AS (
    SELECT site_no, date_time, '00010' AS parameter_cd, x_00010_00000 AS value, x_00010_00000_cd AS qualifier FROM uv_readings
    UNION ALL SELECT site_no, date_time, '00060', x_00060_00000, x_00060_00000_cd FROM uv_readings
    UNION ALL SELECT site_no, date_time, '00065', x_00065_00000, x_00065_00000_cd FROM uv_readings
    UNION ALL SELECT site_no, date_time, '72137', x_72137_00000, x_72137_00000_cd FROM uv_readings
),
catalog AS (
    SELECT site_no, parameter_cd, min(CAST((date_time AT TIME ZONE 'UTC') AS DATE)) AS begin_date,
           max(CAST((date_time AT TIME ZONE 'UTC') AS DATE)) AS end_date, count(*) AS n
    FROM long WHERE value IS NOT NULL GROUP BY ALL
)
SELECT * FROM catalog
