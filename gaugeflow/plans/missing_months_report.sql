-- missing_months_report: expected result, as DuckDB SQL over the gauge tables.
WITH present AS (
    SELECT DISTINCT site_no, CAST(date_trunc('month', (date_time AT TIME ZONE 'UTC')) AS DATE) AS month_start FROM uv_readings
),
spans AS (SELECT site_no, min(month_start) AS m0, max(month_start) AS m1 FROM present GROUP BY ALL),
every_month AS (
    SELECT site_no, CAST(unnest(generate_series(CAST(m0 AS TIMESTAMP), CAST(m1 AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM spans
)
SELECT site_no, month_start FROM every_month
EXCEPT
SELECT site_no, month_start FROM present
