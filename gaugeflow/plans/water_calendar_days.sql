-- water_calendar_days: expected result, as DuckDB SQL over the gauge tables.
WITH RECURSIVE flow AS (
    SELECT site_no,
           CASE WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(trim(date_text), '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN NOT isnan(flow) THEN flow END AS flow, flow_cd, agency_cd
    FROM bypass_flow
)
SELECT DISTINCT site_no, day, lpad(CAST(year(day) AS VARCHAR), 4, '0') AS year_label, CAST(dayofyear(day) AS INTEGER) AS doy,
       CAST(year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS wy, CAST(datediff('day', make_date(CAST(year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END - 1 AS BIGINT), 10, 1), day) + 1 AS INTEGER) AS dowy
FROM flow WHERE day IS NOT NULL
