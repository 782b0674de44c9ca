-- overtopping_timing: expected result, as DuckDB SQL over the gauge tables.
WITH RECURSIVE stage AS (
    SELECT site_no, date_text,
           CASE WHEN regexp_full_match(trim(date_text),
                     '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(date_text), '%m/%d/%Y %H:%M:%S') END AS reading_time,
           CASE WHEN NOT isnan(point) THEN point END AS point,
           qual, remark
    FROM weir_stage
),
stage_day AS (
    SELECT site_no, CAST(reading_time AS DATE) AS day, max(point) AS max_stage,
           count(*) AS n_rows, count(*) - count(point) AS n_missing
    FROM stage WHERE reading_time IS NOT NULL GROUP BY ALL
)
SELECT site_no, CAST(year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS wy, min(day) AS first_day, max(day) AS last_day,
       CAST(datediff('day', make_date(CAST(year(min(day)) + CASE WHEN month(min(day)) >= 10 THEN 1 ELSE 0 END - 1 AS BIGINT), 10, 1), min(day)) + 1 AS INTEGER) AS first_dowy, CAST(datediff('day', make_date(CAST(year(max(day)) + CASE WHEN month(max(day)) >= 10 THEN 1 ELSE 0 END - 1 AS BIGINT), 10, 1), max(day)) + 1 AS INTEGER) AS last_dowy, count(*) AS n_days
FROM stage_day WHERE max_stage >= 33.5 GROUP BY ALL
