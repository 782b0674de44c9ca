-- overtopping_days: expected result, as DuckDB SQL over the gauge tables.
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
),
over AS (
    SELECT site_no, day, max_stage AS stage, CAST(year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS wy,
           datediff('day', lag(day) OVER (PARTITION BY site_no ORDER BY day), day) = 1 AS consecutive
    FROM stage_day WHERE max_stage >= 33.5
)
SELECT site_no, day, stage, lpad(CAST(year(day) AS VARCHAR), 4, '0') AS year_label, CAST(dayofyear(day) AS INTEGER) AS doy, wy,
       CAST(datediff('day', make_date(CAST(year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END - 1 AS BIGINT), 10, 1), day) + 1 AS INTEGER) AS dowy, consecutive
FROM over
