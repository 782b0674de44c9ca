-- overtopping_events: expected result, as DuckDB SQL over the gauge tables.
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
islands AS (
    SELECT site_no, day, max_stage,
           day - CAST(row_number() OVER (PARTITION BY site_no ORDER BY day) AS INTEGER) AS island
    FROM stage_day WHERE max_stage >= 33.5
),
ev AS (
    SELECT site_no, min(day) AS start_day, max(day) AS end_day, count(*) AS n_days,
           max(max_stage) AS peak_stage
    FROM islands GROUP BY site_no, island
)
SELECT site_no, start_day, end_day, n_days, peak_stage, CAST(year(start_day) + CASE WHEN month(start_day) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS wy,
       start_day <> min(start_day) OVER (PARTITION BY site_no) AS counted
FROM ev
