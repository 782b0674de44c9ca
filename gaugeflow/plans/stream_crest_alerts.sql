-- stream_crest_alerts: expected result, as DuckDB SQL over the gauge tables.
WITH stage AS (
    SELECT site_no, max(point) AS stage,
           CASE WHEN regexp_full_match(trim(date_text),
                     '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(date_text), '%m/%d/%Y %H:%M:%S') END AS reading_time
    FROM weir_stage WHERE NOT isnan(point) GROUP BY site_no, reading_time
),
-- The stages of one alert share the next time below the crest.
ends AS (
    SELECT *, min(CASE WHEN stage < 33.5 THEN reading_time END) OVER (
               PARTITION BY site_no ORDER BY reading_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS end_time
    FROM stage WHERE reading_time IS NOT NULL
)
SELECT site_no, min(reading_time) AS start_time, end_time, max(stage) AS peak_stage, count(*) AS n_times
FROM ends WHERE stage >= 33.5 GROUP BY site_no, end_time
