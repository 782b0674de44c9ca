-- gap_free_daily_stage: expected result, as DuckDB SQL over the gauge tables.
WITH stage AS (
    SELECT site_no, max(point) AS stage,
           CAST(CASE WHEN regexp_full_match(trim(date_text),
                          '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(trim(date_text), '%m/%d/%Y %H:%M:%S') END AS DATE) AS day
    FROM weir_stage WHERE NOT isnan(point) GROUP BY site_no, day
),
measured AS (SELECT * FROM stage WHERE day IS NOT NULL),
days AS (
    SELECT site_no, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM measured GROUP BY site_no
),
around AS (
    SELECT d.site_no, d.day, b.day AS before_day, b.stage AS before_stage, a.day AS after_day, a.stage AS after_stage
    FROM days d
    ASOF JOIN measured b ON b.site_no = d.site_no AND b.day <= d.day
    ASOF JOIN measured a ON a.site_no = d.site_no AND a.day >= d.day
)
SELECT site_no, day,
       CASE WHEN before_day = day THEN before_stage
            ELSE before_stage + (after_stage - before_stage) * (day - before_day) / (after_day - before_day) END AS stage,
       CASE WHEN before_day = day THEN 0 ELSE after_day - before_day - 1 END AS gap_days
FROM around
