-- annual_flood_summary: expected result, as DuckDB SQL over the gauge tables.
WITH RECURSIVE stage AS (
    SELECT site_no, date_text,
           CASE WHEN regexp_full_match(trim(date_text),
                     '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(date_text), '%m/%d/%Y %H:%M:%S') END AS reading_time,
           CASE WHEN NOT isnan(point) THEN point END AS point,
           qual, remark
    FROM weir_stage
),
flow AS (
    SELECT site_no,
           CASE WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(trim(date_text), '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN NOT isnan(flow) THEN flow END AS flow, flow_cd, agency_cd
    FROM bypass_flow
),
stage_day AS (
    SELECT site_no, CAST(reading_time AS DATE) AS day, max(point) AS max_stage,
           count(*) AS n_rows, count(*) - count(point) AS n_missing
    FROM stage WHERE reading_time IS NOT NULL GROUP BY ALL
),
flow_day AS (
    SELECT site_no, day, max(flow) AS flow FROM flow WHERE day IS NOT NULL GROUP BY ALL
),
seq AS (
    SELECT f.site_no, f.day, f.flow, coalesce(s.max_stage, 10.0) AS stage,
           s.max_stage IS NULL AS stage_is_filled,
           row_number() OVER (PARTITION BY f.site_no ORDER BY f.day) AS rn
    FROM flow_day f LEFT JOIN stage_day s ON s.site_no = f.site_no AND s.day = f.day
),
counter AS (
    SELECT site_no, day, flow, stage, stage_is_filled, rn,
           CASE WHEN stage >= 33.5 THEN 1 ELSE 0 END AS run,
           CASE WHEN stage >= 33.5 THEN 1 ELSE 0 END AS inund_days
    FROM seq WHERE rn = 1
    UNION ALL
    SELECT q.site_no, q.day, q.flow, q.stage, q.stage_is_filled, q.rn,
           CASE WHEN q.stage >= 33.5 THEN c.run + 1 ELSE 0 END,
           CASE WHEN coalesce(q.flow >= 4000, false) AND c.inund_days > 0 THEN c.inund_days + 1
                WHEN q.stage >= 33.5 THEN c.run + 1 ELSE 0 END
    FROM counter c JOIN seq q ON q.site_no = c.site_no AND q.rn = c.rn + 1
),
daily AS (
    SELECT site_no, day, flow, stage, CAST(run AS BIGINT) AS run,
           CAST(inund_days AS BIGINT) AS inund_days,
           CAST(CASE WHEN inund_days > 0 THEN 1 ELSE 0 END AS INTEGER) AS inundation,
           stage_is_filled, rn, CAST(year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS wy
    FROM counter
),
peak_rank AS (
    SELECT *, row_number() OVER (PARTITION BY site_no, wy ORDER BY flow DESC NULLS LAST, day) AS rk,
           count(*) FILTER (WHERE flow IS NULL) OVER (PARTITION BY site_no, wy) AS n_null
    FROM daily
),
peaks AS (SELECT * FROM peak_rank WHERE rk = 1 AND n_null = 0 AND flow IS NOT NULL),
over AS (
    SELECT site_no, day, max_stage AS stage, CAST(year(day) + CASE WHEN month(day) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS wy,
           datediff('day', lag(day) OVER (PARTITION BY site_no ORDER BY day), day) = 1 AS consecutive
    FROM stage_day WHERE max_stage >= 33.5
),
wet AS (
    SELECT site_no, wy, count(*) AS days_inund, min(day) AS first_date_inund,
           max(day) AS last_date_inund
    FROM daily WHERE inundation = 1 GROUP BY ALL
),
events AS (
    SELECT site_no, wy, count(*) AS n_events FROM over WHERE consecutive = false GROUP BY ALL
),
summary AS (
    SELECT w.site_no, w.wy, w.days_inund, w.first_date_inund, w.last_date_inund,
           p.day AS date_peak, p.flow AS flow_peak, p.stage AS stage_peak,
           p.inund_days AS inund_days_peak, e.n_events
    FROM wet w JOIN peaks p ON p.site_no = w.site_no AND p.wy = w.wy
    LEFT JOIN events e ON e.site_no = w.site_no AND e.wy = w.wy
)
SELECT * FROM summary
