-- table_profiles: expected result, as DuckDB SQL over the gauge tables.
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
gauge AS (
    SELECT DISTINCT * FROM daily_values
    WHERE site_no = '11999501' AND parameter_cd = '00060' AND stat_cd = '00003'
),
model AS (
    SELECT d.site_no, d.day, d.flow, d.stage, d.inund_days, d.inundation,
           '11999501' AS gauge_site_no, d.wy AS gauge_wy, g.value AS gauge_flow
    FROM daily d LEFT JOIN gauge g ON g.obs_date = d.day
),
-- Days as numbers from 1970-01-01 on.
items AS (
    SELECT 'weir_stage_ingest' AS table_name, site_no, unnest([
               {'c': 'day', 'v': CAST(reading_time::DATE - DATE '1970-01-01' AS DOUBLE)},
               {'c': 'point', 'v': point}, {'c': 'qual', 'v': qual}]) AS item
    FROM stage WHERE reading_time IS NOT NULL
    UNION ALL
    SELECT 'daily_max_stage', site_no, unnest([
               {'c': 'day', 'v': CAST(day - DATE '1970-01-01' AS DOUBLE)},
               {'c': 'stage_filled', 'v': coalesce(max_stage, 10.0)}])
    FROM stage_day
    UNION ALL
    SELECT 'bypass_flow_ingest', site_no, unnest([
               {'c': 'day', 'v': CAST(day - DATE '1970-01-01' AS DOUBLE)}, {'c': 'flow', 'v': flow}])
    FROM flow WHERE day IS NOT NULL
    UNION ALL
    SELECT 'model_table', site_no, unnest([
               {'c': 'day', 'v': CAST(day - DATE '1970-01-01' AS DOUBLE)}, {'c': 'flow', 'v': flow},
               {'c': 'stage', 'v': stage}, {'c': 'inund_days', 'v': inund_days},
               {'c': 'inundation', 'v': inundation}, {'c': 'gauge_flow', 'v': gauge_flow}])
    FROM model
),
profiles AS (
    SELECT table_name, site_no, item.c AS column_name, unnest([
               {'s': 'min', 'v': min(v)}, {'s': 'q1', 'v': quantile_cont(v, 0.25)},
               {'s': 'median', 'v': quantile_cont(v, 0.5)}, {'s': 'mean', 'v': avg(v)},
               {'s': 'q3', 'v': quantile_cont(v, 0.75)}, {'s': 'max', 'v': max(v)},
               {'s': 'n_missing', 'v': count(*) - count(v)}]) AS p
    FROM (SELECT *, CASE WHEN NOT isnan(item.v) THEN item.v END AS v FROM items) GROUP BY table_name, site_no, item.c
)
SELECT table_name, site_no, column_name, p.s AS statistic,
       CASE WHEN column_name <> 'day' OR p.s = 'n_missing' THEN p.v END AS number_value,
       CASE WHEN column_name = 'day' AND p.s <> 'n_missing' THEN DATE '1970-01-01' + CAST(floor(p.v) AS INTEGER) END AS date_value
FROM profiles
