-- inundation_station_response: expected result, as DuckDB SQL over the gauge tables.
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
tagged AS (
    SELECT *, sum(CASE WHEN inund_days > 0 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY site_no ORDER BY day ROWS UNBOUNDED PRECEDING) AS episode
    FROM daily
),
all_episodes AS (
    SELECT site_no, min(day) AS start_day, max(day) AS end_day, count(*) AS n_days,
           max(inund_days) AS max_inund_days, max(flow) AS peak_flow, max(stage) AS max_stage,
           count(*) FILTER (WHERE stage < 33.5) AS n_tail_days
    FROM tagged WHERE inund_days > 0 GROUP BY site_no, episode
),
periods AS (
    SELECT site_no, start_day, 'before' AS period, start_day - 14 AS first_day, start_day - 1 AS last_day FROM all_episodes
    UNION ALL SELECT site_no, start_day, 'during', start_day, end_day FROM all_episodes
    UNION ALL SELECT site_no, start_day, 'after', end_day + 1, end_day + 14 FROM all_episodes
),
readings AS (
    SELECT site_no AS station_no, CAST(CAST(date_time AS TIMESTAMP) AS DATE) AS day,
           CASE WHEN NOT isnan(x_00010_00000) THEN x_00010_00000 END AS temp,
           CASE WHEN NOT isnan(x_00060_00000) THEN x_00060_00000 END AS discharge,
           CASE WHEN NOT isnan(x_00065_00000) THEN x_00065_00000 END AS stage
    FROM uv_readings WHERE site_no = '11999017'
)
SELECT p.site_no, p.start_day, r.station_no, p.period, count(*) AS n_readings,
       avg(r.temp) AS mean_temp, avg(r.discharge) AS mean_discharge, avg(r.stage) AS mean_stage
FROM periods p JOIN readings r ON r.day BETWEEN p.first_day AND p.last_day
WHERE p.period = 'during' OR NOT EXISTS (
    SELECT 1 FROM daily d WHERE d.site_no = p.site_no AND d.day = r.day AND d.inundation = 1)
GROUP BY ALL
