-- stage_flow_coverage: expected result, as DuckDB SQL over the gauge tables.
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
fd AS (SELECT DISTINCT site_no, day FROM flow WHERE day IS NOT NULL),
sd AS (SELECT DISTINCT site_no, CAST(reading_time AS DATE) AS day FROM stage WHERE reading_time IS NOT NULL),
both_days AS (
    SELECT coalesce(fd.site_no, sd.site_no) AS site_no, fd.day IS NOT NULL AS f, sd.day IS NOT NULL AS s
    FROM fd FULL OUTER JOIN sd ON fd.site_no = sd.site_no AND fd.day = sd.day
)
SELECT site_no, count(*) FILTER (WHERE f) AS n_flow_days, count(*) FILTER (WHERE s) AS n_stage_days,
       count(*) FILTER (WHERE f AND s) AS n_both, count(*) FILTER (WHERE f AND NOT s) AS n_flow_only,
       count(*) FILTER (WHERE s AND NOT f) AS n_stage_only
FROM both_days GROUP BY ALL
