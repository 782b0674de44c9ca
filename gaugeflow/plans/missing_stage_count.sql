-- missing_stage_count: expected result, as DuckDB SQL over the gauge tables.
WITH RECURSIVE stage AS (
    SELECT site_no, date_text,
           CASE WHEN regexp_full_match(trim(date_text),
                     '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(trim(date_text), '%m/%d/%Y %H:%M:%S') END AS reading_time,
           CASE WHEN NOT isnan(point) THEN point END AS point,
           qual, remark
    FROM weir_stage
)
SELECT site_no, count(*) AS n_rows,
       count(*) FILTER (WHERE point IS NULL) AS n_missing_point,
       count(*) FILTER (WHERE reading_time IS NULL) AS n_bad_time
FROM stage GROUP BY ALL
