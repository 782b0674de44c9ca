-- bypass_flow_ingest: expected result, as DuckDB SQL over the gauge tables.
WITH RECURSIVE flow AS (
    SELECT site_no,
           CASE WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(trim(date_text), '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN NOT isnan(flow) THEN flow END AS flow, flow_cd, agency_cd
    FROM bypass_flow
)
SELECT site_no, day, flow, flow_cd, agency_cd FROM flow WHERE day IS NOT NULL
