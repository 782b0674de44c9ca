-- duplicate_reading_keys: expected result, as DuckDB SQL over the gauge tables.
WITH versions AS (SELECT *, count(*) AS n FROM uv_readings GROUP BY ALL)
SELECT site_no, date_time, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) > 1 AS is_revision
FROM versions GROUP BY site_no, date_time HAVING sum(n) >= 2
