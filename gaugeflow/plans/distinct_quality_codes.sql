-- distinct_quality_codes: expected result, as DuckDB SQL over the gauge tables.
SELECT DISTINCT site_no, 'qual' AS column_name, CAST(qual AS VARCHAR) AS value FROM weir_stage
UNION
SELECT DISTINCT site_no, 'remark' AS column_name, remark AS value FROM weir_stage
