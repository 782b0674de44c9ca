-- quality_code_counts: expected result, as DuckDB SQL over the gauge tables.
SELECT site_no, qual, count(*) AS n_rows,
       count(*) FILTER (WHERE point IS NULL OR isnan(point)) AS n_missing_point
FROM weir_stage WHERE qual IS NOT NULL GROUP BY ALL
