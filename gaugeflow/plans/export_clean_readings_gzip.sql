-- export_clean_readings_gzip: expected result (the labelled readings read back from CSV),
-- as DuckDB SQL over the gauge tables.  Text that is empty or NA reads back as missing.
SELECT CASE WHEN site_no NOT IN ('', 'NA') THEN site_no END AS site_no,
       CASE WHEN agency_cd NOT IN ('', 'NA') THEN agency_cd END AS agency_cd,
       (date_time AT TIME ZONE 'UTC') AS date_time,
       CAST(year(CAST((date_time AT TIME ZONE 'UTC') AS DATE))
            + CASE WHEN month(CAST((date_time AT TIME ZONE 'UTC') AS DATE)) >= 10 THEN 1 ELSE 0 END
            AS INTEGER) AS water_year,
       x_00010_00000 AS wtemp_inst,
       CASE WHEN x_00010_00000_cd NOT IN ('', 'NA') THEN x_00010_00000_cd END AS wtemp_inst_cd,
       x_00060_00000 AS flow_inst,
       CASE WHEN x_00060_00000_cd NOT IN ('', 'NA') THEN x_00060_00000_cd END AS flow_inst_cd,
       x_00065_00000 AS gh_inst,
       CASE WHEN x_00065_00000_cd NOT IN ('', 'NA') THEN x_00065_00000_cd END AS gh_inst_cd
FROM uv_readings
