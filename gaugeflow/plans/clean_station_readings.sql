-- clean_station_readings: expected result, as DuckDB SQL over the gauge tables.
SELECT site_no, agency_cd, (date_time AT TIME ZONE 'UTC') AS date_time, CAST(year(CAST((date_time AT TIME ZONE 'UTC') AS DATE)) + CASE WHEN month(CAST((date_time AT TIME ZONE 'UTC') AS DATE)) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year,
       x_00010_00000 AS wtemp_inst, x_00010_00000_cd AS wtemp_inst_cd,
       x_00060_00000 AS flow_inst, x_00060_00000_cd AS flow_inst_cd,
       x_00065_00000 AS gh_inst, x_00065_00000_cd AS gh_inst_cd
FROM uv_readings
