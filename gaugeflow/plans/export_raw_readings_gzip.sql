-- export_raw_readings_gzip: expected result, as DuckDB SQL over the gauge tables.
SELECT site_no, agency_cd,
       CASE WHEN microsecond((date_time AT TIME ZONE 'UTC')) % 1000000 = 0 THEN strftime((date_time AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%SZ')
            ELSE strftime((date_time AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%S.%fZ') END AS date_time,
       tz_cd, x_00010_00000, x_00010_00000_cd, x_00060_00000, x_00060_00000_cd,
       x_00065_00000, x_00065_00000_cd, x_72137_00000, x_72137_00000_cd
FROM uv_readings
