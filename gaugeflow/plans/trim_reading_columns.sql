-- trim_reading_columns: expected result, as DuckDB SQL over the gauge tables.
SELECT site_no AS site, agency_cd AS agency, date_time AS reading_time, tz_cd AS zone,
       x_00010_00000, x_00010_00000_cd, x_00060_00000, x_00060_00000_cd
FROM uv_readings
