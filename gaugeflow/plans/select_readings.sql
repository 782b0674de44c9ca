-- select_readings: expected result, as DuckDB SQL over the gauge tables.
SELECT site_no, date_time, x_00010_00000, x_00010_00000_cd, x_00060_00000, x_00060_00000_cd,
       x_00065_00000, x_00065_00000_cd
FROM uv_readings
