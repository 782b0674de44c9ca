-- stage_spikes: expected result, as DuckDB SQL over the gauge tables.
WITH r AS (
    SELECT DISTINCT site_no, date_time, x_00065_00000 AS stage
    FROM uv_readings WHERE NOT isnan(x_00065_00000)
),
pairs AS (
    SELECT a.site_no, a.date_time, a.stage, b.stage AS other
    FROM r a JOIN r b ON b.site_no = a.site_no
        AND b.date_time BETWEEN a.date_time - INTERVAL 2 HOUR AND a.date_time + INTERVAL 2 HOUR
),
medians AS (
    SELECT site_no, date_time, stage, median(other) AS local_median, count(*) AS n_neighbours FROM pairs GROUP BY ALL
),
spreads AS (
    SELECT site_no, date_time, stage, m.local_median, median(abs(p.other - m.local_median)) AS spread, m.n_neighbours
    FROM medians m JOIN pairs p USING (site_no, date_time, stage) GROUP BY ALL
)
SELECT site_no, date_time, stage, local_median, spread, n_neighbours FROM spreads
WHERE n_neighbours >= 5 AND abs(stage - local_median) > 3 * 1.4826 * spread AND abs(stage - local_median) > 0.1
