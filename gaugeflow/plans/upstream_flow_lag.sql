-- upstream_flow_lag: expected result, as DuckDB SQL over the gauge tables.
WITH flow AS (
    SELECT site_no, max(flow) AS flow,
           CASE WHEN regexp_full_match(trim(date_text), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(trim(date_text), '%Y-%m-%d') AS DATE) END AS day
    FROM bypass_flow WHERE NOT isnan(flow) GROUP BY site_no, day
),
gauge AS (
    SELECT obs_date, max(value) AS gauge_flow FROM daily_values
    WHERE site_no = '11999501' AND parameter_cd = '00060' AND stat_cd = '00003' AND NOT isnan(value)
    GROUP BY obs_date
),
pairs AS (
    SELECT f.site_no, CAST(l.i AS INTEGER) AS lag_days, f.flow, g.gauge_flow
    FROM flow f CROSS JOIN range(11) l(i)
    LEFT JOIN gauge g ON g.obs_date = f.day - CAST(l.i AS INTEGER)
    WHERE f.day IS NOT NULL
),
lags AS (
    SELECT site_no, lag_days, count(gauge_flow) AS n_pairs,
           CASE WHEN count(DISTINCT CASE WHEN gauge_flow IS NOT NULL THEN flow END) > 1
                     AND count(DISTINCT gauge_flow) > 1 THEN corr(flow, gauge_flow) END AS correlation
    FROM pairs GROUP BY ALL
)
SELECT *, correlation IS NOT NULL AND row_number() OVER (
           PARTITION BY site_no ORDER BY round(correlation, 12) DESC NULLS LAST, lag_days) = 1 AS is_best
FROM lags
