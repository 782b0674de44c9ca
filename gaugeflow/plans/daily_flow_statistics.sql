-- daily_flow_statistics: expected result, as DuckDB SQL over the gauge tables.
WITH days AS (
    SELECT site_no, obs_date, max(value) AS flow FROM daily_values
    WHERE parameter_cd = '00060' AND stat_cd = '00003' AND NOT isnan(value) GROUP BY ALL
)
SELECT site_no, CAST(month(obs_date) AS INTEGER) AS month, CAST(day(obs_date) AS INTEGER) AS day_of_month,
       count(*) AS n_years, min(flow) AS min, quantile_cont(flow, 0.1) AS p10, quantile_cont(flow, 0.25) AS p25,
       quantile_cont(flow, 0.5) AS p50, quantile_cont(flow, 0.75) AS p75, quantile_cont(flow, 0.9) AS p90,
       max(flow) AS max, avg(flow) AS mean
FROM days GROUP BY ALL
