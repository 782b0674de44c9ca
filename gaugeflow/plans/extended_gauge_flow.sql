-- extended_gauge_flow: expected result, as DuckDB SQL over the gauge tables.
WITH flow AS (
    SELECT site_no, obs_date AS day, max(value) AS flow FROM daily_values
    WHERE parameter_cd = '00060' AND stat_cd = '00003' AND NOT isnan(value)
    GROUP BY site_no, obs_date
),
logs AS (SELECT site_no, day, log10(flow) AS x FROM flow WHERE flow > 0),
helpers AS (
    SELECT a.site_no, b.site_no AS donor_site_no, round(corr(a.x, b.x), 12) AS r,
           avg(a.x) AS m_gauge, avg(b.x) AS m_donor, stddev_pop(a.x) AS s_gauge, stddev_pop(b.x) AS s_donor
    FROM logs a JOIN logs b ON a.day = b.day AND a.site_no <> b.site_no
    GROUP BY ALL
    HAVING count(*) >= 365 AND min(a.x) < max(a.x) AND min(b.x) < max(b.x) AND round(corr(a.x, b.x), 12) >= 0.7
),
estimates AS (
    SELECT h.site_no, d.day, pow(10, m_gauge + s_gauge / s_donor * (d.x - m_donor)) AS flow, h.donor_site_no
    FROM helpers h JOIN logs d ON d.site_no = h.donor_site_no
    WHERE NOT EXISTS (SELECT 1 FROM flow f WHERE f.site_no = h.site_no AND f.day = d.day)
    QUALIFY row_number() OVER (PARTITION BY h.site_no, d.day ORDER BY r DESC, h.donor_site_no) = 1
)
SELECT site_no, day, flow, CAST(NULL AS VARCHAR) AS donor_site_no FROM flow
UNION ALL
SELECT * FROM estimates
