-- Daily installs, spend and cost per install over the joined ad and install rows of each day.
WITH pairs AS (
    SELECT a.segments_date AS day, a.metrics_cost_micros AS cost, i.installs AS installs
    FROM ad_stats a
    JOIN installs i ON a.segments_date = CAST(timezone('UTC', i.date_created) AS DATE)
)
SELECT day AS date_created,
       CAST(SUM(installs) AS BIGINT) AS total_installs,
       day AS segments_date,
       CAST(SUM(cost) AS DOUBLE) / 1000000.0 AS total_ad_spend,
       CASE WHEN SUM(installs) = 0 THEN NULL
            ELSE (CAST(SUM(cost) AS DOUBLE) / 1000000.0) / CAST(SUM(installs) AS DOUBLE) END AS cost_per_install
FROM pairs
GROUP BY day
ORDER BY day
