-- Monthly spend and installs, each side on its own, months from either side.
WITH cost AS (
    SELECT strftime(segments_date, '%Y-%m') AS month, CAST(SUM(metrics_cost_micros) AS DOUBLE) / 1000000.0 AS spend
    FROM ad_stats GROUP BY 1
), inst AS (
    SELECT strftime(CAST(timezone('UTC', date_created) AS DATE), '%Y-%m') AS month, CAST(SUM(installs) AS BIGINT) AS installs
    FROM installs GROUP BY 1
)
SELECT COALESCE(c.month, i.month) AS month, c.spend, i.installs,
       CASE WHEN i.installs IS NULL OR i.installs = 0 OR c.spend IS NULL THEN NULL
            ELSE c.spend / CAST(i.installs AS DOUBLE) END AS cost_per_install
FROM cost c FULL JOIN inst i ON c.month = i.month
