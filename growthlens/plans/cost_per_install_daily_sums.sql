-- Daily spend and installs, each side summed on its own, for days on both sides.
WITH cost AS (
    SELECT segments_date AS day, SUM(metrics_cost_micros) AS micros FROM ad_stats GROUP BY 1
), inst AS (
    SELECT CAST(timezone('UTC', date_created) AS DATE) AS day, SUM(installs) AS installs FROM installs GROUP BY 1
)
SELECT c.day AS date_created,
       CAST(i.installs AS BIGINT) AS total_installs,
       c.day AS segments_date,
       CAST(c.micros AS DOUBLE) / 1000000.0 AS total_ad_spend,
       CASE WHEN i.installs = 0 THEN NULL
            ELSE (CAST(c.micros AS DOUBLE) / 1000000.0) / CAST(i.installs AS DOUBLE) END AS cost_per_install
FROM cost c JOIN inst i ON c.day = i.day
