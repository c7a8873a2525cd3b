-- Monthly spend and attributed first opens per ad campaign name, and their ratio.
WITH spend AS (
    SELECT strftime(segments_date, '%Y-%m') AS month, campaign_name AS campaign,
           CAST(SUM(metrics_cost_micros) AS DOUBLE) / 1000000.0 AS spend
    FROM ad_stats WHERE campaign_name IS NOT NULL GROUP BY 1, 2
), opens AS (
    SELECT strftime(try_strptime(event_date, '%Y%m%d'), '%Y-%m') AS month,
           session_traffic_source_last_click.google_ads_campaign.campaign_name AS campaign,
           COUNT(*) AS first_opens, COUNT(DISTINCT user_pseudo_id) AS devices
    FROM app_events
    WHERE event_name = 'first_open' AND session_traffic_source_last_click.google_ads_campaign.campaign_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT COALESCE(s.month, o.month) AS month, COALESCE(s.campaign, o.campaign) AS campaign, s.spend,
       COALESCE(o.first_opens, 0) AS first_opens, COALESCE(o.devices, 0) AS devices,
       CASE WHEN o.first_opens > 0 THEN s.spend / o.first_opens END AS cost_per_first_open
FROM spend s FULL JOIN opens o ON s.month = o.month AND s.campaign = o.campaign
