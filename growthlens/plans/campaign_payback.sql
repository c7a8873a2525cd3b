-- uses: priced_ledger
-- Revenue of each campaign's customers up to every month, against the campaign's cost in the month it won them.
WITH opens AS (
    SELECT customer_id AS sender_id, session_traffic_source_last_click.google_ads_campaign.campaign_name AS campaign,
           CAST(date_trunc('month', make_timestamp(event_timestamp)) AS DATE) AS acquired_month,
           row_number() OVER (PARTITION BY customer_id ORDER BY event_timestamp, campaign NULLS LAST) AS place
    FROM device_links JOIN app_events USING (user_pseudo_id)
    WHERE event_name = 'first_open' AND customer_id IS NOT NULL
), won AS (
    SELECT * FROM opens WHERE place = 1 AND campaign IS NOT NULL
), spend AS (
    SELECT campaign_name AS campaign, CAST(date_trunc('month', segments_date) AS DATE) AS acquired_month, COALESCE(SUM(metrics_cost_micros), 0) / 1e6 AS ad_spend
    FROM ad_stats WHERE campaign_name IS NOT NULL GROUP BY ALL
), groups AS (
    SELECT campaign, acquired_month, COALESCE(ad_spend, 0) AS ad_spend, COALESCE(n, 0) AS acquired_customers
    FROM spend FULL JOIN (SELECT campaign, acquired_month, COUNT(*) AS n FROM won GROUP BY ALL) USING (campaign, acquired_month)
), months AS (
    SELECT groups.*, unnest(range(date_diff('month', acquired_month, (SELECT MAX(date)::DATE FROM priced_ledger)) + 1))::INT AS month_offset FROM groups
), earned AS (
    SELECT campaign, acquired_month, date_diff('month', acquired_month, date::DATE) AS k, SUM(COALESCE(mrr_amount, 0) + COALESCE(VAS_revenue, 0)) AS revenue
    FROM priced_ledger JOIN won USING (sender_id) WHERE date IS NOT NULL GROUP BY ALL
), summed AS (
    SELECT m.*, COALESCE(SUM(revenue), 0) AS cumulative_revenue
    FROM months m LEFT JOIN earned e ON m.campaign = e.campaign AND m.acquired_month = e.acquired_month AND e.k <= m.month_offset
    GROUP BY ALL
)
SELECT campaign, acquired_month, month_offset, ad_spend, acquired_customers, cumulative_revenue,
       CASE WHEN ad_spend <> 0 THEN cumulative_revenue / ad_spend END AS return_on_spend
FROM summed
