-- Senders per campaign of their first app open, first active month and months since.
WITH activity AS (
    SELECT DISTINCT COALESCE(t.sender_id, u.sender_id) AS sender_id,
           CAST(date_trunc('month', timezone('UTC', COALESCE(t.date, u.date))) AS DATE) AS month
    FROM cleared_transactions t FULL JOIN uncleared_transactions u ON t.transaction_id = u.transaction_id
    WHERE COALESCE(t.sender_id, u.sender_id) IS NOT NULL AND COALESCE(t.date, u.date) IS NOT NULL
), opens AS (
    SELECT customer_id AS sender_id, session_traffic_source_last_click.google_ads_campaign.campaign_name AS campaign,
           row_number() OVER (PARTITION BY customer_id ORDER BY event_timestamp, campaign NULLS LAST) AS place
    FROM device_links JOIN app_events USING (user_pseudo_id)
    WHERE event_name = 'first_open'
), placed AS (
    SELECT sender_id, campaign, month, MIN(month) OVER (PARTITION BY sender_id) AS cohort_date
    FROM activity LEFT JOIN (SELECT * FROM opens WHERE place = 1) USING (sender_id)
), sizes AS (
    SELECT campaign, cohort_date, COUNT(DISTINCT sender_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT p.campaign, p.cohort_date, date_diff('month', p.cohort_date, month)::INT AS month_offset, MIN(cohort_size) AS cohort_size,
       COUNT(*) AS active_senders, COUNT(*) / MIN(cohort_size) AS retention_rate
FROM placed p JOIN sizes s ON p.cohort_date = s.cohort_date AND p.campaign IS NOT DISTINCT FROM s.campaign
GROUP BY 1, 2, 3
