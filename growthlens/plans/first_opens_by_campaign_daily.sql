-- Daily first opens and distinct devices per campaign source and channel group.
SELECT event_date,
       session_traffic_source_last_click.cross_channel_campaign.source AS source,
       session_traffic_source_last_click.cross_channel_campaign.primary_channel_group AS channel_group,
       COUNT(*) AS first_opens,
       COUNT(DISTINCT user_pseudo_id) AS devices
FROM app_events
WHERE event_name = 'first_open'
GROUP BY 1, 2, 3
