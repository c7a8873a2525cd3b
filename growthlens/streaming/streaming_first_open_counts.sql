-- First opens and distinct devices per last-click campaign source.
SELECT session_traffic_source_last_click.cross_channel_campaign.source AS source, COUNT(*) AS first_opens,
       COUNT(DISTINCT user_pseudo_id) AS devices
FROM app_events
WHERE event_name = 'first_open'
GROUP BY 1
