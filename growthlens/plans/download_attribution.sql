-- First opens with their last-click campaign fields, the first 1000 in order of all columns.
SELECT event_date, event_name,
       session_traffic_source_last_click.manual_campaign.source AS manual_campaign,
       session_traffic_source_last_click.cross_channel_campaign.source AS cross_channel_campaign_source,
       session_traffic_source_last_click.cross_channel_campaign.source_platform AS cross_channel_campaign_source_platform,
       session_traffic_source_last_click.cross_channel_campaign.primary_channel_group AS cross_channel_campaign_channel_group,
       session_traffic_source_last_click.google_ads_campaign.campaign_name AS google_ads_campaign,
       session_traffic_source_last_click.google_ads_campaign.ad_group_name AS google_ads_campaign_ads_group,
       session_traffic_source_last_click.google_ads_campaign.account_name AS google_ads_campaign_account_name
FROM app_events
WHERE event_name = 'first_open'
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST, 6 NULLS FIRST,
         7 NULLS FIRST, 8 NULLS FIRST, 9 NULLS FIRST
LIMIT 1000
