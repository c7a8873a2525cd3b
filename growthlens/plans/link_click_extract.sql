-- Clicks on the referral link during 2023, both ends inclusive.
SELECT click_id, link_id, timezone('UTC', clicked_at) AS clicked_at, channel, campaign, os
FROM link_clicks
WHERE link_id = 'lnk_refer'
  AND CAST(timezone('UTC', clicked_at) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
