-- Rows and distinct clicks per UTC day and link.
SELECT CAST(timezone('UTC', clicked_at) AS DATE) AS day, link_id, COUNT(*) AS rows, COUNT(DISTINCT click_id) AS clicks
FROM link_clicks
GROUP BY 1, 2
