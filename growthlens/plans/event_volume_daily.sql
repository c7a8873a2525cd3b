-- Daily rows, distinct users and distinct string insert ids per event name.
SELECT CAST(timezone('UTC', time) AS DATE) AS day, event_name, COUNT(*) AS rows, COUNT(DISTINCT distinct_id) AS users,
       COUNT(DISTINCT CASE WHEN json_valid(properties) AND json_type(properties, '$."$insert_id"') = 'VARCHAR'
                           THEN json_extract_string(properties, '$."$insert_id"') END) AS events
FROM product_events
GROUP BY 1, 2
