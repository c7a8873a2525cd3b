-- Users who opened the app a week before the newest event or earlier and never deposited.
WITH users AS (
    SELECT distinct_id, MIN(time) FILTER (event_name = '$ae_first_open') AS opened_at,
           MIN(time) FILTER (event_name = 'create_customer_complete') AS registered_at,
           MIN(time) FILTER (event_name = 'account_issued') AS issued_at, COUNT(*) FILTER (event_name = 'account_deposit') AS deposits
    FROM product_events WHERE time IS NOT NULL GROUP BY 1
)
SELECT distinct_id, opened_at, CASE WHEN issued_at IS NOT NULL THEN 'issued' WHEN registered_at IS NOT NULL THEN 'registered' ELSE 'opened' END AS stage,
       COALESCE(issued_at, registered_at, opened_at) AS stage_at
FROM users WHERE deposits = 0 AND opened_at + INTERVAL 168 HOUR <= (SELECT MAX(time) FROM product_events)
