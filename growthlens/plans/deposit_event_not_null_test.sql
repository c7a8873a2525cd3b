-- The deposit events' name is never NULL.
SELECT 'not_null_deposit_events_event_name' AS test, COUNT(*) FILTER (WHERE event_name IS NULL) AS failures,
       COUNT(*) FILTER (WHERE event_name IS NULL) = 0 AS passed
FROM product_events
WHERE event_name = 'account_deposit'
