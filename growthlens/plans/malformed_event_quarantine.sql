-- Events that cannot be used, with the first reason that applies.
SELECT user_id, distinct_id, event_name, timezone('UTC', time) AS time, properties,
       CASE WHEN event_name IS NULL THEN 'null_event_name'
            WHEN time IS NULL THEN 'null_time'
            ELSE 'bad_properties' END AS reason
FROM product_events
WHERE event_name IS NULL OR time IS NULL OR properties IS NULL OR NOT json_valid(properties)
   OR json_type(properties) <> 'OBJECT'
