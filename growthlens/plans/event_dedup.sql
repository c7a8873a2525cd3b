-- One row per event identity: complete rows by (name, distinct id, time, string insert id), keeping the smallest
-- properties text; rows lacking any of these only lose exact copies.
WITH ided AS (
    SELECT user_id, distinct_id, event_name, time, properties,
           CASE WHEN json_valid(properties) AND json_type(properties, '$."$insert_id"') = 'VARCHAR'
                THEN json_extract_string(properties, '$."$insert_id"') END AS iid
    FROM product_events
), complete AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_name, distinct_id, time, iid
                                     ORDER BY properties NULLS FIRST, user_id NULLS FIRST) AS rn
        FROM ided
        WHERE event_name IS NOT NULL AND distinct_id IS NOT NULL AND time IS NOT NULL AND iid IS NOT NULL
    ) WHERE rn = 1
)
SELECT user_id, distinct_id, event_name, timezone('UTC', time) AS time, properties FROM complete
UNION ALL
SELECT DISTINCT user_id, distinct_id, event_name, timezone('UTC', time) AS time, properties FROM ided
WHERE event_name IS NULL OR distinct_id IS NULL OR time IS NULL OR iid IS NULL
