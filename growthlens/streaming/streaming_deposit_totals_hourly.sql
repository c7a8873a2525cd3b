-- Hourly deposit events, depositors and amounts parsed from plain numbers.
WITH dep AS (
    SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', time)) AS window_start, distinct_id,
           CASE WHEN json_valid(properties)
                     AND json_type(properties, '$.amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN trim(json_extract_string(properties, '$.amount')) END AS amount_text
    FROM product_events
    WHERE event_name = 'account_deposit' AND time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(*) AS deposits,
       COUNT(DISTINCT distinct_id) AS depositors,
       SUM(CASE WHEN regexp_full_match(amount_text, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(amount_text AS DOUBLE) END)
           AS total_amount
FROM dep
GROUP BY 1
