-- Each dated first open with the user's first strictly later deposit.
SELECT o.distinct_id, timezone('UTC', o.time) AS first_open_time, timezone('UTC', MIN(d.time)) AS deposit_time,
       date_sub('second', o.time, MIN(d.time)) AS time_to_deposit_seconds
FROM (SELECT *, row_number() OVER () AS rid FROM product_events WHERE event_name = '$ae_first_open' AND time IS NOT NULL) o
JOIN product_events d ON d.distinct_id = o.distinct_id AND d.event_name = 'account_deposit' AND d.time > o.time
GROUP BY o.rid, o.distinct_id, o.time
