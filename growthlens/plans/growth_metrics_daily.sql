-- The growth dashboard by day; active senders are counted anew over each day's last 1, 7 and 30 days.
WITH active AS (
    SELECT DISTINCT sender_id, CAST(timezone('UTC', date) AS DATE) AS day FROM cleared_transactions WHERE sender_id IS NOT NULL AND date IS NOT NULL
), firsts AS (
    SELECT event_name, distinct_id, CAST(timezone('UTC', MIN(time)) AS DATE) AS day
    FROM product_events WHERE event_name IN ('$ae_first_open', 'account_deposit') AND time IS NOT NULL GROUP BY 1, 2
), facts AS (
    SELECT segments_date AS day, true AS reported, metrics_cost_micros / 1e6 AS spend, 0 AS installs, 0 AS opened, 0 AS signed, 0 AS issued, 0 AS deposited, 0 AS moved FROM ad_stats
    UNION ALL SELECT CAST(timezone('UTC', date_created) AS DATE), true, 0, installs, 0, 0, 0, 0, 0 FROM installs
    UNION ALL SELECT day, false, 0, 0, (event_name = '$ae_first_open')::INT, 0, 0, (event_name = 'account_deposit')::INT, 0 FROM firsts
    UNION ALL SELECT CAST(timezone('UTC', created_at.date_time) AS DATE), false, 0, 0, 0, 1, 0, 0, 0 FROM customer_docs
    UNION ALL SELECT CAST(timezone('UTC', bank_account.date_issued) AS DATE), false, 0, 0, 0, 0, 1, 0, 0 FROM customer_docs
    UNION ALL SELECT day, false, 0, 0, 0, 0, 0, 0, 1 FROM active
), days AS (
    SELECT day, COALESCE(SUM(spend), 0) AS ad_spend, COALESCE(SUM(installs), 0)::BIGINT AS installs, SUM(opened)::BIGINT AS first_open_users,
           SUM(signed)::BIGINT AS sign_ups, SUM(issued)::BIGINT AS accounts_issued, SUM(deposited)::BIGINT AS first_depositors, SUM(moved)::BIGINT AS active_1d
    FROM facts WHERE day IS NOT NULL GROUP BY day
)
SELECT days.*, (SELECT COUNT(DISTINCT sender_id) FROM active a WHERE a.day BETWEEN days.day - 6 AND days.day) AS active_7d,
       (SELECT COUNT(DISTINCT sender_id) FROM active a WHERE a.day BETWEEN days.day - 29 AND days.day) AS active_30d
FROM days
