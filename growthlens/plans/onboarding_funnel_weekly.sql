-- Users by the Sunday week of their first dated open, and those issued an account or depositing at or after it.
WITH users AS (
    SELECT distinct_id,
           MIN(time) FILTER (WHERE event_name = '$ae_first_open') AS open,
           MAX(time) FILTER (WHERE event_name = 'account_issued') AS last_issue,
           MAX(time) FILTER (WHERE event_name = 'account_deposit') AS last_deposit
    FROM product_events
    GROUP BY 1
)
SELECT CAST(timezone('UTC', open) AS DATE) - CAST(dayofweek(CAST(timezone('UTC', open) AS DATE)) AS INTEGER) AS week_start,
       COUNT(*) AS opened,
       COUNT(*) FILTER (WHERE last_issue >= open) AS issued,
       COUNT(*) FILTER (WHERE last_deposit >= open) AS deposited,
       COUNT(*) FILTER (WHERE last_issue >= open) / COUNT(*) AS issue_rate,
       COUNT(*) FILTER (WHERE last_deposit >= open) / COUNT(*) AS deposit_rate
FROM users
WHERE open IS NOT NULL
GROUP BY 1
