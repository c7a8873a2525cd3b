-- uses: profile_ids
-- Mean seconds from sign-up to each sender's first merged ledger row, by day, Sunday week, month and all time.
WITH merged AS (
    SELECT COALESCE(t.transaction_id, u.transaction_id) AS transaction_id,
           COALESCE(t.sender_id, u.sender_id) AS sender_id, timezone('UTC', COALESCE(t.date, u.date)) AS date
    FROM cleared_transactions t FULL JOIN uncleared_transactions u ON t.transaction_id = u.transaction_id
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sender_id ORDER BY date NULLS FIRST, transaction_id NULLS FIRST) AS rn
        FROM merged
    ) WHERE rn = 1
), v AS (
    SELECT f.date, date_sub('second', p.created_at_datetime, f.date) AS seconds
    FROM firsts f JOIN profile_ids p ON f.sender_id = p.customer_id
), labelled AS (
    SELECT strftime(CAST(date AS DATE), '%Y-%m-%d') AS d,
           strftime(CAST(date AS DATE) - CAST(dayofweek(CAST(date AS DATE)) AS INTEGER), '%Y-%m-%d') || ' to ' ||
           strftime(CAST(date AS DATE) - CAST(dayofweek(CAST(date AS DATE)) AS INTEGER) + 6, '%Y-%m-%d') AS w,
           strftime(date, '%Y-%m') || '-01 00:00:00+00' AS m, seconds
    FROM v
)
SELECT 'Daily' AS period, d AS period_value, AVG(seconds) AS avg_seconds FROM labelled GROUP BY d
UNION ALL SELECT 'Weekly', w, AVG(seconds) FROM labelled GROUP BY w
UNION ALL SELECT 'Monthly', m, AVG(seconds) FROM labelled GROUP BY m
UNION ALL SELECT 'All-Time', 'All-Time', AVG(seconds) FROM labelled
