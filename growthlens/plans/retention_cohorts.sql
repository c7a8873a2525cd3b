-- Distinct active senders per cohort month and offset 0 to 11 over the merged ledgers.
WITH merged AS (
    SELECT COALESCE(t.sender_id, u.sender_id) AS sender_id, COALESCE(t.date, u.date) AS date
    FROM cleared_transactions t FULL JOIN uncleared_transactions u ON t.transaction_id = u.transaction_id
), activity AS (
    SELECT DISTINCT sender_id, CAST(date_trunc('month', CAST(timezone('UTC', date) AS DATE)) AS DATE) AS month
    FROM merged WHERE sender_id IS NOT NULL
), cohorts AS (
    SELECT sender_id, MIN(month) AS cohort FROM activity GROUP BY 1
), cells AS (
    SELECT c.cohort, date_diff('month', c.cohort, a.month) AS k, COUNT(*) AS n
    FROM activity a JOIN cohorts c USING (sender_id)
    GROUP BY 1, 2
)
SELECT cohort AS cohort_date, strftime(cohort, '%Y-%m') AS cohort_year_month,
       MAX(n) FILTER (WHERE k = 0) AS month_0, MAX(n) FILTER (WHERE k = 1) AS month_1,
       MAX(n) FILTER (WHERE k = 2) AS month_2, MAX(n) FILTER (WHERE k = 3) AS month_3,
       MAX(n) FILTER (WHERE k = 4) AS month_4, MAX(n) FILTER (WHERE k = 5) AS month_5,
       MAX(n) FILTER (WHERE k = 6) AS month_6, MAX(n) FILTER (WHERE k = 7) AS month_7,
       MAX(n) FILTER (WHERE k = 8) AS month_8, MAX(n) FILTER (WHERE k = 9) AS month_9,
       MAX(n) FILTER (WHERE k = 10) AS month_10, MAX(n) FILTER (WHERE k = 11) AS month_11
FROM cells
GROUP BY cohort
ORDER BY cohort NULLS FIRST
