-- uses: priced_ledger
-- Active senders and revenue per cohort month and month offset, every offset.
WITH rows AS (
    SELECT sender_id, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month,
           COALESCE(revenue_bank_eft, 0) + COALESCE(mrr_amount, 0) + COALESCE(VAS_revenue, 0) AS revenue
    FROM priced_ledger WHERE sender_id IS NOT NULL AND date IS NOT NULL
), cohorts AS (
    SELECT sender_id, MIN(month) AS cohort FROM rows GROUP BY 1
)
SELECT c.cohort AS cohort_date, CAST(date_diff('month', c.cohort, r.month) AS INTEGER) AS month_offset,
       COUNT(DISTINCT r.sender_id) AS active_senders, SUM(r.revenue) AS revenue
FROM rows r JOIN cohorts c USING (sender_id)
GROUP BY 1, 2
