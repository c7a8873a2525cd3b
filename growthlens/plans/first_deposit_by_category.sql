-- uses: priced_ledger
-- Per sender: first row of any kind and first row labelled a deposit, and whole days between them.
WITH s AS (
    SELECT sender_id, MIN(date) AS first_any_date,
           MIN(date) FILTER (WHERE transaction_category = 'Deposit') AS first_deposit_date
    FROM priced_ledger WHERE sender_id IS NOT NULL
    GROUP BY 1
)
SELECT *, date_sub('day', first_any_date, first_deposit_date) AS days_between FROM s
