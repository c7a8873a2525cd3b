-- uses: priced_ledger
-- The ten merchants per month with the largest debit volume.
WITH m AS (
    SELECT strftime(date, '%Y-%m') AS month, merchant_id, COALESCE(SUM(debit), 0.0) AS volume, COUNT(*) AS transactions
    FROM priced_ledger WHERE merchant_id IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY volume DESC, transactions DESC, merchant_id) AS rank
    FROM m
)
SELECT month, CAST(rank AS INTEGER) AS rank, merchant_id, volume, transactions FROM r WHERE rank <= 10
