-- The ten banks receiving the most outgoing bank transfers.
WITH banks AS (
    SELECT upper(trim(receiver_bank_name)) AS bank, COUNT(*) AS transfers,
           SUM(COALESCE(CAST(debit."integer" AS DOUBLE), debit."float")) AS value
    FROM cleared_transactions
    WHERE transaction_type = 'bank_eft' AND receiver_bank_name IS NOT NULL
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY transfers DESC, value DESC NULLS LAST, bank) AS INTEGER) AS rank,
       bank, transfers, value
FROM banks
ORDER BY rank
LIMIT 10
