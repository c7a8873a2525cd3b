-- Cleared rows whose balance after payment is not balance before minus debit plus credit.
WITH v AS (
    SELECT transaction_id, sender_id,
           COALESCE(CAST(running_account_balance_before_payment."integer" AS DOUBLE), running_account_balance_before_payment."float") AS before,
           COALESCE(CAST(debit."integer" AS DOUBLE), debit."float") AS debit,
           COALESCE(CAST(credit."integer" AS DOUBLE), credit."float") AS credit,
           COALESCE(CAST(running_account_balance_after_payment."integer" AS DOUBLE), running_account_balance_after_payment."float") AS after
    FROM cleared_transactions
)
SELECT transaction_id, sender_id, before - debit + credit AS expected, after AS actual,
       after - (before - debit + credit) AS difference
FROM v
WHERE before IS NOT NULL AND debit IS NOT NULL AND credit IS NOT NULL AND after IS NOT NULL
  AND abs(before - debit + credit - after) > 0.005
