-- uses: priced_ledger
-- Value-added-services purchases, volume and commission per month and type.
SELECT strftime(date, '%Y-%m') AS month, transaction_type, COUNT(*) AS purchases,
       CASE WHEN COUNT(debit) + COUNT(credit) > 0 THEN COALESCE(SUM(debit), 0) + COALESCE(SUM(credit), 0) END AS volume,
       SUM(VAS_revenue) AS commission
FROM priced_ledger
WHERE transaction_category = 'VAS' OR transaction_type = 'one_voucher_redeem'
GROUP BY 1, 2
