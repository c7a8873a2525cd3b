-- uses: priced_ledger
-- Transactions, volumes and revenue measures per month and category.
SELECT strftime(date, '%Y-%m') AS month, transaction_category, COUNT(*) AS transactions,
       SUM(debit) AS debit_total, SUM(credit) AS credit_total, SUM(revenue_bank_eft) AS revenue_bank_eft,
       SUM(mrr_amount) AS mrr_amount, SUM(VAS_revenue) AS VAS_revenue
FROM priced_ledger
GROUP BY 1, 2
