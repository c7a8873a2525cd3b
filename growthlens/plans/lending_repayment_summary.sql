-- uses: priced_ledger
-- Monthly credit limits granted, amounts lent and repaid, and lending revenue.
WITH m AS (
    SELECT strftime(date, '%Y-%m') AS month,
           COALESCE(SUM(credit) FILTER (WHERE transaction_category = 'Total Credit Limit'), 0.0) AS credit_limit_granted,
           COALESCE(SUM(credit) FILTER (WHERE transaction_category = 'Lending Volume'), 0.0) AS lent,
           COALESCE(SUM(debit) FILTER (WHERE transaction_category = 'Lending Repayment'), 0.0) AS repaid,
           COALESCE(SUM(debit) FILTER (WHERE transaction_category = 'Lending Revenue'), 0.0) AS lending_revenue
    FROM priced_ledger
    WHERE transaction_category IN ('Total Credit Limit', 'Lending Volume', 'Lending Repayment', 'Lending Revenue')
    GROUP BY 1
)
SELECT *, CASE WHEN lent <> 0 THEN repaid / lent END AS repayment_ratio FROM m
