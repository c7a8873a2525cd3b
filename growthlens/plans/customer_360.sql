-- uses: priced_ledger, profile_ids
-- Each profile with its plan, card status and lifetime activity of ledger rows whose sender is its customer id.
WITH act AS (
    SELECT sender_id, COUNT(*) AS transactions, SUM(debit) AS total_debit, SUM(credit) AS total_credit,
           MAX(date) AS last_transaction_date,
           SUM(COALESCE(revenue_bank_eft, 0) + COALESCE(mrr_amount, 0) + COALESCE(VAS_revenue, 0)) AS revenue
    FROM priced_ledger WHERE sender_id IS NOT NULL GROUP BY 1
)
SELECT p.full_name_source_customer_collection, p.customer_id, p.u_id, p.billing_account_type, p.status_from_cards,
       p.created_at_datetime, COALESCE(a.transactions, 0) AS transactions, COALESCE(a.total_debit, 0.0) AS total_debit,
       COALESCE(a.total_credit, 0.0) AS total_credit, a.last_transaction_date, COALESCE(a.revenue, 0.0) AS revenue
FROM profile_ids p LEFT JOIN act a ON p.customer_id = a.sender_id
