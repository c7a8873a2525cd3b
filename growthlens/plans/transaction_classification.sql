-- uses: priced_ledger
-- Category of every merged ledger row, from the cleared type and amounts and the sender's plan.
SELECT transaction_id, transaction_type, billing_account_type, transaction_category FROM priced_ledger
