-- uses: priced_ledger
-- Transfer fee, recurring revenue and value-added-services commission of every merged ledger row.
SELECT transaction_id, transaction_type, transaction_category, revenue_bank_eft, mrr_amount, VAS_revenue FROM priced_ledger
