-- Cleared and pending entries per month and category, and the pending ones whose id never cleared.
WITH kinds(category, kind, side) AS (VALUES
    ('Deposit', 'flexpay', 'credit'), ('Card Transactions Volume', 'flexpay', 'debit'), ('Deposit', 'salary', ''), ('Deposit', 'account_deposit', ''),
    ('Deposit', 'one_voucher_redeem', ''), ('Deposit', 'absa_atm_deposit', ''), ('Deposit Volume', 'invoice', ''), ('Lending Repayment', 'advance_payback', ''),
    ('Lending Volume', 'advance_transfer', ''), ('Lending Volume', 'credit_transfer', ''), ('Total Credit Limit', 'advance_issued', ''),
    ('Lending Revenue', 'credit_payment', ''), ('Once-off Revenue', 'card_replacement_at_branch', ''), ('Once-off Revenue', 'card_order_fee', ''),
    ('Once-off Revenue', 'card_replacement_with_pargo', ''), ('Once-off Revenue', 'card_replacement', ''), ('Once-off Revenue', 'card_replacement_fee', ''),
    ('Subscription Revenue', 'monthly_account_fee', ''), ('Transfers', 'bank_eft', ''), ('No Revenue (Transfers)', 'peer_to_peer', ''),
    ('VAS', 'airtime_purchase', ''), ('VAS', 'one_voucher_purchase', ''), ('VAS', 'electricity_purchase', ''), ('VAS', 'water_meter_purchase', ''), ('VAS', 'takealot', ''),
    ('Other', 'pargo_card_order', ''), ('Volume Based Revenue', 'cash_express', ''), ('Investment', 'savings_deposit', ''), ('Investment', 'vault_deposit', ''),
    ('Investment', 'savings_auto_deposit', ''), ('Investment Withdrawal', 'savings_cashout', ''), ('Investment Withdrawal', 'vault_cashout', '')
), entries AS (
    SELECT transaction_type, date, COALESCE(debit."integer"::DOUBLE, debit."float") AS paid, COALESCE(credit."integer"::DOUBLE, credit."float") AS received,
           false AS pending, false AS never
    FROM cleared_transactions
    UNION ALL
    SELECT transaction_type, date, COALESCE(debit."integer"::DOUBLE, debit."float"), credit::DOUBLE, true,
           transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM cleared_transactions WHERE transaction_id IS NOT NULL)
    FROM uncleared_transactions
), sided AS (
    SELECT *, COALESCE(paid, 0) + COALESCE(received, 0) AS volume,
           CASE WHEN transaction_type <> 'flexpay' THEN '' WHEN received <> 0 THEN 'credit' WHEN paid <> 0 THEN 'debit' END AS side
    FROM entries
)
SELECT strftime(timezone('UTC', date), '%Y-%m') AS month, COALESCE(category, 'Unknown') AS category,
       COUNT(*) FILTER (WHERE NOT pending) AS cleared_entries, COALESCE(SUM(volume) FILTER (WHERE NOT pending), 0) AS cleared_volume,
       COUNT(*) FILTER (WHERE pending) AS pending_entries, COALESCE(SUM(volume) FILTER (WHERE pending), 0) AS pending_volume,
       COUNT(*) FILTER (WHERE never) AS never_cleared_entries, COALESCE(SUM(volume) FILTER (WHERE never), 0) AS never_cleared_volume
FROM sided LEFT JOIN kinds ON kind = transaction_type AND kinds.side = sided.side
GROUP BY 1, 2
