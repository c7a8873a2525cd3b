-- Data tests on the cleared ledger.
SELECT test, failures, failures = 0 AS passed FROM (
    SELECT 'not_null_transaction_id' AS test, COUNT(*) FILTER (WHERE transaction_id IS NULL) AS failures
    FROM cleared_transactions
    UNION ALL
    SELECT 'unique_transaction_id', COALESCE(SUM(n), 0) FROM (
        SELECT COUNT(*) AS n FROM cleared_transactions WHERE transaction_id IS NOT NULL
        GROUP BY transaction_id HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'accepted_values_transaction_type', COUNT(*) FILTER (WHERE transaction_type IS NULL OR transaction_type NOT IN (
        'flexpay', 'salary', 'account_deposit', 'one_voucher_redeem', 'absa_atm_deposit', 'invoice', 'advance_payback',
        'advance_transfer', 'credit_transfer', 'advance_issued', 'credit_payment', 'card_replacement_at_branch',
        'card_order_fee', 'card_replacement_with_pargo', 'card_replacement', 'card_replacement_fee',
        'monthly_account_fee', 'bank_eft', 'peer_to_peer', 'airtime_purchase', 'one_voucher_purchase',
        'electricity_purchase', 'water_meter_purchase', 'takealot', 'pargo_card_order', 'cash_express',
        'savings_deposit', 'vault_deposit', 'savings_auto_deposit', 'savings_cashout', 'vault_cashout'))
    FROM cleared_transactions
    UNION ALL
    SELECT 'not_null_date', COUNT(*) FILTER (WHERE date IS NULL) FROM cleared_transactions
    UNION ALL
    SELECT 'relationships_sender_id', COUNT(*) FROM cleared_transactions t
    WHERE t.sender_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards c WHERE c.customer_id = t.sender_id)
)
