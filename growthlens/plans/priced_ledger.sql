-- The merged ledger with each row's plan, category and revenue measures; shared by the ledger report SQL.
-- rules: what each cleared type means. side: the rule holds when that side of the entry is the one with an amount;
-- plan: it holds for that billing plan (none: no plan); fee: fixed fee earned; recurring: the debit is recurring
-- revenue; share of the debit or credit that is commission.
WITH rules(kind, side, plan, category, fee, recurring, of_debit, of_credit) AS (VALUES
    ('absa_atm_deposit', NULL, NULL, 'Deposit', 0.0, false, NULL, NULL),
    ('account_deposit', NULL, NULL, 'Deposit', 0.0, false, NULL, NULL),
    ('advance_issued', NULL, NULL, 'Total Credit Limit', 0.0, false, NULL, NULL),
    ('advance_payback', NULL, NULL, 'Lending Repayment', 0.0, false, NULL, NULL),
    ('advance_transfer', NULL, NULL, 'Lending Volume', 0.0, false, NULL, NULL),
    ('airtime_purchase', NULL, NULL, 'VAS', 0.0, false, 0.025, NULL),
    ('bank_eft', NULL, 'BASIC', 'Transfers Revenue', 8.5, false, NULL, NULL),
    ('bank_eft', NULL, 'FREE', 'Transfers', 0.0, false, NULL, NULL),
    ('bank_eft', NULL, 'PROFESSIONAL', 'Transfers', 0.0, false, NULL, NULL),
    ('bank_eft', NULL, 'none', 'Transfers', 0.0, false, NULL, NULL),
    ('card_order_fee', NULL, NULL, 'Once-off Revenue', 0.0, true, NULL, NULL),
    ('card_replacement', NULL, NULL, 'Once-off Revenue', 0.0, true, NULL, NULL),
    ('card_replacement-fee', NULL, NULL, 'Unknown', 0.0, true, NULL, NULL),
    ('card_replacement_at_branch', NULL, NULL, 'Once-off Revenue', 0.0, true, NULL, NULL),
    ('card_replacement_fee', NULL, NULL, 'Once-off Revenue', 0.0, false, NULL, NULL),
    ('card_replacement_with_pargo', NULL, NULL, 'Once-off Revenue', 0.0, true, NULL, NULL),
    ('cash_express', NULL, NULL, 'Volume Based Revenue', 0.0, true, NULL, NULL),
    ('credit_payment', NULL, NULL, 'Lending Revenue', 0.0, true, NULL, NULL),
    ('credit_transfer', NULL, NULL, 'Lending Volume', 0.0, false, NULL, NULL),
    ('electricity_purchase', NULL, NULL, 'VAS', 0.0, false, 0.025, NULL),
    ('flexpay', 'credit', NULL, 'Deposit', 0.0, false, NULL, NULL),
    ('flexpay', 'debit', NULL, 'Card Transactions Volume', 0.0, false, NULL, NULL),
    ('invoice', NULL, NULL, 'Deposit Volume', 0.0, false, NULL, NULL),
    ('monthly_account_fee', NULL, NULL, 'Subscription Revenue', 0.0, true, NULL, NULL),
    ('one_voucher_purchase', NULL, NULL, 'VAS', 0.0, false, 0.025, NULL),
    ('one_voucher_redeem', NULL, NULL, 'Deposit', 0.0, false, NULL, 0.05),
    ('pargo_card_order', NULL, NULL, 'Other', 0.0, false, NULL, NULL),
    ('peer_to_peer', NULL, NULL, 'No Revenue (Transfers)', 0.0, false, NULL, NULL),
    ('salary', NULL, NULL, 'Deposit', 0.0, false, NULL, NULL),
    ('savings_auto_deposit', NULL, NULL, 'Investment', 0.0, false, NULL, NULL),
    ('savings_cashout', NULL, NULL, 'Investment Withdrawal', 0.0, false, NULL, NULL),
    ('savings_deposit', NULL, NULL, 'Investment', 0.0, false, NULL, NULL),
    ('takealot', NULL, NULL, 'VAS', 0.0, false, 0.025, NULL),
    ('vault_cashout', NULL, NULL, 'Investment Withdrawal', 0.0, false, NULL, NULL),
    ('vault_deposit', NULL, NULL, 'Investment', 0.0, false, NULL, NULL),
    ('water_meter_purchase', NULL, NULL, 'VAS', 0.0, false, 0.025, NULL)
), plans AS (
    SELECT lower(first_name || ' ' || last_name) AS holder,
           arg_min(COALESCE(billing.account_type, ''), (-COALESCE(epoch_us(created_at.date_time), -1e18), u_id)) AS stored
    FROM customer_docs
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    GROUP BY first_name || ' ' || last_name, holder
), cleared AS (
    SELECT *, COALESCE(debit."integer"::DOUBLE, debit."float") AS paid, COALESCE(credit."integer"::DOUBLE, credit."float") AS received
    FROM cleared_transactions
), pending AS (
    SELECT *, COALESCE(debit."integer"::DOUBLE, debit."float") AS paid, credit::DOUBLE AS received FROM uncleared_transactions
), merged AS (
    SELECT COALESCE(c.transaction_id, q.transaction_id) AS transaction_id,
           COALESCE(c.transaction_type, q.transaction_type) AS transaction_type,
           COALESCE(c.sender_id, q.sender_id) AS sender_id,
           timezone('UTC', COALESCE(c.date, q.date)) AS date,
           COALESCE(c.merchant_id, q.merchant_id) AS merchant_id,
           COALESCE(c.paid, q.paid) AS debit, COALESCE(c.received, q.received) AS credit,
           c.transaction_type AS kind, c.paid, c.received, lower(c.sender_name) AS holder,
           CASE WHEN c.received <> 0 THEN 'credit' WHEN c.paid <> 0 THEN 'debit' END AS side
    FROM cleared c FULL JOIN pending q ON c.transaction_id = q.transaction_id
), planned AS (
    SELECT m.*, CASE stored WHEN 'Professional' THEN 'Subscriber' WHEN '' THEN NULL ELSE stored END AS billing_account_type
    FROM merged m LEFT JOIN plans USING (holder)
)
SELECT transaction_id, transaction_type, sender_id, date, merchant_id, debit, credit, billing_account_type,
       COALESCE(category, 'Unknown') AS transaction_category,
       COALESCE(fee, 0.0)::DOUBLE AS revenue_bank_eft,
       CASE WHEN recurring THEN paid ELSE COALESCE(fee, 0.0)::DOUBLE END AS mrr_amount,
       CASE WHEN of_debit IS NOT NULL THEN paid * of_debit::DOUBLE WHEN of_credit IS NOT NULL THEN received * of_credit::DOUBLE
            ELSE 0.0 END AS VAS_revenue
FROM planned LEFT JOIN rules ON planned.kind = rules.kind AND COALESCE(rules.side = planned.side, rules.side IS NULL)
                            AND COALESCE(rules.plan, billing_account_type, 'none') = COALESCE(billing_account_type, 'none')
