-- Plan validity intervals: the previous plan until its change, then the current plan.
SELECT u_id, billing.billing_update.previous_account_type AS plan, timezone('UTC', created_at.date_time) AS valid_from,
       timezone('UTC', billing.billing_update.updated_on) AS valid_to, false AS is_current
FROM customer_docs
WHERE billing.account_type IS NOT NULL AND billing.billing_update.updated_on IS NOT NULL
  AND billing.billing_update.previous_account_type IS NOT NULL
UNION ALL
SELECT u_id, billing.account_type,
       CASE WHEN billing.billing_update.updated_on IS NOT NULL AND billing.billing_update.previous_account_type IS NOT NULL
            THEN timezone('UTC', billing.billing_update.updated_on) ELSE timezone('UTC', created_at.date_time) END,
       NULL, true
FROM customer_docs
WHERE billing.account_type IS NOT NULL
