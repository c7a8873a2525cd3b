-- Customers, incidents and cleared activity of their card holder ids per fraud risk level.
WITH led AS (
    SELECT sender_id, COUNT(*) AS tx, SUM(COALESCE(CAST(debit."integer" AS DOUBLE), debit."float")) AS debit
    FROM cleared_transactions WHERE sender_id IS NOT NULL GROUP BY 1
)
SELECT d.fraud_risk.status_level AS level, COUNT(*) AS customers,
       CAST(COALESCE(SUM(d.fraud_risk.incident_reports), 0) AS BIGINT) AS incidents,
       CAST(COALESCE(SUM(l.tx), 0) AS BIGINT) AS transactions,
       COALESCE(SUM(l.debit), 0.0) AS debit_total
FROM customer_docs d LEFT JOIN led l ON d.bank_account.card_holder_id = l.sender_id
GROUP BY 1
