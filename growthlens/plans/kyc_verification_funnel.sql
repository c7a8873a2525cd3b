-- Customers per account status and verification status, trimmed and upper-cased.
SELECT upper(trim(account_status)) AS account_status,
       upper(trim(smile_identity_verification.smile_identity_status)) AS verification,
       COUNT(*) AS customers
FROM customer_docs
GROUP BY 1, 2
