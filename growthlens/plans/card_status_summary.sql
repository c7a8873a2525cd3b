-- Cards and distinct holders per lower-cased card status and the holder profile's plan.
WITH profile AS (
    SELECT lower(first_name || ' ' || last_name) AS lname,
           CASE WHEN billing.account_type = 'Professional' THEN 'Subscriber' ELSE billing.account_type END AS plan
    FROM (
        SELECT *, row_number() OVER (PARTITION BY first_name || ' ' || last_name
                                     ORDER BY created_at.date_time DESC NULLS LAST, u_id) AS rn
        FROM customer_docs
    )
    WHERE rn = 1 AND first_name IS NOT NULL AND last_name IS NOT NULL
), accounts AS (
    SELECT c.status, c.linked_to_customer_id, p.plan AS billing_account_type
    FROM cards c LEFT JOIN profile p ON lower(c.linked_to_customer_name) = p.lname
)
SELECT lower(status) AS status, billing_account_type, COUNT(*) AS cards, COUNT(DISTINCT linked_to_customer_id) AS holders
FROM accounts
GROUP BY 1, 2
