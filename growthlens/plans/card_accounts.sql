-- Every card with the plan of each profile whose name matches the card's holder name ignoring case.
WITH profile AS (
    SELECT lower(first_name || ' ' || last_name) AS lname,
           CASE WHEN billing.account_type = 'Professional' THEN 'Subscriber' ELSE billing.account_type END AS plan
    FROM (
        SELECT *, row_number() OVER (PARTITION BY first_name || ' ' || last_name
                                     ORDER BY created_at.date_time DESC NULLS LAST, u_id) AS rn
        FROM customer_docs
    )
    WHERE rn = 1 AND first_name IS NOT NULL AND last_name IS NOT NULL
)
SELECT c.linked_to_customer_id, timezone('UTC', c.date_linked) AS date_linked, c.customer_id,
       c.linked_to_customer_name, c.status, c.location_linked.lat AS lat, c.location_linked.long AS long,
       p.plan AS billing_account_type
FROM cards c LEFT JOIN profile p ON lower(c.linked_to_customer_name) = p.lname
