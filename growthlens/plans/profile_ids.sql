-- One row per exact full name: the newest customer document, its card link and deposit-event id, and the
-- resolved customer id; shared by the profile report SQL.
SELECT COALESCE(card.linked_to_customer_id, ev.customer_id) AS customer_id,
       doc.u_id, doc.full_name AS full_name_source_customer_collection, doc.created_at AS created_at_datetime,
       doc.date_issued, doc.plan AS billing_account_type, card.status AS status_from_cards,
       card.linked_to_customer_id, card.date_linked, ev.customer_id AS customer_id_source_mixpanel
FROM (
    SELECT * FROM (
        SELECT u_id, first_name || ' ' || last_name AS full_name, timezone('UTC', created_at.date_time) AS created_at,
               timezone('UTC', bank_account.date_issued) AS date_issued,
               CASE WHEN billing.account_type = 'Professional' THEN 'Subscriber' ELSE billing.account_type END AS plan,
               row_number() OVER (PARTITION BY first_name || ' ' || last_name
                                  ORDER BY created_at.date_time DESC NULLS LAST, u_id) AS rn
        FROM customer_docs
    ) WHERE rn = 1
) doc
LEFT JOIN (
    SELECT * FROM (
        SELECT lower(linked_to_customer_name) AS lname, linked_to_customer_id, status,
               timezone('UTC', date_linked) AS date_linked,
               row_number() OVER (PARTITION BY lower(linked_to_customer_name)
                                  ORDER BY date_linked DESC NULLS LAST, customer_id NULLS FIRST, status NULLS FIRST,
                                           linked_to_customer_id NULLS FIRST) AS rn
        FROM cards WHERE linked_to_customer_name IS NOT NULL
    ) WHERE rn = 1
) card ON lower(doc.full_name) = card.lname
LEFT JOIN (
    SELECT lower(name) AS lname, MIN(customer_id) AS customer_id FROM (
        SELECT name, customer_id, row_number() OVER (PARTITION BY name ORDER BY time DESC NULLS LAST,
                                                      customer_id NULLS FIRST) AS rn
        FROM (
            SELECT time,
                   CASE WHEN json_valid(properties) AND json_type(properties, '$.customer_name') IN ('VARCHAR', 'BOOLEAN')
                        THEN json_extract_string(properties, '$.customer_name') END AS name,
                   CASE WHEN json_valid(properties) AND json_type(properties, '$.customer_id') IN ('VARCHAR', 'BOOLEAN')
                        THEN json_extract_string(properties, '$.customer_id') END AS customer_id
            FROM product_events WHERE event_name = 'account_deposit'
        )
    ) WHERE rn = 1 AND name IS NOT NULL
    GROUP BY 1
) ev ON lower(doc.full_name) = ev.lname
