-- Documents linked, transitively, by a shared phone (spaces removed), email (trimmed, lower-cased) or card holder id.
WITH RECURSIVE links AS (
    SELECT u_id, 'phone:' || NULLIF(replace(phone_number, ' ', ''), '') AS link FROM customer_docs
    UNION ALL SELECT u_id, 'email:' || NULLIF(lower(trim(email)), '') FROM customer_docs
    UNION ALL SELECT u_id, 'holder:' || NULLIF(bank_account.card_holder_id, '') FROM customer_docs
), edges AS (
    SELECT DISTINCT a.u_id AS a, b.u_id AS b FROM links a JOIN links b ON a.link = b.link
    WHERE a.link IS NOT NULL
), reach(a, b) AS (
    SELECT a, b FROM edges
    UNION
    SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
), clusters AS (
    SELECT a AS u_id, MIN(b) AS cluster_id, COUNT(DISTINCT b) AS cluster_size FROM reach GROUP BY a
)
SELECT u_id, cluster_id, cluster_size FROM clusters WHERE cluster_size >= 2
