-- Sign-ups and carded customers per province and city, trimmed and lower-cased; empty is NULL.
SELECT NULLIF(lower(trim(address.province)), '') AS province,
       NULLIF(lower(trim(address.city)), '') AS city,
       COUNT(*) AS customers,
       COUNT(bank_account.card_holder_id) AS carded
FROM customer_docs
GROUP BY 1, 2
