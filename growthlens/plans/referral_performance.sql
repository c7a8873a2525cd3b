-- Per referring customer: referred sign-ups, those with a card, and those whose card transacted.
SELECT d.referring_customer, COUNT(*) AS referred, COUNT(d.bank_account.card_holder_id) AS carded,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM cleared_transactions t
                                      WHERE t.sender_id = d.bank_account.card_holder_id)) AS transacted
FROM customer_docs d
WHERE d.referring_customer IS NOT NULL
GROUP BY 1
