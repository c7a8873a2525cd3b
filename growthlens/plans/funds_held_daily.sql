-- Balance of every account at the end of each day, summed over accounts.
WITH entries AS (
    SELECT sender_id, timezone('UTC', date) AS moment, transaction_id,
           COALESCE(running_account_balance_after_payment.integer, running_account_balance_after_payment.float) AS balance
    FROM cleared_transactions WHERE sender_id IS NOT NULL AND date IS NOT NULL
), kept AS (
    SELECT sender_id, CAST(moment AS DATE) AS day, balance,
           row_number() OVER (PARTITION BY sender_id, CAST(moment AS DATE) ORDER BY moment DESC, transaction_id DESC NULLS LAST, balance DESC) AS place
    FROM entries WHERE balance IS NOT NULL
), spans AS (
    SELECT sender_id, day, balance, lead(day) OVER (PARTITION BY sender_id ORDER BY day) AS until FROM kept WHERE place = 1
), days AS (
    SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT d.day, COUNT(*) AS accounts, COALESCE(SUM(balance) FILTER (balance > 0), 0) AS funds_held,
       COUNT(*) FILTER (balance < 0) AS overdrawn_accounts, COALESCE(-SUM(balance) FILTER (balance < 0), 0) AS overdrawn
FROM days d JOIN spans s ON s.day <= d.day AND (s.until IS NULL OR s.until > d.day)
GROUP BY 1
