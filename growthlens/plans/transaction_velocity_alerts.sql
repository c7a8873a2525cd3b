-- Cleared rows starting a burst: five or more rows of the sender within the following hour.
WITH dated AS (
    SELECT sender_id, date FROM cleared_transactions WHERE sender_id IS NOT NULL AND date IS NOT NULL
), starts AS (
    SELECT DISTINCT sender_id, date FROM dated
)
SELECT s.sender_id, timezone('UTC', s.date) AS burst_start, COUNT(*) AS tx_count
FROM starts s JOIN dated d ON d.sender_id = s.sender_id AND d.date >= s.date AND d.date < s.date + INTERVAL 1 HOUR
GROUP BY s.sender_id, s.date
HAVING COUNT(*) >= 5
