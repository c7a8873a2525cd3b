-- uses: priced_ledger, profile_ids
-- Profiles with an id whose last ledger activity is missing or more than 90 days before the ledger's last date.
WITH last AS (
    SELECT sender_id, MAX(date) AS last_activity FROM priced_ledger WHERE sender_id IS NOT NULL GROUP BY 1
), as_of AS (
    SELECT MAX(date) AS as_of FROM priced_ledger
)
SELECT p.customer_id, p.full_name_source_customer_collection, l.last_activity,
       date_sub('day', l.last_activity, (SELECT as_of FROM as_of)) AS days_inactive
FROM profile_ids p LEFT JOIN last l ON p.customer_id = l.sender_id
WHERE p.customer_id IS NOT NULL
  AND (l.last_activity IS NULL OR l.last_activity < (SELECT as_of FROM as_of) - INTERVAL 90 DAY)
