-- Per listed collection: the newest complete export day with files routed to it, and its distinct file names.
WITH parts AS (
    SELECT name, string_split(name, '/') AS p,
           TRY_CAST(CASE WHEN regexp_full_match(string_split(name, '/')[1], '\d{4}-\d{2}-\d{2}')
                         THEN string_split(name, '/')[1] END AS DATE) AS snapshot_day
    FROM export_files
), routed AS (
    SELECT name, snapshot_day, replace(p[len(p) - 1], 'kind_', '') AS collection
    FROM parts
    WHERE len(p) >= 2 AND snapshot_day IS NOT NULL
      AND replace(p[len(p) - 1], 'kind_', '') IN ('transactions', 'uncleared_transactions', 'waiting_list_stats',
          'notifications', 'pargo_orders_customer_fan', 'pargo_orders_webhook', 'payouts',
          'pending_franc_transactions', 'persona_verifications_created', 'persona_verifications_expired',
          'persona_verifications_passed', 'smile_identity_verifications', 'stokvels', 'iso_logoff_request',
          'iso_logon_request', 'iso_notification_history', 'iso_notification_request', 'issued_cash_advance_logs',
          'fraud_incident_reports', 'fraud_watch_list', 'flexpay_cardholder', 'flexpay_notifications',
          'flexpay_payments', 'customers', 'configuration', 'countries', 'cards', 'business', 'business_manager',
          'banks', 'app_reviews', 'api_requests_reloadly', 'agents')
), complete AS (
    SELECT DISTINCT snapshot_day FROM parts WHERE name = p[1] || '/' || p[1] || '.overall_export_metadata'
), per_day AS (
    SELECT r.collection, r.snapshot_day, COUNT(DISTINCT r.name) AS files
    FROM routed r JOIN complete c USING (snapshot_day)
    GROUP BY 1, 2
)
SELECT collection, snapshot_day, files
FROM (SELECT *, row_number() OVER (PARTITION BY collection ORDER BY snapshot_day DESC) AS rn FROM per_day)
WHERE rn = 1
