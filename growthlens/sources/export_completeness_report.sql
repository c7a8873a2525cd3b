-- Per bucket and snapshot day: notices, files, loadable and marked collections, completeness, first and last arrival.
WITH parts AS (
    SELECT bucket, name, time_created, string_split(name, '/') AS p,
           TRY_CAST(CASE WHEN regexp_full_match(string_split(name, '/')[1], '\d{4}-\d{2}-\d{2}')
                         THEN string_split(name, '/')[1] END AS DATE) AS snapshot_day
    FROM export_files
), routed AS (
    SELECT *, CASE WHEN len(p) >= 2 THEN p[len(p) - 1] END AS folder,
           CASE WHEN len(p) >= 2 THEN replace(p[len(p) - 1], 'kind_', '') END AS collection
    FROM parts WHERE snapshot_day IS NOT NULL
), flagged AS (
    SELECT *, len(p) >= 2 AND collection IN ('transactions', 'uncleared_transactions', 'waiting_list_stats',
                 'notifications', 'pargo_orders_customer_fan', 'pargo_orders_webhook', 'payouts',
                 'pending_franc_transactions', 'persona_verifications_created', 'persona_verifications_expired',
                 'persona_verifications_passed', 'smile_identity_verifications', 'stokvels', 'iso_logoff_request',
                 'iso_logon_request', 'iso_notification_history', 'iso_notification_request',
                 'issued_cash_advance_logs', 'fraud_incident_reports', 'fraud_watch_list', 'flexpay_cardholder',
                 'flexpay_notifications', 'flexpay_payments', 'customers', 'configuration', 'countries', 'cards',
                 'business', 'business_manager', 'banks', 'app_reviews', 'api_requests_reloadly', 'agents') AS loads
    FROM routed
)
SELECT bucket, snapshot_day, COUNT(*) AS notices, COUNT(DISTINCT name) AS files,
       COUNT(DISTINCT CASE WHEN loads THEN collection END) AS collections,
       COUNT(DISTINCT CASE WHEN loads AND p[len(p)] = 'all_namespaces_' || folder || '.export_metadata'
                           THEN collection END) AS marked,
       bool_or(name = p[1] || '/' || p[1] || '.overall_export_metadata') AS complete,
       timezone('UTC', MIN(time_created)) AS first_seen, timezone('UTC', MAX(time_created)) AS last_seen
FROM flagged
GROUP BY 1, 2
