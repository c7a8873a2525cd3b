-- Route each export notice to a collection; malformed when the name has fewer than two parts.
WITH parts AS (
    SELECT bucket, name, string_split(name, '/') AS p FROM export_files
), routed AS (
    SELECT bucket, name, p,
           CASE WHEN len(p) >= 2 THEN p[len(p) - 1] END AS folder,
           CASE WHEN len(p) >= 2 THEN replace(p[len(p) - 1], 'kind_', '') END AS collection
    FROM parts
), actions AS (
    SELECT bucket, name, p, folder, collection,
       CASE WHEN len(p) < 2 THEN 'malformed'
            WHEN collection IN ('transactions', 'uncleared_transactions', 'waiting_list_stats', 'notifications',
                 'pargo_orders_customer_fan', 'pargo_orders_webhook', 'payouts', 'pending_franc_transactions',
                 'persona_verifications_created', 'persona_verifications_expired', 'persona_verifications_passed',
                 'smile_identity_verifications', 'stokvels', 'iso_logoff_request', 'iso_logon_request',
                 'iso_notification_history', 'iso_notification_request', 'issued_cash_advance_logs',
                 'fraud_incident_reports', 'fraud_watch_list', 'flexpay_cardholder', 'flexpay_notifications',
                 'flexpay_payments', 'customers', 'configuration', 'countries', 'cards', 'business',
                 'business_manager', 'banks', 'app_reviews', 'api_requests_reloadly', 'agents') THEN 'load'
            ELSE 'skip' END AS action
FROM routed
)
SELECT bucket, name, collection, action,
       CASE WHEN action = 'load' THEN collection END AS target_table,
       CASE WHEN action = 'load' THEN bucket || '/' || array_to_string(p[1:len(p) - 1], '/')
            || '/all_namespaces_' || folder || '.export_metadata' END AS metadata_path
FROM actions
