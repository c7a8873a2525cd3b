-- Onboarding events and users per trimmed, lower-cased operating system and brand, and app version.
WITH ev AS (
    SELECT distinct_id,
           CASE WHEN json_valid(properties) AND json_type(properties, '$."$os"') = 'VARCHAR'
                THEN json_extract_string(properties, '$."$os"') END AS os,
           CASE WHEN json_valid(properties) AND json_type(properties, '$."$brand"') = 'VARCHAR'
                THEN json_extract_string(properties, '$."$brand"') END AS brand,
           CASE WHEN json_valid(properties) AND json_type(properties, '$."$app_version"') = 'VARCHAR'
                THEN json_extract_string(properties, '$."$app_version"') END AS app_version
    FROM product_events
    WHERE event_name IN ('create_customer_complete', 'customer_profession', '$ae_first_open')
)
SELECT lower(trim(os)) AS os, lower(trim(brand)) AS brand, app_version, COUNT(*) AS events,
       COUNT(DISTINCT distinct_id) AS users
FROM ev
GROUP BY 1, 2, 3
