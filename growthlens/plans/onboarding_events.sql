-- Sign-up, profession and first-open events with device and location attributes as text; numbers as written.
SELECT user_id, timezone('UTC', time) AS time, event_name,
       CASE WHEN event_name <> 'customer_profession' OR NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."profession"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."profession"')
            WHEN json_type(properties, '$."profession"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"profession"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."profession"') AS DOUBLE)
                           THEN regexp_extract(properties, '"profession"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."profession"') END
       END AS profession,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."mp_country_code"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."mp_country_code"')
            WHEN json_type(properties, '$."mp_country_code"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"mp_country_code"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."mp_country_code"') AS DOUBLE)
                           THEN regexp_extract(properties, '"mp_country_code"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."mp_country_code"') END
       END AS mp_country_code,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."$region"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."$region"')
            WHEN json_type(properties, '$."$region"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"\$region"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."$region"') AS DOUBLE)
                           THEN regexp_extract(properties, '"\$region"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."$region"') END
       END AS region,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."$city"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."$city"')
            WHEN json_type(properties, '$."$city"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"\$city"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."$city"') AS DOUBLE)
                           THEN regexp_extract(properties, '"\$city"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."$city"') END
       END AS city,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."$app_version"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."$app_version"')
            WHEN json_type(properties, '$."$app_version"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"\$app_version"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."$app_version"') AS DOUBLE)
                           THEN regexp_extract(properties, '"\$app_version"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."$app_version"') END
       END AS app_version,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."$device_id"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."$device_id"')
            WHEN json_type(properties, '$."$device_id"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"\$device_id"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."$device_id"') AS DOUBLE)
                           THEN regexp_extract(properties, '"\$device_id"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."$device_id"') END
       END AS device_id,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."$brand"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."$brand"')
            WHEN json_type(properties, '$."$brand"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"\$brand"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."$brand"') AS DOUBLE)
                           THEN regexp_extract(properties, '"\$brand"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."$brand"') END
       END AS brand,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."$carrier"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."$carrier"')
            WHEN json_type(properties, '$."$carrier"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"\$carrier"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."$carrier"') AS DOUBLE)
                           THEN regexp_extract(properties, '"\$carrier"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."$carrier"') END
       END AS carrier,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."$has_telephone"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."$has_telephone"')
            WHEN json_type(properties, '$."$has_telephone"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"\$has_telephone"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."$has_telephone"') AS DOUBLE)
                           THEN regexp_extract(properties, '"\$has_telephone"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."$has_telephone"') END
       END AS has_telephone,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."$manufacturer"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."$manufacturer"')
            WHEN json_type(properties, '$."$manufacturer"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"\$manufacturer"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."$manufacturer"') AS DOUBLE)
                           THEN regexp_extract(properties, '"\$manufacturer"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."$manufacturer"') END
       END AS manufacturer,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."$model"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."$model"')
            WHEN json_type(properties, '$."$model"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"\$model"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."$model"') AS DOUBLE)
                           THEN regexp_extract(properties, '"\$model"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."$model"') END
       END AS model,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."$os"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."$os"')
            WHEN json_type(properties, '$."$os"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"\$os"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."$os"') AS DOUBLE)
                           THEN regexp_extract(properties, '"\$os"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."$os"') END
       END AS os,
       CASE WHEN NOT json_valid(properties) THEN NULL
            WHEN json_type(properties, '$."$os_version"') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(properties, '$."$os_version"')
            WHEN json_type(properties, '$."$os_version"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                 THEN CASE WHEN TRY_CAST(regexp_extract(properties, '"\$os_version"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1) AS DOUBLE)
                                = CAST(json_extract(properties, '$."$os_version"') AS DOUBLE)
                           THEN regexp_extract(properties, '"\$os_version"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
                           ELSE json_extract_string(properties, '$."$os_version"') END
       END AS os_version,
       distinct_id
FROM product_events
WHERE event_name IN ('create_customer_complete', 'customer_profession', '$ae_first_open')
