-- uses: profile_ids
-- Data tests on customer documents and the built profile.
SELECT test, failures, failures = 0 AS passed FROM (
    SELECT 'unique_u_id' AS test, COALESCE(SUM(n), 0) AS failures FROM (
        SELECT COUNT(*) AS n FROM customer_docs GROUP BY u_id HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'not_null_created_at', COUNT(*) FILTER (WHERE created_at.date_time IS NULL) FROM customer_docs
    UNION ALL
    SELECT 'not_null_full_name', COUNT(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL) FROM customer_docs
    UNION ALL
    SELECT 'unique_profile_name', COALESCE(SUM(n), 0) FROM (
        SELECT COUNT(*) AS n FROM profile_ids GROUP BY full_name_source_customer_collection HAVING COUNT(*) > 1)
    UNION ALL
    SELECT 'not_null_profile_customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM profile_ids
)
