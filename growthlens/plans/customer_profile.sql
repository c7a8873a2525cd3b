-- uses: profile_ids
-- One flat profile per exact full name: the newest document's fields, its card link and deposit-event id.
SELECT p.customer_id,
       timezone('UTC', d.bank_account.date_issued) AS date_issued,
       timezone('UTC', d.created_at.date_time) AS created_at_datetime,
       d.u_id AS u_id,
       d.title AS title,
       d.first_name AS first_name,
       d.last_name AS last_name,
       d.user_name AS user_name,
       d.first_name || ' ' || d.last_name AS full_name_source_customer_collection,
       d.email AS email,
       lower(d.gender) AS gender,
       timezone('UTC', d.date_of_birth.date_time) AS date_of_birth_datetime,
       d.address.province AS province,
       d.address.line_one AS line_one,
       d.address.line_two AS line_two,
       d.address.city AS city,
       d.address.residential_status_code AS residential_status_code,
       d.address.suburb AS suburb,
       d.address.postal_code AS postal_code,
       d.job_category AS job_category,
       d.bank_account.account_number AS account_number,
       d.bank_account.card_number AS card_number,
       d.bank_account.card_status AS card_status,
       d.bank_account.card_holder_id AS card_holder_id,
       d.account_status AS account_status,
       d.account_type.type AS account_type,
       CASE WHEN d.billing.account_type = 'Professional' THEN 'Subscriber' ELSE d.billing.account_type END AS billing_account_type,
       d.billing.billing_update.previous_account_type AS billing_previous_account_type,
       timezone('UTC', d.billing.billing_update.updated_on) AS billing_updated_on,
       d.account_status_updates.last_change AS last_change,
       timezone('UTC', d.account_status_updates.latest_update_date) AS latest_update_date,
       d.account_status_updates.updated_by AS updated_by,
       d.profile_image_skipped AS profile_image_skipped,
       d.app_version.version AS version,
       d.app_version.platform AS platform,
       d.app_version.force_update AS force_update,
       d.failed_submissions_data.country AS failed_submissions_data_by_country,
       d.failed_submissions_data.id_passport_number AS failed_submissions_data_id_passport_number,
       d.failed_submissions_data.passport_issue_date AS passport_issue_date,
       d.failed_submissions_data.passport_expiry_date AS passport_expiry_date,
       d.failed_submissions_data.identity_type AS identity_type,
       d.electricity_meter_number AS electricity_meter_number,
       d.water_meter_number AS water_meter_number,
       d.referral_code_used AS referral_code_used,
       d.issued_account_viewed AS issued_account_viewed,
       d.user_name_viewed AS user_name_viewed,
       d.fraud_risk.status_level AS status_level,
       d.fraud_risk.incident_reports AS incident_reports,
       timezone('UTC', d.fraud_risk.update_date) AS update_date,
       d.businesses[1].permissions AS business_permissions,
       d.businesses[1].business_id AS business_id,
       timezone('UTC', d.bank_account.confirmation_letter_generation_date) AS confirmation_letter_generation_date,
       d.bank_account.available_balance."float" AS bank_account_available_balance_float_value,
       d.bank_account.available_balance."integer" AS bank_account_available_balance_integer_value,
       d.bank_account.available_balance.provided AS provided,
       d.bank_account.card_id AS card_id,
       d.deep_link_campaign_id AS deep_link_campaign_id,
       d.deep_link_source AS deep_link_source,
       d.deep_link_campaign AS deep_link_campaign,
       d.deep_link_click_http_referrer AS deep_link_click_http_referrer,
       d.deep_link_referral_code AS deep_link_referral_code,
       d.phone_number AS phone_number,
       d.phone_number_old AS phone_number_old,
       d.sms_phone_number AS sms_phone_number,
       d.visa_document_base_64 AS visa_document_base_64,
       d.declined_by AS declined_by,
       d.hide_order_card_from_home AS hide_order_card_from_home,
       d.smile_identity_verification.smile_identity_status AS smile_identity_status,
       lower(d.os) AS os,
       d.approved_by AS approved_by,
       d.approved_by_id AS approved_by_id,
       d.cash_advance.status AS cash_advance_status,
       d.cash_advance.has_active_cash_advance AS has_active_cash_advance,
       d.cash_advance.cash_advance_limit_cents AS cash_advance_limit_cents,
       d.cash_advance.total_early_payments AS total_early_payments,
       d.cash_advance.monthly_missed_payments.d_2 AS cash_advance_monthly_missed_payments,
       d.cash_advance.monthly_cash_advance_count.d_2 AS cash_advance_monthly_cash_advance_count,
       d.declined_by_id AS declined_by_id,
       d.verification_decline_reason AS verification_decline_reason,
       d.permanently_hide_account_fee_display AS permanently_hide_account_fee_display,
       d.subscription_payments.number_of_missed_subscription_payments AS number_of_missed_subscription_payments,
       timezone('UTC', d.subscription_payments.missed_payment_date) AS missed_payment_date,
       d.identity.citizenship.country AS country,
       d.identity.citizenship.code AS code,
       d.identity.citizenship.id_passport_number AS identity_citizenship_id_passport_number,
       d.identity.citizenship.residence_indicator AS residence_indicator,
       timezone('UTC', d.identity.citizenship.passport_issue_date) AS passport_issue_date_datetime,
       d.pargo_card_order.pickup_point.country AS pargo_card_order_country_pickup_point,
       d.pargo_card_order.pickup_point.city AS pargo_card_order_pickup_point_city,
       d.pargo_card_order.pickup_point.postalCode AS pargo_card_order_pickup_point_postal_code,
       d.pargo_card_order.pickup_point.address1 AS pargo_card_order_pickup_point_address1,
       d.pargo_card_order.pickup_point.address2 AS pargo_card_order_pickup_point_address2,
       d.pargo_card_order.tracking_code AS tracking_code,
       d.referring_customer AS referring_customer,
       d.passport_expiry_date_string AS passport_expiry_date_string,
       d.visa.visa_type AS visa_type,
       d.referral_code AS referral_code,
       d.onboarding_branch_deep_link.branch_username AS branch_username,
       d.onboarding_branch_deep_link.branch_feature AS branch_feature,
       d.onboarding_branch_deep_link.branch_profession AS branch_profession,
       d.onboarding_branch_deep_link.branch_channel AS branch_channel,
       d.onboarding_branch_deep_link.branch_fica_indicator AS branch_fica_indicator,
       d.onboarding_branch_deep_link.branch_account_status AS branch_account_status,
       d.onboarding_branch_deep_link.branch_id_type AS branch_id_type,
       d.onboarding_branch_deep_link.branch_citizenship AS branch_citizenship,
       d.onboarding_branch_deep_link.branch_campaign AS branch_campaign,
       lower(d.onboarding_branch_deep_link.branch_gender) AS branch_deep_link_branch_gender,
       p.linked_to_customer_id, p.date_linked, p.status_from_cards, p.customer_id_source_mixpanel, 1 AS row_num
FROM profile_ids p JOIN customer_docs d ON d.u_id = p.u_id
