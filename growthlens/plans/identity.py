"""Identity: one flat profile per customer name, and each card with its holder's plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.plans.events import deposit_events
from growthlens.operators.graph import join_per_key, linked_groups
from growthlens.operators.relational import asc, desc, left_join_nullable, top1_per_key

#: The flattened customer document: output name and source path, in output order.
#: A NULL parent struct gives NULL; ``businesses`` reads element 0 only.
PROFILE_FIELDS = [
    ("date_issued", "bank_account.date_issued"),
    ("created_at_datetime", "created_at.date_time"),
    ("u_id", "u_id"),
    ("title", "title"),
    ("first_name", "first_name"),
    ("last_name", "last_name"),
    ("user_name", "user_name"),
    ("full_name_source_customer_collection", None),
    ("email", "email"),
    ("gender", None),
    ("date_of_birth_datetime", "date_of_birth.date_time"),
    ("province", "address.province"),
    ("line_one", "address.line_one"),
    ("line_two", "address.line_two"),
    ("city", "address.city"),
    ("residential_status_code", "address.residential_status_code"),
    ("suburb", "address.suburb"),
    ("postal_code", "address.postal_code"),
    ("job_category", "job_category"),
    ("account_number", "bank_account.account_number"),
    ("card_number", "bank_account.card_number"),
    ("card_status", "bank_account.card_status"),
    ("card_holder_id", "bank_account.card_holder_id"),
    ("account_status", "account_status"),
    ("account_type", "account_type.type"),
    ("billing_account_type", None),
    ("billing_previous_account_type", "billing.billing_update.previous_account_type"),
    ("billing_updated_on", "billing.billing_update.updated_on"),
    ("last_change", "account_status_updates.last_change"),
    ("latest_update_date", "account_status_updates.latest_update_date"),
    ("updated_by", "account_status_updates.updated_by"),
    ("profile_image_skipped", "profile_image_skipped"),
    ("version", "app_version.version"),
    ("platform", "app_version.platform"),
    ("force_update", "app_version.force_update"),
    ("failed_submissions_data_by_country", "failed_submissions_data.country"),
    ("failed_submissions_data_id_passport_number", "failed_submissions_data.id_passport_number"),
    ("passport_issue_date", "failed_submissions_data.passport_issue_date"),
    ("passport_expiry_date", "failed_submissions_data.passport_expiry_date"),
    ("identity_type", "failed_submissions_data.identity_type"),
    ("electricity_meter_number", "electricity_meter_number"),
    ("water_meter_number", "water_meter_number"),
    ("referral_code_used", "referral_code_used"),
    ("issued_account_viewed", "issued_account_viewed"),
    ("user_name_viewed", "user_name_viewed"),
    ("status_level", "fraud_risk.status_level"),
    ("incident_reports", "fraud_risk.incident_reports"),
    ("update_date", "fraud_risk.update_date"),
    ("business_permissions", None),
    ("business_id", None),
    ("confirmation_letter_generation_date", "bank_account.confirmation_letter_generation_date"),
    ("bank_account_available_balance_float_value", "bank_account.available_balance.float"),
    ("bank_account_available_balance_integer_value", "bank_account.available_balance.integer"),
    ("provided", "bank_account.available_balance.provided"),
    ("card_id", "bank_account.card_id"),
    ("deep_link_campaign_id", "deep_link_campaign_id"),
    ("deep_link_source", "deep_link_source"),
    ("deep_link_campaign", "deep_link_campaign"),
    ("deep_link_click_http_referrer", "deep_link_click_http_referrer"),
    ("deep_link_referral_code", "deep_link_referral_code"),
    ("phone_number", "phone_number"),
    ("phone_number_old", "phone_number_old"),
    ("sms_phone_number", "sms_phone_number"),
    ("visa_document_base_64", "visa_document_base_64"),
    ("declined_by", "declined_by"),
    ("hide_order_card_from_home", "hide_order_card_from_home"),
    ("smile_identity_status", "smile_identity_verification.smile_identity_status"),
    ("os", None),
    ("approved_by", "approved_by"),
    ("approved_by_id", "approved_by_id"),
    ("cash_advance_status", "cash_advance.status"),
    ("has_active_cash_advance", "cash_advance.has_active_cash_advance"),
    ("cash_advance_limit_cents", "cash_advance.cash_advance_limit_cents"),
    ("total_early_payments", "cash_advance.total_early_payments"),
    ("cash_advance_monthly_missed_payments", "cash_advance.monthly_missed_payments.d_2"),
    ("cash_advance_monthly_cash_advance_count", "cash_advance.monthly_cash_advance_count.d_2"),
    ("declined_by_id", "declined_by_id"),
    ("verification_decline_reason", "verification_decline_reason"),
    ("permanently_hide_account_fee_display", "permanently_hide_account_fee_display"),
    ("number_of_missed_subscription_payments", "subscription_payments.number_of_missed_subscription_payments"),
    ("missed_payment_date", "subscription_payments.missed_payment_date"),
    ("country", "identity.citizenship.country"),
    ("code", "identity.citizenship.code"),
    ("identity_citizenship_id_passport_number", "identity.citizenship.id_passport_number"),
    ("residence_indicator", "identity.citizenship.residence_indicator"),
    ("passport_issue_date_datetime", "identity.citizenship.passport_issue_date"),
    ("pargo_card_order_country_pickup_point", "pargo_card_order.pickup_point.country"),
    ("pargo_card_order_pickup_point_city", "pargo_card_order.pickup_point.city"),
    ("pargo_card_order_pickup_point_postal_code", "pargo_card_order.pickup_point.postalCode"),
    ("pargo_card_order_pickup_point_address1", "pargo_card_order.pickup_point.address1"),
    ("pargo_card_order_pickup_point_address2", "pargo_card_order.pickup_point.address2"),
    ("tracking_code", "pargo_card_order.tracking_code"),
    ("referring_customer", "referring_customer"),
    ("passport_expiry_date_string", "passport_expiry_date_string"),
    ("visa_type", "visa.visa_type"),
    ("referral_code", "referral_code"),
    ("branch_username", "onboarding_branch_deep_link.branch_username"),
    ("branch_feature", "onboarding_branch_deep_link.branch_feature"),
    ("branch_profession", "onboarding_branch_deep_link.branch_profession"),
    ("branch_channel", "onboarding_branch_deep_link.branch_channel"),
    ("branch_fica_indicator", "onboarding_branch_deep_link.branch_fica_indicator"),
    ("branch_account_status", "onboarding_branch_deep_link.branch_account_status"),
    ("branch_id_type", "onboarding_branch_deep_link.branch_id_type"),
    ("branch_citizenship", "onboarding_branch_deep_link.branch_citizenship"),
    ("branch_campaign", "onboarding_branch_deep_link.branch_campaign"),
    ("branch_deep_link_branch_gender", None),
]

#: The plan the app stores as ``Professional`` is reported as ``Subscriber``.
PLAN_RENAMES = {"Professional": "Subscriber"}

PROFILE_TAIL = ["linked_to_customer_id", "date_linked", "status_from_cards", "customer_id_source_mixpanel", "row_num"]


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def recode_values(col: Column, mapping: dict[str, str]) -> Column:
    """Replace listed values; every other value passes through."""
    out = None
    for old, new in mapping.items():
        out = (out if out is not None else F).when(col == F.lit(old), F.lit(new))
    return out.otherwise(col) if out is not None else col


def flatten_customers(customers: DataFrame) -> DataFrame:
    """The 106 flattened profile columns of each customer document."""
    derived = {
        "full_name_source_customer_collection": full_name(F.col("first_name"), F.col("last_name")),
        "gender": F.lower(F.col("gender")),
        "billing_account_type": recode_values(F.col("billing.account_type"), PLAN_RENAMES),
        "business_permissions": F.get(F.col("businesses"), 0).getField("permissions"),
        "business_id": F.get(F.col("businesses"), 0).getField("business_id"),
        "os": F.lower(F.col("os")),
        "branch_deep_link_branch_gender": F.lower(F.col("onboarding_branch_deep_link.branch_gender")),
    }
    return customers.select(
        *[(derived[name] if path is None else F.col(path)).alias(name) for name, path in PROFILE_FIELDS]
    )


def latest_deposit_ids(product_events: DataFrame) -> DataFrame:
    """Per exact customer name on deposit events, the customer id of the newest event.

    The newest event wins even when its id is NULL; ties go to the smallest id.
    """
    deposits = deposit_events(product_events).select(
        F.col("customer_name").alias("customer_name_source_mixpanel"),
        F.col("customer_id").alias("customer_id_source_mixpanel"),
        "time",
    )
    return top1_per_key(
        deposits,
        ["customer_name_source_mixpanel"],
        [desc("time"), asc("customer_id_source_mixpanel")],
        columns=["customer_id_source_mixpanel"],
    )


def customer_profile(
    customers: DataFrame,
    cards: DataFrame,
    product_events: DataFrame,
    dedupe_ignore_case: bool = False,
) -> DataFrame:
    """One flat profile per full name: the newest sign-up with its card and deposit-event ids.

    ``customer_id`` is the id linked on the customer's card, else the id on
    their newest deposit event, else NULL. Names are matched ignoring case;
    one profile is kept per exact full name (per lower-cased name with
    ``dedupe_ignore_case``), so namesakes collapse to the newest sign-up.

    Each side is reduced to its winning row before the joins: the newest
    document per name, the newest card per lower-cased holder name, the
    newest deposit event per name. Joins are then one-to-one, so a common
    name cannot multiply rows. Ties are broken by ``u_id``, then the card id
    and status, then the event id.
    """
    flat = flatten_customers(customers)
    name = F.col("full_name_source_customer_collection")
    group_key = F.lower(name) if dedupe_ignore_case else name
    # u_id is unique per document, so the newest document per name is chosen
    # on a narrow projection and the wide rows are kept by id.
    newest = top1_per_key(
        flat.withColumn("_name_key", group_key),
        ["_name_key"],
        [desc("created_at_datetime")],
        columns=[n for n, _ in PROFILE_FIELDS],
        unique="u_id",
    ).drop("_name_key")

    card_side = cards.select(
        F.lower(F.col("linked_to_customer_name")).alias("_card_name"),
        "linked_to_customer_id",
        "date_linked",
        F.col("customer_id").alias("_card_id"),
        F.col("status").alias("status_from_cards"),
    ).where(F.col("_card_name").isNotNull())
    best_card = top1_per_key(
        card_side,
        ["_card_name"],
        [desc("date_linked"), asc("_card_id"), asc("status_from_cards"), asc("linked_to_customer_id")],
        columns=["linked_to_customer_id", "date_linked", "status_from_cards"],
    )

    events = latest_deposit_ids(product_events).where(F.col("customer_name_source_mixpanel").isNotNull())
    best_event = top1_per_key(
        events.withColumn("_event_name", F.lower(F.col("customer_name_source_mixpanel"))),
        ["_event_name"],
        [asc("customer_id_source_mixpanel", nulls_first=False)],
        columns=["customer_id_source_mixpanel"],
    )

    lname = F.lower(name)
    joined = (
        newest.join(best_card, lname == best_card["_card_name"], "left")
        .join(best_event, lname == best_event["_event_name"], "left")
    )
    return joined.select(
        F.coalesce(F.col("linked_to_customer_id"), F.col("customer_id_source_mixpanel")).alias("customer_id"),
        *[n for n, _ in PROFILE_FIELDS],
        "linked_to_customer_id",
        "date_linked",
        "status_from_cards",
        "customer_id_source_mixpanel",
        F.lit(1).alias("row_num"),
    )


def card_accounts(cards: DataFrame, profile: DataFrame) -> DataFrame:
    """Each card with the billing plan of every profile whose name matches ignoring case.

    No trimming; a NULL name never matches; a card matching two case-variant
    profiles appears twice. The profile is not broadcast blindly: adaptive
    execution broadcasts it only while it is below the session's threshold.
    """
    prof = profile.select(
        F.lower(F.col("full_name_source_customer_collection")).alias("_name"), "billing_account_type"
    ).where(F.col("_name").isNotNull())
    return left_join_nullable(cards, prof, F.lower(F.col("linked_to_customer_name")), "_name").select(
        "linked_to_customer_id",
        "date_linked",
        "customer_id",
        "linked_to_customer_name",
        "status",
        F.col("location_linked.lat").alias("lat"),
        F.col("location_linked.long").alias("long"),
        "billing_account_type",
    )


def identity_map(customers: DataFrame, cards: DataFrame, product_events: DataFrame) -> DataFrame:
    """Every id of a customer, card holder or app user, and the person it belongs to.

    Two ids in one row belong together, and so do all ids linked through others.
    ``person_id`` is the smallest id of the person, ``ids`` the number of ids.
    NULL and blank values are no ids; ids are compared exactly.
    """
    pairs = (
        customers.select(F.col("u_id").alias("a"), F.col("bank_account.card_holder_id").alias("b"))
        .unionByName(cards.select(F.col("customer_id").alias("a"), F.col("linked_to_customer_id").alias("b")))
        .unionByName(product_events.select(F.col("user_id").alias("a"), F.col("distinct_id").alias("b")))
    )
    a, b = (F.when(F.col(c).rlike(r"\S"), F.col(c)) for c in ("a", "b"))
    # an id without a partner is linked with itself, so that it is found too
    links = pairs.select(F.coalesce(a, b).alias("a"), F.coalesce(b, a).alias("b")).distinct()
    groups = linked_groups(links)
    sizes = groups.groupBy(F.col("group")).agg(F.count(F.lit(1)).alias("size")).withColumn("ids", F.col("size"))
    return join_per_key(groups, sizes, "group", groups.count()).select(F.col("node").alias("id"), F.col("group").alias("person_id"), "ids")
