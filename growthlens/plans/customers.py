"""Reports over customer documents and cards: plans, cash advances, KYC,
referrals, locations, missed payments and fraud risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.dates import month_label
from growthlens.functions.numbers import tagged_number
from growthlens.operators.relational import left_join_nullable


def _norm(col: Column, upper: bool = False) -> Column:
    """Trimmed and re-cased text; an empty result is NULL."""
    text = F.upper(F.trim(col)) if upper else F.lower(F.trim(col))
    return F.when(text != F.lit(""), text)


def cash_advance_exposure(customers: DataFrame) -> DataFrame:
    """Customers, active advances, limits and missed payments per cash-advance status."""
    ca = "cash_advance."
    return customers.groupBy(F.col(ca + "status").alias("status")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col(ca + "has_active_cash_advance"), 1)).alias("active"),
        (F.sum(ca + "cash_advance_limit_cents") / F.lit(100.0)).alias("limit_total"),
        F.sum(ca + "monthly_missed_payments.d_2").alias("missed_payments"),
    )


def plan_mix_by_signup_month(customers: DataFrame) -> DataFrame:
    """Sign-ups per month and stored billing plan."""
    return customers.groupBy(
        month_label(F.col("created_at.date_time")).alias("month"), F.col("billing.account_type").alias("plan")
    ).agg(F.count(F.lit(1)).alias("customers"))


def card_status_summary(card_accounts: DataFrame) -> DataFrame:
    """Cards and distinct holders per lower-cased card status and billing plan."""
    return card_accounts.groupBy(F.lower(F.col("status")).alias("status"), "billing_account_type").agg(
        F.count(F.lit(1)).alias("cards"), F.count_distinct("linked_to_customer_id").alias("holders")
    )


def kyc_verification_funnel(customers: DataFrame) -> DataFrame:
    """Customers per account status and identity-verification status (trimmed, upper-cased)."""
    return customers.groupBy(
        F.upper(F.trim(F.col("account_status"))).alias("account_status"),
        F.upper(F.trim(F.col("smile_identity_verification.smile_identity_status"))).alias("verification"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def signups_by_city(customers: DataFrame) -> DataFrame:
    """Sign-ups and carded customers per province and city, ignoring case and surrounding spaces."""
    return customers.groupBy(
        _norm(F.col("address.province")).alias("province"), _norm(F.col("address.city")).alias("city")
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.col("bank_account.card_holder_id")).alias("carded"),
    )


def missed_subscription_payments_monthly(customers: DataFrame) -> DataFrame:
    """Customers with a missed subscription payment, by month of the latest miss."""
    sp = "subscription_payments."
    return (
        customers.where(F.col(sp + "missed_payment_date").isNotNull())
        .groupBy(month_label(F.col(sp + "missed_payment_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(sp + "number_of_missed_subscription_payments").alias("missed_total"),
        )
    )


def _ledger_by_holder(cleared: DataFrame) -> DataFrame:
    """Cleared rows and debit per sender id, one row per sender."""
    return (
        cleared.where(F.col("sender_id").isNotNull())
        .groupBy(F.col("sender_id").alias("_holder"))
        .agg(F.count(F.lit(1)).alias("_tx"), F.sum(tagged_number(F.col("debit"))).alias("_debit"))
    )


def fraud_risk_summary(customers: DataFrame, cleared: DataFrame) -> DataFrame:
    """Customers, incidents and ledger activity of their card holder ids, per fraud risk level.

    The ledger is aggregated per sender before the join, so each document
    meets at most one ledger row.
    """
    docs = customers.select(
        F.col("fraud_risk.status_level").alias("level"),
        F.col("fraud_risk.incident_reports").alias("incidents"),
        F.col("bank_account.card_holder_id").alias("holder"),
    )
    by_holder = _ledger_by_holder(cleared)
    joined = left_join_nullable(docs, by_holder, F.col("holder"), "_holder")
    return joined.groupBy("level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("incidents"), F.lit(0)).cast("bigint").alias("incidents"),
        F.coalesce(F.sum("_tx"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.sum("_debit"), F.lit(0.0)).alias("debit_total"),
    )


def referral_performance(customers: DataFrame, cleared: DataFrame) -> DataFrame:
    """Per referring customer: referred sign-ups, those with a card, and those who transacted."""
    senders = cleared.where(F.col("sender_id").isNotNull()).select(F.col("sender_id").alias("_sender")).distinct()
    referred = customers.where(F.col("referring_customer").isNotNull()).select(
        "referring_customer", F.col("bank_account.card_holder_id").alias("holder")
    )
    joined = left_join_nullable(referred, senders.withColumn("_hit", F.lit(1)), F.col("holder"), "_sender")
    return joined.groupBy("referring_customer").agg(
        F.count(F.lit(1)).alias("referred"),
        F.count("holder").alias("carded"),
        F.count("_hit").alias("transacted"),
    )


def plan_change_history(customers: DataFrame) -> DataFrame:
    """Billing plan validity intervals per customer, from the current plan and its last change."""
    b = "billing."
    docs = customers.where(F.col(b + "account_type").isNotNull()).select(
        "u_id",
        F.col(b + "account_type").alias("plan"),
        F.col(b + "billing_update.previous_account_type").alias("previous"),
        F.col(b + "billing_update.updated_on").alias("updated_on"),
        F.col("created_at.date_time").alias("created"),
    )
    changed = F.col("updated_on").isNotNull() & F.col("previous").isNotNull()
    rows = F.when(
        changed,
        F.array(
            F.struct(F.col("previous").alias("plan"), F.col("created").alias("valid_from"),
                     F.col("updated_on").alias("valid_to"), F.lit(False).alias("is_current")),
            F.struct(F.col("plan").alias("plan"), F.col("updated_on").alias("valid_from"),
                     F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current")),
        ),
    ).otherwise(
        F.array(
            F.struct(F.col("plan").alias("plan"), F.col("created").alias("valid_from"),
                     F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current")),
        )
    )
    return docs.select("u_id", F.explode(rows).alias("r")).select(
        "u_id", "r.plan", "r.valid_from", "r.valid_to", "r.is_current"
    )
