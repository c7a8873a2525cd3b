"""Reports over the priced ledger: revenue by month and category, recurring
revenue by plan, value-added services, per-sender totals, merchants,
lending, and per-profile activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.dates import days_between, month_label
from growthlens.operators.relational import left_join_nullable


def total_revenue(zero_nulls: bool = True) -> Column:
    """The three measures added per row, each NULL taken as 0 (the transfer fee counts twice)."""
    parts = [F.col(c) for c in ("revenue_bank_eft", "mrr_amount", "VAS_revenue")]
    if zero_nulls:
        parts = [F.coalesce(p, F.lit(0.0)) for p in parts]
    return parts[0] + parts[1] + parts[2]


def _month() -> Column:
    return month_label(F.col("date")).alias("month")


def revenue_by_month_category(ledger: DataFrame) -> DataFrame:
    """Transactions, volumes and revenue measures per month and category."""
    return ledger.groupBy(_month(), "transaction_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("debit").alias("debit_total"),
        F.sum("credit").alias("credit_total"),
        F.sum("revenue_bank_eft").alias("revenue_bank_eft"),
        F.sum("mrr_amount").alias("mrr_amount"),
        F.sum("VAS_revenue").alias("VAS_revenue"),
    )


def monthly_recurring_revenue_by_plan(ledger: DataFrame) -> DataFrame:
    """Recurring revenue, paying senders and paying transactions per month and plan."""
    paying = F.col("mrr_amount") > 0
    return ledger.groupBy(_month(), "billing_account_type").agg(
        F.sum("mrr_amount").alias("mrr"),
        F.count_distinct(F.when(paying, F.col("sender_id"))).alias("paying_senders"),
        F.count(F.when(paying, 1)).alias("transactions"),
    )


def vas_commission_by_type(ledger: DataFrame) -> DataFrame:
    """Value-added-services purchases, volume and commission per month and type."""
    return (
        ledger.where((F.col("transaction_category") == "VAS") | (F.col("transaction_type") == "one_voucher_redeem"))
        .groupBy(_month(), "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            (F.coalesce(F.sum("debit"), F.lit(0.0)) + F.coalesce(F.sum("credit"), F.lit(0.0))).alias("_v"),
            F.count("debit").alias("_nd"),
            F.count("credit").alias("_nc"),
            F.sum("VAS_revenue").alias("commission"),
        )
        .select(
            "month",
            "transaction_type",
            "purchases",
            F.when((F.col("_nd") + F.col("_nc")) > 0, F.col("_v")).alias("volume"),
            "commission",
        )
    )


def customer_revenue_totals(ledger: DataFrame) -> DataFrame:
    """Per sender: transactions, first and last dates, lifetime revenue and debit total."""
    return (
        ledger.where(F.col("sender_id").isNotNull())
        .groupBy("sender_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum(total_revenue()).alias("revenue"),
            F.coalesce(F.sum("debit"), F.lit(0.0)).alias("debit_total"),
        )
    )


def top_merchants_by_volume(ledger: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` merchants per month by debit volume; ties by more transactions, then smaller id.

    Merchants are aggregated first, so the ranking window sees one row per
    month and merchant.
    """
    per_merchant = (
        ledger.where(F.col("merchant_id").isNotNull())
        .groupBy(_month(), "merchant_id")
        .agg(F.coalesce(F.sum("debit"), F.lit(0.0)).alias("volume"), F.count(F.lit(1)).alias("transactions"))
    )
    w = Window.partitionBy("month").orderBy(
        F.col("volume").desc(), F.col("transactions").desc(), F.col("merchant_id").asc()
    )
    return (
        per_merchant.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month", F.col("rank").cast("int"), "merchant_id", "volume", "transactions")
    )


LENDING_CATEGORIES = ("Total Credit Limit", "Lending Volume", "Lending Repayment", "Lending Revenue")


def lending_repayment_summary(ledger: DataFrame) -> DataFrame:
    """Monthly credit limits granted, amounts lent and repaid, and lending revenue."""
    cat = F.col("transaction_category")

    def total(category: str, amount: str) -> Column:
        return F.coalesce(F.sum(F.when(cat == category, F.col(amount))), F.lit(0.0))

    out = (
        ledger.where(cat.isin(*LENDING_CATEGORIES))
        .groupBy(_month())
        .agg(
            total("Total Credit Limit", "credit").alias("credit_limit_granted"),
            total("Lending Volume", "credit").alias("lent"),
            total("Lending Repayment", "debit").alias("repaid"),
            total("Lending Revenue", "debit").alias("lending_revenue"),
        )
    )
    return out.withColumn("repayment_ratio", F.when(F.col("lent") != 0, F.col("repaid") / F.col("lent")))


def _activity_by_sender(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where(F.col("sender_id").isNotNull())
        .groupBy(F.col("sender_id").alias("_sender"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("debit").alias("total_debit"),
            F.sum("credit").alias("total_credit"),
            F.max("date").alias("last_transaction_date"),
            F.sum(total_revenue()).alias("revenue"),
        )
    )


def customer_360(profile: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each profile with its plan, card status and lifetime ledger activity.

    Ledger rows are reduced to one row per sender before the join, so the
    join is one to one per profile.
    """
    act = _activity_by_sender(ledger)
    joined = left_join_nullable(profile, act, F.col("customer_id"), "_sender")
    return joined.select(
        "full_name_source_customer_collection",
        "customer_id",
        "u_id",
        "billing_account_type",
        "status_from_cards",
        "created_at_datetime",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.col("total_debit"), F.lit(0.0)).alias("total_debit"),
        F.coalesce(F.col("total_credit"), F.lit(0.0)).alias("total_credit"),
        "last_transaction_date",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )


def dormant_customers(profile: DataFrame, ledger: DataFrame, days: int = 90) -> DataFrame:
    """Profiles with an id and no ledger activity in the ``days`` before the ledger's last date.

    Latest dates are aggregated per sender once (the NULL sender included);
    the as-of date is a scalar subquery over that small aggregate, not a
    join and not a second pass over the ledger.
    """
    per_sender = ledger.groupBy(F.col("sender_id").alias("_sender")).agg(F.max("date").alias("last_activity"))
    as_of = per_sender.agg(F.max("last_activity")).scalar()
    last = per_sender.where(F.col("_sender").isNotNull())
    prof = profile.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "full_name_source_customer_collection"
    )
    joined = prof.join(last, prof["customer_id"] == last["_sender"], "left").withColumn("as_of", as_of)
    cutoff = F.col("as_of") - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    return joined.where(F.col("last_activity").isNull() | (F.col("last_activity") < cutoff)).select(
        "customer_id",
        "full_name_source_customer_collection",
        "last_activity",
        days_between(F.col("last_activity"), F.col("as_of")).alias("days_inactive"),
    )
