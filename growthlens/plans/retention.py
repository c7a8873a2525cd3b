"""Retention: monthly cohorts of senders and their activity in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.dates import month_label, month_offset, month_start

RETENTION_PERIODS = 12


def sender_months(ledger: DataFrame) -> DataFrame:
    """Each non-NULL sender's set of active months (first days), at most one entry per calendar month.

    The set is bounded by the number of calendar months covered, however
    many rows a sender has, and is built with map-side partial aggregation.
    """
    return (
        ledger.where(F.col("sender_id").isNotNull())
        .groupBy("sender_id")
        .agg(F.collect_set(month_start(F.col("date"))).alias("months"))
        .withColumn("cohort", F.array_min("months"))
    )


def retention_cohorts(ledger: DataFrame, periods: int = RETENTION_PERIODS) -> DataFrame:
    """Distinct active senders per first-activity month (cohort) and month offset 0 .. periods-1.

    One row per cohort; a cell with no sender is NULL. Senders whose dates
    are all NULL form one row with a NULL cohort and NULL cells.
    """
    counts = (
        sender_months(ledger)
        .select("cohort", F.explode_outer("months").alias("month"))
        .withColumn("offset", month_offset(F.col("cohort"), F.col("month")))
        .groupBy("cohort", "offset")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    matrix = counts.groupBy("cohort").pivot("offset", list(range(periods))).agg(F.max("n"))
    return matrix.select(
        F.col("cohort").alias("cohort_date"),
        month_label(F.col("cohort")).alias("cohort_year_month"),
        *[F.col(str(k)).cast("bigint").alias(f"month_{k}") for k in range(periods)],
    ).orderBy(F.col("cohort_date").asc_nulls_first())


def retention_rates(cohorts: DataFrame, periods: int = RETENTION_PERIODS) -> DataFrame:
    """Each month's active senders over the cohort size, per dated cohort."""
    return cohorts.where(F.col("cohort_date").isNotNull()).select(
        "cohort_date",
        F.col("month_0").alias("cohort_size"),
        *[(F.col(f"month_{k}") / F.col("month_0")).alias(f"rate_{k}") for k in range(periods)],
    )


def _sender_month_activity(ledger: DataFrame, value=None) -> DataFrame:
    """One row per (sender, month) with a value summed over its rows, and the sender's cohort month."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if value is not None:
        aggs.append(F.sum(value).alias("value"))
    per_month = (
        ledger.where(F.col("sender_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("sender_id", month_start(F.col("date")).alias("month"))
        .agg(*aggs)
    )
    # One row per sender and month, so this window is bounded by the calendar.
    return per_month.withColumn("cohort", F.min("month").over(Window.partitionBy("sender_id")))


def cohort_revenue(ledger: DataFrame) -> DataFrame:
    """Active senders and revenue per cohort month and month offset, every offset."""
    revenue = (
        F.coalesce(F.col("revenue_bank_eft"), F.lit(0.0))
        + F.coalesce(F.col("mrr_amount"), F.lit(0.0))
        + F.coalesce(F.col("VAS_revenue"), F.lit(0.0))
    )
    activity = _sender_month_activity(ledger, revenue)
    return (
        activity.groupBy(
            F.col("cohort").alias("cohort_date"),
            month_offset(F.col("cohort"), F.col("month")).alias("month_offset"),
        )
        .agg(F.count(F.lit(1)).alias("active_senders"), F.sum("value").alias("revenue"))
    )


def monthly_active_senders(ledger: DataFrame) -> DataFrame:
    """Active, new and returning senders per calendar month."""
    activity = _sender_month_activity(ledger)
    return (
        activity.groupBy(month_label(F.col("month")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count(F.when(F.col("month") == F.col("cohort"), 1)).alias("new"),
        )
        .withColumn("returning", F.col("active") - F.col("new"))
    )
