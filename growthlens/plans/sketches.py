"""Approximate answers from mergeable sketches.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use the Greenwald-Khanna summary (``percentile_approx``). Both are partial
aggregates merged across tasks, so their memory per group is fixed however
many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.dates import to_utc_day
from growthlens.functions.numbers import parse_amount_text

#: Relative standard deviation of the distinct-count sketch; 1% keeps
#: estimates well inside 5% of the exact count.
DISTINCT_RSD = 0.01

#: Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(product_events: DataFrame) -> DataFrame:
    """Estimated distinct users and exact events per UTC day."""
    return (
        product_events.where(F.col("time").isNotNull())
        .groupBy(to_utc_day(F.col("time")).alias("day"))
        .agg(
            F.approx_count_distinct("distinct_id", DISTINCT_RSD).alias("active_users"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def approx_distinct_devices_by_campaign(app_events: DataFrame) -> DataFrame:
    """Estimated distinct devices and exact rows per ad campaign name."""
    return app_events.groupBy(
        F.col("session_traffic_source_last_click.google_ads_campaign.campaign_name").alias("campaign")
    ).agg(
        F.approx_count_distinct("user_pseudo_id", DISTINCT_RSD).alias("devices"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_deposit_quantiles(deposits: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile deposit amount per deposit type."""
    amounts = deposits.select("deposit_type", parse_amount_text(F.col("amount")).alias("amount")).where(
        F.col("amount").isNotNull()
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return amounts.groupBy("deposit_type").agg(F.count(F.lit(1)).alias("deposits"), q.alias("q")).select(
        "deposit_type",
        "deposits",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
