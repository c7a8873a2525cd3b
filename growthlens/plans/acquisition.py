"""Acquisition: app downloads with their last-click campaign, and ad cost per install."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.dates import month_label, to_utc_day
from growthlens.operators.relational import limit_rows

#: Output name and nested path under ``session_traffic_source_last_click``.
LAST_CLICK_FIELDS = [
    ("manual_campaign", "manual_campaign.source"),
    ("cross_channel_campaign_source", "cross_channel_campaign.source"),
    ("cross_channel_campaign_source_platform", "cross_channel_campaign.source_platform"),
    ("cross_channel_campaign_channel_group", "cross_channel_campaign.primary_channel_group"),
    ("google_ads_campaign", "google_ads_campaign.campaign_name"),
    ("google_ads_campaign_ads_group", "google_ads_campaign.ad_group_name"),
    ("google_ads_campaign_account_name", "google_ads_campaign.account_name"),
]

FIRST_OPEN = "first_open"


def download_attribution(app_events: DataFrame, limit: int | None = 1000) -> DataFrame:
    """App first opens with seven last-click campaign fields.

    Keeps ``event_name = 'first_open'`` exactly. A NULL parent struct gives
    NULL. With ``limit``, returns the first ``limit`` rows in ascending order
    of all nine columns (NULLs first), so the cap is deterministic.
    """
    src = "session_traffic_source_last_click."
    out = app_events.where(F.col("event_name") == FIRST_OPEN).select(
        "event_date",
        "event_name",
        *[F.col(src + path).alias(name) for name, path in LAST_CLICK_FIELDS],
    )
    return limit_rows(out, limit) if limit is not None else out


def first_opens_by_campaign_daily(app_events: DataFrame) -> DataFrame:
    """Daily first opens and distinct devices per campaign source and channel group."""
    cc = "session_traffic_source_last_click.cross_channel_campaign."
    return (
        app_events.where(F.col("event_name") == FIRST_OPEN)
        .groupBy(
            "event_date",
            F.col(cc + "source").alias("source"),
            F.col(cc + "primary_channel_group").alias("channel_group"),
        )
        .agg(F.count(F.lit(1)).alias("first_opens"), F.count_distinct("user_pseudo_id").alias("devices"))
    )


def _daily_ad_cost(ad_stats: DataFrame) -> DataFrame:
    return ad_stats.groupBy(F.col("segments_date").alias("day")).agg(
        F.sum("metrics_cost_micros").alias("cost_micros"), F.count(F.lit(1)).alias("ad_rows")
    )


def _daily_installs(installs: DataFrame) -> DataFrame:
    return installs.groupBy(to_utc_day(F.col("date_created")).alias("day")).agg(
        F.sum("installs").alias("installs"), F.count(F.lit(1)).alias("install_rows")
    )


def cost_per_install(ad_stats: DataFrame, installs: DataFrame, fanout: bool = True) -> DataFrame:
    """Daily installs, ad spend and cost per install, for days present on both sides.

    With ``fanout`` (the default) the totals equal those of joining every
    ad row of a day to every install row of that day and summing: spend is
    multiplied by the day's install rows and installs by its ad rows. Both
    sides are aggregated to one row per day *before* the join, so the join
    never multiplies rows. With ``fanout=False`` each side is summed on its own.
    A ratio over zero or NULL installs is NULL.
    """
    cost = _daily_ad_cost(ad_stats)
    inst = _daily_installs(installs)
    joined = cost.join(inst, "day")
    if fanout:
        total_installs = F.col("installs") * F.col("ad_rows")
        spend = F.col("cost_micros") * F.col("install_rows") / F.lit(1_000_000.0)
    else:
        total_installs = F.col("installs")
        spend = F.col("cost_micros") / F.lit(1_000_000.0)
    return (
        joined.select(
            F.col("day").alias("date_created"),
            total_installs.cast("bigint").alias("total_installs"),
            F.col("day").alias("segments_date"),
            spend.cast("double").alias("total_ad_spend"),
        )
        .withColumn("cost_per_install", F.try_divide(F.col("total_ad_spend"), F.col("total_installs").cast("double")))
        .withColumn(
            "cost_per_install",
            F.when(F.col("total_installs") != 0, F.col("cost_per_install")),
        )
        .orderBy("date_created")
    )


def cost_per_install_monthly(ad_stats: DataFrame, installs: DataFrame) -> DataFrame:
    """Monthly spend, installs and their ratio; each side summed on its own; months from either side."""
    cost = ad_stats.groupBy(month_label(F.col("segments_date")).alias("month")).agg(
        (F.sum("metrics_cost_micros") / F.lit(1_000_000.0)).alias("spend")
    )
    inst = installs.groupBy(month_label(to_utc_day(F.col("date_created"))).alias("month")).agg(
        F.sum("installs").alias("installs")
    )
    return (
        cost.join(inst, "month", "full")
        .select(
            "month",
            F.col("spend").cast("double").alias("spend"),
            F.col("installs").cast("bigint").alias("installs"),
        )
        .withColumn(
            "cost_per_install",
            F.when(F.col("installs") != 0, F.col("spend") / F.col("installs")),
        )
    )


def campaign_cost_per_first_open(ad_stats: DataFrame, app_events: DataFrame) -> DataFrame:
    """Monthly ad spend, attributed first opens and cost per first open, per ad campaign name.

    Spend comes from ad cost rows by ``segments_date``; first opens are app
    ``first_open`` events whose last click was that Google Ads campaign, by
    ``event_date``. Each side is summed per (month, campaign) before a full
    join, so a campaign with spend and no opens (or the reverse) still
    shows. The ratio is NULL without opens.
    """
    spend = ad_stats.where(F.col("campaign_name").isNotNull()).groupBy(
        month_label(F.col("segments_date")).alias("month"), F.col("campaign_name").alias("campaign")
    ).agg((F.sum("metrics_cost_micros") / F.lit(1_000_000.0)).alias("spend"))
    campaign = F.col("session_traffic_source_last_click.google_ads_campaign.campaign_name")
    opens = (
        app_events.where((F.col("event_name") == FIRST_OPEN) & campaign.isNotNull())
        .groupBy(
            month_label(F.try_to_date(F.col("event_date"), "yyyyMMdd")).alias("month"), campaign.alias("campaign")
        )
        .agg(F.count(F.lit(1)).alias("first_opens"), F.count_distinct("user_pseudo_id").alias("devices"))
    )
    return spend.join(opens, ["month", "campaign"], "full").select(
        "month",
        "campaign",
        "spend",
        F.coalesce(F.col("first_opens"), F.lit(0)).alias("first_opens"),
        F.coalesce(F.col("devices"), F.lit(0)).alias("devices"),
        F.when(F.col("first_opens") > 0, F.col("spend") / F.col("first_opens")).alias("cost_per_first_open"),
    )
