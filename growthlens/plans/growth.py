"""The growth dashboard: one row per day across acquisition, activation and activity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.dates import to_utc_day

WINDOWS = (1, 7, 30)


def active_changes(entries: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """How the number of senders active within the last ``n`` days changes, per day and window.

    A sender counts from an active day until ``n`` days later or the next
    active day, whichever is first, so the spans of a sender never overlap and
    each active day costs two changes whatever ``n`` is. Running sums of
    ``change_<n>`` over the days give the distinct senders.
    """
    days = entries.where("sender_id is not null and date is not null").select("sender_id", to_utc_day(F.col("date")).alias("day")).distinct()
    following = days.withColumn("next", F.lead("day").over(Window.partitionBy("sender_id").orderBy("day")))  # one row a day
    ends = [F.least(F.date_add("day", n), F.coalesce("next", F.date_add("day", n))) for n in windows]
    changes = [F.struct(F.col("day").alias("day"), *[F.lit(1).alias(f"change_{n}") for n in windows])]
    for i, end in enumerate(ends):
        changes.append(F.struct(end.alias("day"), *[F.lit(-1 if i == j else 0).alias(f"change_{n}") for j, n in enumerate(windows)]))
    return following.select(F.explode(F.array(*changes)).alias("c")).groupBy("c.day").agg(*[F.sum(f"c.change_{n}").alias(f"change_{n}") for n in windows])


def _first_events(events: DataFrame, name: str, measure: str) -> DataFrame:
    """Users whose earliest event of this name falls on each day."""
    firsts = events.where((F.col("event_name") == name) & F.col("time").isNotNull()).groupBy("distinct_id").agg(F.min("time").alias("time"))
    return firsts.groupBy(to_utc_day(F.col("time")).alias("day")).agg(F.count(F.lit(1)).alias(measure))


def _dated(rows: DataFrame, date: Column, measure: str) -> DataFrame:
    return rows.select(to_utc_day(date).alias("day")).where("day is not null").groupBy("day").agg(F.count(F.lit(1)).alias(measure))


def growth_metrics_daily(ad_stats: DataFrame, installs: DataFrame, events: DataFrame, customers: DataFrame, cleared: DataFrame) -> DataFrame:
    """Spend, installs, first opens, sign-ups, issued accounts, first depositors and active senders per UTC day.

    Days are shown when ads or installs were reported or anything new happened;
    activity of earlier days alone makes no row. Missing values are 0.
    """
    spend = ad_stats.where("segments_date is not null").groupBy(F.col("segments_date").alias("day")).agg(
        (F.coalesce(F.sum("metrics_cost_micros"), F.lit(0)) / 1_000_000.0).alias("ad_spend")
    )
    installed = installs.where("date_created is not null").groupBy(to_utc_day(F.col("date_created")).alias("day")).agg(F.coalesce(F.sum("installs"), F.lit(0)).alias("installs"))
    parts = [
        spend.withColumn("reported", F.lit(True)), installed.withColumn("reported_installs", F.lit(True)),
        _first_events(events, "$ae_first_open", "first_open_users"),
        _dated(customers, F.col("created_at.date_time"), "sign_ups"), _dated(customers, F.col("bank_account.date_issued"), "accounts_issued"),
        _first_events(events, "account_deposit", "first_depositors"), active_changes(cleared),
    ]
    daily = reduce(lambda a, b: a.join(b, "day", "full"), parts)  # one row a day each
    until = Window.orderBy("day")
    active = [F.sum(F.coalesce(f"change_{n}", F.lit(0))).over(until).alias(f"active_{n}d") for n in WINDOWS]
    counts = ["installs", "first_open_users", "sign_ups", "accounts_issued", "first_depositors"]
    filled = daily.select(
        "day", F.coalesce("ad_spend", F.lit(0.0)).alias("ad_spend"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], *active,
        F.coalesce("reported", "reported_installs", F.lit(False)).alias("reported"),
    )
    new = reduce(lambda a, b: a | b, (F.col(c) > 0 for c in [*counts, "active_1d"]))
    return filled.where(F.col("reported") | new).drop("reported")
