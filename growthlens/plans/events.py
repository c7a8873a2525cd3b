"""Analytics-event models: onboarding and deposit events with JSON attributes,
event volume, de-duplication and quarantine of unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.dates import to_utc_day
from growthlens.functions.json import json_object_or_null, json_scalar, parse_properties
from growthlens.functions.numbers import parse_amount_text
from growthlens.operators.relational import asc, top1_per_key

FIRST_OPEN = "$ae_first_open"
CUSTOMER_CREATED = "create_customer_complete"
PROFESSION = "customer_profession"
ACCOUNT_ISSUED = "account_issued"
DEPOSIT = "account_deposit"

#: Output column and property key of the onboarding attributes, in output order.
ONBOARDING_KEYS = [
    ("mp_country_code", "mp_country_code"),
    ("region", "$region"),
    ("city", "$city"),
    ("app_version", "$app_version"),
    ("device_id", "$device_id"),
    ("brand", "$brand"),
    ("carrier", "$carrier"),
    ("has_telephone", "$has_telephone"),
    ("manufacturer", "$manufacturer"),
    ("model", "$model"),
    ("os", "$os"),
    ("os_version", "$os_version"),
]

#: Attributes of a deposit event, in output order.
DEPOSIT_KEYS = ["amount", "customer_id", "customer_name", "deposit_type"]


def _with_parsed(df: DataFrame) -> DataFrame:
    return df.withColumn("_props", parse_properties(F.col("properties")))


def attribute(key: str) -> Column:
    """A JSON attribute of ``properties``; needs the ``_props`` column from parsing."""
    return json_scalar(F.col("_props"), F.col("properties"), key)


def onboarding_events(product_events: DataFrame) -> DataFrame:
    """Sign-up, profession and first-open events with their device and location attributes.

    The event filter runs before the JSON is parsed, and the JSON is parsed
    once per row. ``profession`` is read only for profession events.
    """
    kept = product_events.where(F.col("event_name").isin(CUSTOMER_CREATED, PROFESSION, FIRST_OPEN))
    parsed = _with_parsed(kept)
    return parsed.select(
        "user_id",
        "time",
        "event_name",
        F.when(F.col("event_name") == PROFESSION, attribute("profession")).alias("profession"),
        *[attribute(key).alias(name) for name, key in ONBOARDING_KEYS],
        "distinct_id",
    )


def deposit_events(product_events: DataFrame) -> DataFrame:
    """Deposit events with amount (as text), customer id, customer name and deposit type."""
    kept = _with_parsed(product_events.where(F.col("event_name") == DEPOSIT))
    return kept.select(
        "event_name",
        "time",
        "distinct_id",
        *[attribute(key).alias(key) for key in DEPOSIT_KEYS],
    )


def deposit_amounts_by_type_daily(deposits: DataFrame) -> DataFrame:
    """Daily deposit counts and parsed amounts per deposit type."""
    amount = parse_amount_text(F.col("amount"))
    return deposits.groupBy(to_utc_day(F.col("time")).alias("day"), "deposit_type").agg(
        F.count(F.lit(1)).alias("deposits"),
        F.count(amount).alias("parsed"),
        F.sum(amount).alias("total_amount"),
    )


def device_breakdown_onboarding(onboarding: DataFrame) -> DataFrame:
    """Onboarding events and users per operating system, brand and app version."""
    return onboarding.groupBy(
        F.lower(F.trim(F.col("os"))).alias("os"),
        F.lower(F.trim(F.col("brand"))).alias("brand"),
        "app_version",
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("distinct_id").alias("users"))


def event_volume_daily(product_events: DataFrame) -> DataFrame:
    """Daily rows, distinct users and distinct insert ids per event name."""
    insert_id = event_identity(F.col("properties"))
    return product_events.groupBy(to_utc_day(F.col("time")).alias("day"), "event_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("distinct_id").alias("users"),
        F.count_distinct(insert_id).alias("events"),
    )


EVENT_COLUMNS = ["user_id", "distinct_id", "event_name", "time", "properties"]


def event_identity(props_text: Column) -> Column:
    """The ``$insert_id`` string attribute of an event's properties."""
    parsed = parse_properties(props_text)
    return F.when(
        F.schema_of_variant(F.try_variant_get(parsed, "$['$insert_id']", "variant")) == F.lit("STRING"),
        F.try_variant_get(parsed, "$['$insert_id']", "string"),
    )


def event_dedup(product_events: DataFrame) -> DataFrame:
    """One row per event identity.

    Rows with event name, distinct id, time and ``$insert_id`` all present are
    the same event when those four agree; the copy with the smallest
    properties text is kept. Other rows are de-duplicated only against exact
    copies. Applying it twice changes nothing.
    """
    ided = product_events.select(*EVENT_COLUMNS).withColumn("_iid", event_identity(F.col("properties")))
    complete = (
        F.col("event_name").isNotNull()
        & F.col("distinct_id").isNotNull()
        & F.col("time").isNotNull()
        & F.col("_iid").isNotNull()
    )
    keyed = ided.where(complete)
    kept = top1_per_key(
        keyed,
        ["event_name", "distinct_id", "time", "_iid"],
        [asc("properties")],
        columns=["user_id", "properties"],
    ).select(*EVENT_COLUMNS)
    rest = ided.where(~complete).select(*EVENT_COLUMNS).dropDuplicates()
    return kept.unionByName(rest)


QUARANTINE_REASONS = ["null_event_name", "null_time", "bad_properties"]


def quarantine_reason(df: DataFrame) -> Column:
    """The first reason a row cannot be used, or NULL for a clean row."""
    is_object = json_object_or_null(parse_properties(F.col("properties")))  # NULL when they can't be parsed
    return (
        F.when(F.col("event_name").isNull(), F.lit("null_event_name"))
        .when(F.col("time").isNull(), F.lit("null_time"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("bad_properties"))
    )


def split_malformed_events(product_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with a ``reason`` column)."""
    tagged = product_events.select(*EVENT_COLUMNS).withColumn("reason", quarantine_reason(product_events))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return clean, bad


def malformed_event_quarantine(product_events: DataFrame) -> DataFrame:
    """The quarantined rows of :func:`split_malformed_events`."""
    return split_malformed_events(product_events)[1]
