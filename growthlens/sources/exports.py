"""Daily document-store exports: routing file notices, completeness of a
day's export, and dated snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.sources.sinks import list_dirs, new_version_name, path_exists

#: Collections the warehouse loads from each export, as stored in the document store.
LOAD_COLLECTIONS = (
    "transactions", "uncleared_transactions", "waiting_list_stats", "notifications", "pargo_orders_customer_fan",
    "pargo_orders_webhook", "payouts", "pending_franc_transactions", "persona_verifications_created",
    "persona_verifications_expired", "persona_verifications_passed", "smile_identity_verifications", "stokvels",
    "iso_logoff_request", "iso_logon_request", "iso_notification_history", "iso_notification_request",
    "issued_cash_advance_logs", "fraud_incident_reports", "fraud_watch_list", "flexpay_cardholder",
    "flexpay_notifications", "flexpay_payments", "customers", "configuration", "countries", "cards", "business",
    "business_manager", "banks", "app_reviews", "api_requests_reloadly", "agents",
)

#: Suffix of the file that marks a finished day, ``<day>/<day>.overall_export_metadata``.
OVERALL_MARKER = ".overall_export_metadata"


def route_columns(name: Column, bucket: Column, collections=LOAD_COLLECTIONS) -> dict[str, Column]:
    """Collection, action, target table and metadata path of an export file name.

    The collection is the file's parent folder with every ``kind_`` removed.
    A name with fewer than two parts is ``malformed``; a collection not on
    the list is ``skip``.
    """
    parts = F.split(name, "/")
    n = F.size(parts)
    malformed = n < 2
    folder = F.when(~malformed, F.element_at(parts, -2))
    collection = F.replace(folder, F.lit("kind_"), F.lit(""))
    load = ~malformed & collection.isin(*collections)
    action = F.when(malformed, F.lit("malformed")).when(load, F.lit("load")).otherwise(F.lit("skip"))
    parent = F.array_join(F.slice(parts, 1, n - 1), "/")
    metadata = F.concat(bucket, F.lit("/"), parent, F.lit("/all_namespaces_"), folder, F.lit(".export_metadata"))
    return {
        "folder": folder,
        "collection": collection,
        "action": action,
        "target_table": F.when(load, collection),
        "metadata_path": F.when(load, metadata),
        "is_marker": load & (F.element_at(parts, -1) == F.concat(F.lit("all_namespaces_"), folder, F.lit(".export_metadata"))),
    }


def route_export_files(files: DataFrame, collections=LOAD_COLLECTIONS) -> DataFrame:
    """Route each export-file notice to its collection table; repeats kept."""
    r = route_columns(F.col("name"), F.col("bucket"), collections)
    return files.select(
        "bucket", "name", r["collection"].alias("collection"), r["action"].alias("action"),
        r["target_table"].alias("target_table"), r["metadata_path"].alias("metadata_path"),
    )


def snapshot_day(name: Column) -> Column:
    """The first path segment as a date when it is a valid ``yyyy-MM-dd``, else NULL."""
    first = F.element_at(F.split(name, "/"), 1)
    return F.when(first.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(first, "yyyy-MM-dd"))


def is_overall_marker(name: Column) -> Column:
    first = F.element_at(F.split(name, "/"), 1)
    return name == F.concat(first, F.lit("/"), first, F.lit(OVERALL_MARKER))


def export_completeness_report(files: DataFrame, collections=LOAD_COLLECTIONS) -> DataFrame:
    """Per bucket and snapshot day: notices, files, loadable collections, marked ones, completeness."""
    r = route_columns(F.col("name"), F.col("bucket"), collections)
    dated = files.select(
        "bucket", "name", "time_created", snapshot_day(F.col("name")).alias("snapshot_day"),
        r["target_table"].alias("loads"), F.when(r["is_marker"], r["target_table"]).alias("marked_as"),
        is_overall_marker(F.col("name")).alias("overall"),
    ).where(F.col("snapshot_day").isNotNull())
    return dated.groupBy("bucket", "snapshot_day").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_distinct("name").alias("files"),
        F.count_distinct("loads").alias("collections"),
        F.count_distinct("marked_as").alias("marked"),
        F.max("overall").alias("complete"),
        F.min("time_created").alias("first_seen"),
        F.max("time_created").alias("last_seen"),
    )


# Dated snapshots --------------------------------------------------------------

RUN_MARKER = "_run_complete"


def _current_run(spark: SparkSession, day_dir: str) -> str | None:
    for run in reversed(list_dirs(spark, day_dir)):
        if run.startswith("run=") and path_exists(spark, f"{day_dir}/{run}/{RUN_MARKER}/_SUCCESS"):
            return f"{day_dir}/{run}"
    return None


def snapshot_export(collections: dict[str, DataFrame], root: str, day: str, fmt: str = "parquet") -> DataFrame:
    """Export every collection under ``root/day=<day>/`` as one snapshot run.

    Each run writes into a new ``run=`` folder and becomes the day's snapshot
    only once every collection is written and the run marker is committed:
    the new snapshot is complete before it replaces the old one, and
    collections missing from a rerun are absent from the day's snapshot.
    Earlier runs are left in place for the storage's lifecycle rules, and
    other days are never touched. Returns the day's snapshot as
    (snapshot_day, collection, row_count), read back from storage.
    """
    spark = next(iter(collections.values())).sparkSession
    day_dir = f"{root.rstrip('/')}/day={day}"
    run_dir = f"{day_dir}/run={new_version_name().removeprefix('v=')}"
    for name, df in collections.items():
        df.write.format(fmt).mode("errorifexists").save(f"{run_dir}/{name}")
    spark.createDataFrame([(name,) for name in collections], "collection string").coalesce(1).write.json(
        f"{run_dir}/{RUN_MARKER}"
    )
    return read_snapshot(spark, root, day, fmt)


def read_snapshot(spark: SparkSession, root: str, day: str, fmt: str = "parquet") -> DataFrame:
    """(snapshot_day, collection, row_count) of the day's current snapshot."""
    day_dir = f"{root.rstrip('/')}/day={day}"
    run = _current_run(spark, day_dir)
    if run is None:
        return spark.createDataFrame([], "snapshot_day date, collection string, row_count bigint")
    names = [r["collection"] for r in spark.read.json(f"{run}/{RUN_MARKER}").collect()]
    counts = [
        spark.read.format(fmt).load(f"{run}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(day).cast("date").alias("snapshot_day"), F.lit(name).alias("collection"), "row_count"
        )
        for name in sorted(names)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
