"""The change history of exported documents.

Every night the document store exports its collections whole, and loading an
export replaces the day before. Compared with each other, the snapshots tell
when each document changed, vanished and came back. Histories grow day by day:
only the current version of each document meets the new snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.sources.documents import parse_document

KEY = ["collection", "doc_id"]


def unusable_documents(snapshots: DataFrame) -> DataFrame:
    """Rows whose document is missing or not a valid JSON object, each once."""
    return snapshots.where(parse_document(F.col("document")).isNull()).distinct()


def document_versions(snapshots: DataFrame) -> DataFrame:
    """One row per version: a longest run of successive snapshot days with equal documents.

    Documents are compared as JSON values, so the order of members and white
    space do not matter; ``document`` is the value with sorted members. A day on
    which a document cannot be read leaves it as it was the day before. A
    document without a row on a snapshot day is deleted that day, and starts a
    new version if it returns. ``valid_to`` is the next snapshot day after the run.
    """
    day = Window.partitionBy("collection").orderBy("snapshot_day")  # one row a day
    days = snapshots.select("collection", "snapshot_day").distinct().select(
        "*", F.row_number().over(day).alias("day_no"), F.lead("snapshot_day").over(day).alias("next_day")
    )
    rows = snapshots.select(*KEY, "snapshot_day", F.to_json(parse_document(F.col("document"))).alias("document"))
    rows = rows.groupBy(*KEY, "snapshot_day").agg(F.max("document").alias("document")).join(days, ["collection", "snapshot_day"])

    by_day = Window.partitionBy(*KEY).orderBy("day_no")
    present = rows.withColumn("stretch", F.col("day_no") - F.row_number().over(by_day))  # equal on successive days
    within = Window.partitionBy(*KEY, "stretch").orderBy("day_no")
    known = present.withColumn("document", F.last("document", ignorenulls=True).over(within)).where("document is not null")
    begins = F.coalesce((F.lag("document").over(by_day) != F.col("document")) | (F.lag("stretch").over(by_day) != F.col("stretch")), F.lit(True))
    numbered = known.withColumn("begins", begins).withColumn("version", F.sum(F.col("begins").cast("int")).over(by_day).cast("int"))
    return numbered.groupBy(*KEY, "version").agg(
        F.min("snapshot_day").alias("valid_from"), F.max_by("next_day", "day_no").alias("valid_to"), F.first("document").alias("document")
    )


def extend_history(history: DataFrame, last_days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """A history with later snapshots added; equal to one built from all snapshots at once.

    ``last_days`` has the last snapshot day of each collection in ``history``;
    ``snapshots`` must be newer. Versions that have ended are not compared again.
    """
    current = history.where("valid_to is null")
    seeds = current.join(last_days, "collection").select(*KEY, "snapshot_day", "document")
    # A collection whose documents were all gone still had a snapshot that day.
    gone = last_days.join(current.select("collection").distinct(), "collection", "left_anti").select("collection", F.lit("").alias("doc_id"), "snapshot_day", F.lit(None).cast("string").alias("document"))
    later = document_versions(snapshots.select(*KEY, "snapshot_day", "document").unionByName(seeds).unionByName(gone))
    before = history.groupBy(*KEY).agg(
        F.max("version").alias("_versions"), F.max(F.when(F.col("valid_to").isNull(), F.col("valid_from"))).alias("_since")
    )
    joined = later.join(before, KEY, "left").select(
        *KEY,
        (F.col("version") + F.coalesce("_versions", F.lit(0)) - F.col("_since").isNotNull().cast("int")).alias("version"),
        F.when(F.col("version") == 1, F.coalesce("_since", "valid_from")).otherwise(F.col("valid_from")).alias("valid_from"),
        "valid_to", "document",
    )
    return history.where("valid_to is not null").unionByName(joined)
