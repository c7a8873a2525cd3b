"""What a loading job has published, as one small table.

A batch first writes its tables into new folders, which nobody reads yet. Then
one catalogue version, written in a single commit, names the folder and snapshot
day of every collection. Data and state therefore change together: a batch that
fails leaves the catalogue as it was, and one that runs again finds its version
there and does nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from growthlens.sources.sinks import current_version
from growthlens.streaming.upsert import batch_applied, batch_prefix

SCHEMA = "collection string, snapshot_day date, files bigint, path string, parts array<string>"


def published(spark: SparkSession, location: str) -> DataFrame:
    """One row per collection: its snapshot day, number of files, table folder and the folders it was built from."""
    version = current_version(spark, location)
    return spark.read.schema(SCHEMA).parquet(version) if version else spark.createDataFrame([], SCHEMA)


def entries(spark: SparkSession, location: str) -> dict[str, Row]:
    """The catalogue by collection; it has one row for each collection of the load list at most."""
    return {r["collection"]: r for r in published(spark, location).collect()}


def publish(spark: SparkSession, location: str, batch_id: int, rows: dict[str, Row | tuple]) -> None:
    """Make ``rows`` the catalogue, once per batch."""
    if not batch_applied(spark, location, batch_id):
        version = f"{location}/{batch_prefix(batch_id)}{uuid.uuid4().hex[:8]}"
        spark.createDataFrame([tuple(r) for r in rows.values()], SCHEMA).coalesce(1).write.parquet(version)
