"""Idempotent per-micro-batch upserts into a versioned table.

``foreachBatch`` may run a micro-batch again after a failure. What a batch
writes is named after its batch id; a batch that is already committed is
skipped, so replays change nothing.

An upserted table is dealt into buckets, by a hash of its keys or by a rule of
the caller. A batch writes only the buckets that it touches, each one whole, and
then a manifest, a small table that names the current folder of every bucket.
Hashed tables double their buckets as they grow, so a bucket's size stays bounded
and a small batch leaves most of a large table alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from growthlens.operators.relational import Order, desc, top1_per_key
from growthlens.sources.sinks import current_version, list_dirs, path_exists

#: Buckets of a new table, and the rows a bucket may hold on average before they are doubled.
FIRST_BUCKETS = 8
ROWS_A_BUCKET = 1_000_000
BUCKET = "key_bucket"
MANIFEST_SCHEMA = "bucket int, folder string, rows bigint, buckets int"


def batch_prefix(batch_id: int) -> str:
    return f"v=b{batch_id:012d}-"


def batch_applied(spark: SparkSession, location: str, batch_id: int) -> bool:
    prefix = batch_prefix(batch_id)
    return any(
        name.startswith(prefix) and path_exists(spark, f"{location}/{name}/_SUCCESS")
        for name in list_dirs(spark, location)
    )


def _manifest(spark: SparkSession, location: str) -> list[Row]:
    """The current folder of each bucket, one row for every million rows of the table or so."""
    version = current_version(spark, f"{location}/_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(version).collect() if version else []


def bucket_folders(spark: SparkSession, location: str) -> dict[int, str]:
    """The current folder of each bucket of an upserted table."""
    return {r["bucket"]: r["folder"] for r in _manifest(spark, location)}


def read_upserted(spark: SparkSession, location: str) -> DataFrame:
    """The current rows of a table kept by :func:`upsert_batch`."""
    folders = bucket_folders(spark, location.rstrip("/"))
    if not folders:
        raise FileNotFoundError(f"no committed batch under {location}")
    return spark.read.parquet(*folders.values())


def upsert_batch(
    updates: DataFrame, location: str, keys: Sequence[str], batch_id: int, order: Sequence[Order] | None = None, bucket: Column | None = None
) -> None:
    """Replace rows of ``keys`` found in ``updates`` and add new ones.

    Without ``order``, ``updates`` must hold at most one row per key, and it
    replaces the stored one. With ``order``, the first row per key stays,
    stored or new, so a row that arrives late cannot replace a newer one; of
    equal rows the one that arrived last stays. NULL keys are keys as well.

    ``bucket``, a whole number that depends on the keys alone, deals the rows
    instead of a hash; by day, for example, where batches bring recent rows.
    """
    spark = updates.sparkSession
    location = location.rstrip("/")
    if batch_applied(spark, f"{location}/_manifest", batch_id):
        return
    name = f"{batch_prefix(batch_id)}{uuid.uuid4().hex[:8]}"
    version = f"{location}/{name}"
    updates = updates.persist()
    try:
        held = _manifest(spark, location)
        buckets = before = held[0]["buckets"] if held else FIRST_BUCKETS
        if bucket is None:
            rows = updates.count() + sum(r["rows"] for r in held)
            while rows > buckets * ROWS_A_BUCKET:
                buckets *= 2
            bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
        touched = {r[0] for r in updates.select(bucket.cast("int")).distinct().collect()}
        if not touched and not held:
            updates.write.mode("errorifexists").parquet(version)
            entries = [(None, version, 0, buckets)]
        elif not touched:
            entries = held
        else:
            stored = [r["folder"] for r in held if r["bucket"] in touched or buckets != before]
            old = spark.read.parquet(*stored) if stored else updates.limit(0)
            if order is not None:
                both = old.withColumn("_batch", F.lit(0)).unionByName(updates.withColumn("_batch", F.lit(1)))
                rest = [c for c in updates.columns if c not in keys]
                merged = top1_per_key(both, keys, [*order, desc("_batch")], columns=rest)
            elif stored:
                changed = updates.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
                same = reduce(and_, (old[k].eqNullSafe(changed[f"_new_{k}"]) for k in keys))
                merged = old.join(changed, same, "left_anti").unionByName(updates)
            else:
                merged = updates
            dealt = merged.withColumn(BUCKET, bucket.cast("int")).hint("rebalance", F.col(BUCKET))
            dealt.write.mode("errorifexists").partitionBy(BUCKET).parquet(version)
            written = spark.read.parquet(version).groupBy(BUCKET).count().collect()
            entries = [r for r in held if r["folder"] not in stored] + [(b, f"{version}/{BUCKET}={b}", n, buckets) for b, n in written]
        spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{location}/_manifest/{name}")
    finally:
        updates.unpersist()


def append_batch(rows: DataFrame, location: str, batch_id: int) -> None:
    """Append a micro-batch as its own folder, once per batch id."""
    spark = rows.sparkSession
    location = location.rstrip("/")
    if batch_applied(spark, location, batch_id):
        return
    rows.write.mode("errorifexists").parquet(f"{location}/{batch_prefix(batch_id)}{uuid.uuid4().hex[:8]}")


def read_appended(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """All committed batch folders of an appended table."""
    location = location.rstrip("/")
    done = [
        f"{location}/{n}" for n in list_dirs(spark, location)
        if n.startswith("v=b") and path_exists(spark, f"{location}/{n}/_SUCCESS")
    ]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*done)


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table read as a stream of its files, with the table's own schema.

    A table stored as a single file is streamed from its folder, filtered to
    that file's name; a folder is streamed as it is.
    """
    schema = spark.read.parquet(path).schema
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))
    return reader.parquet(path)
