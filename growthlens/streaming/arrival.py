"""Load collections as their export files land.

Every finished export file produces a notice. A day's export is complete
once its overall marker ``<day>/<day>.overall_export_metadata`` arrives.
Each listed collection is reloaded from the newest complete day that has
files for it, and never goes back to an older day, so late-arriving older
exports are ignored. The stream is restartable: a batch publishes its tables
and the days they hold in one commit, and a batch that runs again changes nothing.

``load_on_arrival`` follows the notices and keeps each collection's file list;
``load_contents_on_arrival`` follows the documents themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from growthlens.sources.documents import TAGGED, load_documents, narrowed, parse_document
from growthlens.sources.exports import LOAD_COLLECTIONS, is_overall_marker, route_columns, snapshot_day
from growthlens.sources.sinks import new_version_name
from growthlens.streaming import catalogue
from growthlens.streaming.events import _run
from growthlens.streaming.upsert import append_batch, batch_applied, read_appended

NOTICE_SCHEMA = (
    "bucket string, name string, generation bigint, snapshot_day date, collection string, "
    "overall boolean, loads boolean"
)
STATUS_SCHEMA = "batch_id bigint, collection string, status string, snapshot_day date, files bigint"


def routed_notices(files: DataFrame, collections=LOAD_COLLECTIONS) -> DataFrame:
    r = route_columns(F.col("name"), F.col("bucket"), collections)
    return files.select(
        "bucket", "name", "generation", snapshot_day(F.col("name")).alias("snapshot_day"),
        r["collection"].alias("collection"), is_overall_marker(F.col("name")).alias("overall"),
        (r["action"] == "load").alias("loads"),
    ).dropDuplicates(["bucket", "generation", "name"])


def newest_complete(notices: DataFrame) -> DataFrame:
    """Per loadable collection: the newest complete day with files for it, and its distinct file names."""
    complete = notices.where(F.col("overall")).select(F.col("snapshot_day").alias("_day")).distinct()
    routed = notices.where(F.col("loads") & F.col("snapshot_day").isNotNull())
    on_complete = routed.join(complete, routed["snapshot_day"] == complete["_day"])
    per_day = on_complete.groupBy("collection", "snapshot_day").agg(F.count_distinct("name").alias("files"))
    newest = per_day.groupBy("collection").agg(F.max(F.struct("snapshot_day", "files")).alias("b"))
    return newest.select("collection", "b.snapshot_day", "b.files")


def load_on_arrival(files: DataFrame, state_dir: str, checkpoint: str, collections=LOAD_COLLECTIONS) -> DataFrame:
    """Run the loader over the notice stream; returns (collection, snapshot_day, files) loaded."""
    notices_loc, loaded_loc, status_loc = f"{state_dir}/notices", f"{state_dir}/loaded", f"{state_dir}/status"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_applied(spark, loaded_loc, batch_id):
            return
        append_batch(routed_notices(batch, collections), notices_loc, batch_id)
        notices = read_appended(spark, notices_loc, NOTICE_SCHEMA)
        held, statuses = catalogue.entries(spark, loaded_loc), {}
        # At most one row per listed collection, so this is a small, bounded list.
        for row in newest_complete(notices).collect():
            name, day, n = row["collection"], row["snapshot_day"], row["files"]
            if name in held and (held[name]["snapshot_day"], held[name]["files"]) >= (day, n):
                continue
            manifest = notices.where((F.col("collection") == name) & (F.col("snapshot_day") == day) & F.col("loads"))
            path = f"{state_dir}/tables/{name}/{new_version_name()}"
            try:
                manifest.select("bucket", "name", "generation").dropDuplicates(["name"]).write.parquet(path)
            except Exception:
                failed = spark.createDataFrame([(batch_id, name, "failed", day, n)], STATUS_SCHEMA)
                append_batch(failed, status_loc + "_failed", batch_id)
                raise
            held[name] = (name, day, n, path, [])
            statuses[name] = (batch_id, name, "loaded", day, n)
        for row in routed_notices(batch, collections).where("loads").select("collection").distinct().collect():
            statuses.setdefault(row["collection"], (batch_id, row["collection"], "skipped", None, None))
        append_batch(spark.createDataFrame(list(statuses.values()), STATUS_SCHEMA), status_loc, batch_id)
        catalogue.publish(spark, loaded_loc, batch_id, held)

    _run(files.writeStream.foreachBatch(on_batch), checkpoint)
    return catalogue.published(files.sparkSession, loaded_loc).select("collection", "snapshot_day", "files")


# Contents ---------------------------------------------------------------------

def document_members() -> StructType:
    """Members that the models read, with their types; numbers that changed their type are tagged."""
    return DataType.fromDDL(
        "first_name string, account_status string, available_balance {t}, address struct<city:string,geo:struct<zone:bigint>>, "
        "businesses array<struct<business_id:string,permissions:array<string>>>, marketing_consent boolean, "
        "linked_to_customer_id string, status string, daily_limit {t}, rating {t}, text string, reply string".format(t=TAGGED.simpleString())
    )


def loaded_contents(spark: SparkSession, state_dir: str, members: StructType) -> DataFrame:
    """The current documents of all collections, with the chosen members; NULL where a collection lacks one."""
    out = spark.createDataFrame([], StructType.fromDDL("collection string, doc_id string, snapshot_day date")).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in members]
    )
    for name, entry in sorted(catalogue.entries(spark, f"{state_dir}/loaded").items()):
        docs = spark.read.parquet(entry["path"])
        have = {f.name: f.dataType for f in docs.schema}
        values = [narrowed(F.col(f"`{f.name}`"), have[f.name], f.dataType) if f.name in have else F.lit(None).cast(f.dataType) for f in members]
        out = out.unionByName(docs.select(F.lit(name).alias("collection"), "doc_id", "snapshot_day", *[v.alias(f.name) for v, f in zip(values, members)]))
    return out


def load_contents_on_arrival(documents: DataFrame, state_dir: str, checkpoint: str, collections=LOAD_COLLECTIONS) -> DataFrame:
    """Keep a typed table of each collection's newest snapshot, over a stream of exported documents.

    ``documents`` has snapshot_day, collection, doc_id and document (JSON text).
    A snapshot may arrive in several batches, and its table then grows; older
    days that arrive later change nothing. Copies count once. Documents that are
    missing or no valid JSON object go to ``quarantine`` under ``state_dir``.
    Returns the documents of all collections with :func:`document_members`.
    """
    loaded_loc = f"{state_dir}/loaded"
    members = document_members()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_applied(spark, loaded_loc, batch_id):
            return
        landed = f"{state_dir}/landed/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        usable = parse_document(F.col("document")).isNotNull()
        batch.where(F.col("collection").isin(*collections)).select(
            "collection", "snapshot_day", "doc_id", "document", usable.alias("usable")
        ).write.partitionBy("collection", "snapshot_day").parquet(landed)
        arrived = spark.read.schema("collection string, snapshot_day date, doc_id string, document string, usable boolean").parquet(landed)
        append_batch(arrived.where("not usable").drop("usable"), f"{state_dir}/quarantine", batch_id)
        held = catalogue.entries(spark, loaded_loc)
        for name, day in arrived.groupBy("collection").agg(F.max("snapshot_day")).collect():
            old = held.get(name)
            if old and old["snapshot_day"] > day:
                continue
            parts = [*(old["parts"] if old and old["snapshot_day"] == day else []), f"{landed}/collection={name}/snapshot_day={day}"]
            texts = spark.read.schema("doc_id string, document string, usable boolean").parquet(*parts).where("usable")
            texts = texts.groupBy("doc_id").agg(F.max("document").alias("document"))
            docs = texts.select("doc_id", F.lit(day).alias("snapshot_day"), parse_document(F.col("document")).alias("doc"))
            path = f"{state_dir}/tables/{name}/{new_version_name()}"
            load_documents(docs, ("doc_id", "snapshot_day"), members).write.parquet(path)
            held[name] = (name, day, len(parts), path, parts)
        catalogue.publish(spark, loaded_loc, batch_id, held)

    _run(documents.writeStream.foreachBatch(on_batch), checkpoint)
    return loaded_contents(documents.sparkSession, state_dir, members)
