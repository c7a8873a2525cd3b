"""Continuous processing of the analytics event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.numbers import parse_amount_text
from growthlens.operators.relational import asc
from growthlens.plans.events import DEPOSIT, EVENT_COLUMNS, attribute, event_identity
from growthlens.streaming.upsert import append_batch, read_appended, read_upserted, upsert_batch

#: How far behind the greatest event time seen event-time state may be closed.
LATENESS = "11 days"


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _with_identity(events: DataFrame) -> DataFrame:
    """Events with the key their copies share: the ``$insert_id``, or a digest of the whole row where part of the key is missing."""
    iid = event_identity(F.col("properties"))
    whole = F.sha2(F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), {"ignoreNullFields": "false"}), 256)
    complete = F.col("event_name").isNotNull() & F.col("distinct_id").isNotNull() & F.col("time").isNotNull() & iid.isNotNull()
    return events.select(*EVENT_COLUMNS, F.when(complete, F.concat(F.lit("id:"), iid)).otherwise(F.concat(F.lit("row:"), whole)).alias("identity"))


def streaming_event_dedup(events: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Keep a table of de-duplicated events current over the event stream.

    Rows are the same event when name, distinct id, time and ``$insert_id``
    agree, or, where one is missing, the whole row. The copy with the smallest
    properties text stays, in whatever order copies arrive. The table is dealt
    by day, so a batch of recent events rewrites only the days it has events of.
    """
    day = F.coalesce(F.datediff("time", F.lit("1970-01-01")), F.lit(-1_000_000))
    keys = ["event_name", "distinct_id", "time", "identity"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(_with_identity(batch), output, keys, batch_id, [asc("properties")], day)

    _run(events.writeStream.foreachBatch(on_batch), checkpoint)
    return read_upserted(events.sparkSession, output).select(*EVENT_COLUMNS)


def streaming_first_open_counts(app_events: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Running first opens and distinct devices per campaign source.

    The stream keeps one count per (source, device); each micro-batch
    upserts the changed pairs into a table, and the report sums per source.
    """
    pairs = (
        app_events.where(F.col("event_name") == "first_open")
        .groupBy(
            F.col("session_traffic_source_last_click.cross_channel_campaign.source").alias("source"),
            "user_pseudo_id",
        )
        .agg(F.count(F.lit(1)).alias("opens"))
    )
    _run(
        pairs.writeStream.outputMode("update").foreachBatch(
            lambda df, bid: upsert_batch(df, output, ["source", "user_pseudo_id"], bid)
        ),
        checkpoint,
    )
    return first_open_counts_report(read_upserted(app_events.sparkSession, output))


def first_open_counts_report(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("source").agg(
        F.sum("opens").cast("bigint").alias("first_opens"), F.count(F.lit(1)).alias("devices")
    )


def streaming_deposit_totals_hourly(events: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Hourly deposits, depositors and parsed amounts over the event stream.

    The stream aggregates per (UTC hour, depositor) under a watermark, so
    an hour's state is dropped once the stream has moved the lateness bound
    past it; each micro-batch upserts the changed (hour, depositor) rows and
    the report sums them per hour. Hours that can no longer change (they end
    at least the lateness bound before the latest deposit seen, so the
    watermark has passed them) are appended once to ``<output>_finished``.
    """
    deposits = events.where((F.col("event_name") == DEPOSIT) & F.col("time").isNotNull()).withColumn(
        "_props", F.try_parse_json("properties")
    )
    amount = parse_amount_text(attribute("amount"))
    per_user = (
        deposits.select("time", "distinct_id", amount.alias("amount"))
        .withWatermark("time", LATENESS)
        .groupBy(F.window("time", "1 hour"), "distinct_id")
        .agg(F.count(F.lit(1)).alias("deposits"), F.sum("amount").alias("amount"), F.count("amount").alias("parsed"),
             F.max("time").alias("latest"))
        .select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            "distinct_id", "deposits", "amount", "parsed", "latest",
        )
    )
    finished_loc = output.rstrip("/") + "_finished"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, output, ["window_start", "distinct_id"], batch_id)
        kept = read_upserted(batch.sparkSession, output)
        latest = kept.agg(F.max("latest")).scalar()
        closed = hourly_report(kept).where(F.col("window_end") <= latest - F.expr(f"INTERVAL {LATENESS}"))
        done = read_appended(batch.sparkSession, finished_loc, FINISHED_SCHEMA).select(
            F.col("window_start").alias("_done"))
        fresh = closed.join(done, closed["window_start"] == done["_done"], "left_anti")
        append_batch(fresh, finished_loc, batch_id)

    _run(per_user.writeStream.outputMode("update").foreachBatch(on_batch), checkpoint)
    return hourly_report(read_upserted(events.sparkSession, output))


FINISHED_SCHEMA = (
    "window_start timestamp, window_end timestamp, deposits bigint, depositors bigint, total_amount double"
)


def hourly_report(per_user: DataFrame) -> DataFrame:
    return per_user.groupBy("window_start", "window_end").agg(
        F.sum("deposits").cast("bigint").alias("deposits"),
        F.count(F.lit(1)).alias("depositors"),
        F.when(F.sum("parsed") > 0, F.sum("amount")).alias("total_amount"),
    )
