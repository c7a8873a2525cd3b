"""A live list of users who opened the app but never deposited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.operators.relational import asc
from growthlens.plans.events import DEPOSIT
from growthlens.streaming.upsert import read_upserted, upsert_batch

OPENED, REGISTERED, ISSUED = "$ae_first_open", "create_customer_complete", "account_issued"
WAIT = "168 hours"


def stalled_onboarding(events: DataFrame, output: str, checkpoint: str, wait: str = WAIT) -> DataFrame:
    """Users who opened the app at least ``wait`` ago and have no deposit, with the last step they reached.

    Each batch keeps a table of every user's first time of each step current,
    and of the newest event time read so far, which is the list's clock. The
    list is read from that table, so a deposit takes its user off however late
    it arrives. Neither the order of rows, repeated rows nor the cuts between
    batches matter. Rows without a time are left out.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where("time is not null")
        firsts = dated.where(F.col("event_name").isin(OPENED, REGISTERED, ISSUED, DEPOSIT)).groupBy("distinct_id", "event_name").agg(F.min("time").alias("time"))
        none = F.lit(None).cast("string")
        clock = dated.agg(F.max("time").alias("time")).where("time is not null").select(none.alias("distinct_id"), none.alias("event_name"), "time")
        place = F.unix_micros("time") * F.when(F.col("event_name").isNull(), -1).otherwise(1)
        upsert_batch(firsts.unionByName(clock).withColumn("place", place), output, ["distinct_id", "event_name"], batch_id, [asc("place")])

    query = events.select("distinct_id", "event_name", "time").writeStream.foreachBatch(on_batch)
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return stalled_users(read_upserted(events.sparkSession, output), wait)


def stalled_users(firsts: DataFrame, wait: str = WAIT) -> DataFrame:
    """The list, from each user's first time of every step and the clock (the row without an event name)."""
    now = firsts.where("event_name is null").agg(F.max("time")).scalar()
    steps = {"opened_at": OPENED, "registered_at": REGISTERED, "issued_at": ISSUED, "deposited_at": DEPOSIT}
    users = firsts.where("event_name is not null").groupBy("distinct_id").agg(
        *[F.min(F.when(F.col("event_name") == event, F.col("time"))).alias(at) for at, event in steps.items()]
    )
    stage = F.when(F.col("issued_at").isNotNull(), "issued").when(F.col("registered_at").isNotNull(), "registered").otherwise("opened")
    return users.where(F.col("deposited_at").isNull() & (F.col("opened_at") + F.expr(f"INTERVAL {wait}") <= now)).select(
        "distinct_id", "opened_at", stage.alias("stage"), F.coalesce("issued_at", "registered_at", "opened_at").alias("stage_at")
    )
