"""Continuous tracking of ledger entries across the pending and cleared streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.numbers import tagged_number_of
from growthlens.operators.relational import desc
from growthlens.plans.ledger import UNCLEARED_COLUMNS
from growthlens.streaming.events import _run
from growthlens.streaming.upsert import read_upserted, upsert_batch


def _side(df: DataFrame, cleared: bool) -> DataFrame:
    debit = tagged_number_of(df, "debit")
    flag = F.lit(cleared)
    return df.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        F.when(flag, F.col("transaction_type")).alias("c_type"),
        F.when(~flag, F.col("transaction_type")).alias("u_type"),
        F.when(flag, debit).alias("c_debit"),
        F.when(~flag, debit).alias("u_debit"),
        flag.alias("cleared"),
    )


def streaming_ledger_latest_state(cleared: DataFrame, uncleared: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Per transaction id: seen pending, seen cleared, type and debit, over both ledger streams.

    The two streams are unioned and aggregated per id; the aggregates
    (flags, smallest type, largest debit per side) are order-independent, so
    the result does not depend on arrival order. Each micro-batch upserts the
    changed ids into the result table.
    """
    both = _side(cleared, True).unionByName(_side(uncleared, False))
    state = both.groupBy("transaction_id").agg(
        F.max(F.col("cleared").cast("int")).alias("_c"),
        F.max((~F.col("cleared")).cast("int")).alias("_u"),
        F.min("c_type").alias("c_type"), F.min("u_type").alias("u_type"),
        F.max("c_debit").alias("c_debit"), F.max("u_debit").alias("u_debit"),
    )
    _run(
        state.writeStream.outputMode("update").foreachBatch(
            lambda df, bid: upsert_batch(df, output, ["transaction_id"], bid)
        ),
        checkpoint,
    )
    return latest_state_report(read_upserted(cleared.sparkSession, output))


def latest_state_report(state: DataFrame) -> DataFrame:
    return state.select(
        "transaction_id",
        (F.col("_u") == 1).alias("seen_pending"),
        (F.col("_c") == 1).alias("seen_cleared"),
        F.coalesce("c_type", "u_type").alias("transaction_type"),
        F.coalesce("c_debit", "u_debit").alias("debit"),
    )


def _tagged(df: DataFrame, name: str) -> Column:
    """A plain whole number as a tagged one, the form cleared entries hold; other columns as they are."""
    if dict(df.dtypes)[name] != "bigint":
        return F.col(name)
    nothing = [F.lit(None).cast("double").alias("float"), F.lit(None).cast("string").alias("string")]
    value = F.struct(F.col(name).alias("integer"), *nothing, F.lit("integer").alias("provided"))
    return F.when(F.col(name).isNotNull(), value).alias(name)


def incremental_ledger_upsert(
    documents: DataFrame, output: str, checkpoint: str, pending: DataFrame | None = None
) -> DataFrame:
    """Keep a ledger table current from streams of ledger documents, keyed by transaction id.

    The last-settled, then latest-dated document of an id stays, in whatever
    order they arrive; of equally dated ones the last to arrive. ``pending``
    adds entries not cleared yet: such an entry stays until its id clears
    (``cleared`` tells which). Documents without an id cannot be merged and
    are not kept. A restart resumes from the checkpoint without re-applying
    batches.
    """
    entries = documents.withColumn("cleared", F.lit(True))
    if pending is not None:
        waiting = pending.select(*[_tagged(pending, c) for c in UNCLEARED_COLUMNS]).withColumn("cleared", F.lit(False))
        entries = entries.unionByName(waiting, allowMissingColumns=True)
    newest = [desc("cleared"), desc("date_settled"), desc("date")]
    _run(
        entries.where(F.col("transaction_id").isNotNull()).writeStream.foreachBatch(
            lambda df, bid: upsert_batch(df, output, ["transaction_id"], bid, newest)
        ),
        checkpoint,
    )
    return read_upserted(documents.sparkSession, output)
