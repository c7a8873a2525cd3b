"""Sessions of each user's analytics events, over the event stream.

A session ends after 30 idle minutes: an event joins the session when it
comes at most 30 minutes after the session's latest event. The stream
keeps open sessions in event-time state (closed once the watermark passes
them) and appends closed sessions to a Parquet table. A bounded run ends
with some sessions still open; the report adds those from the stream's
state store, read through Spark's state data source, so the result covers
every counted event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.streaming.events import LATENESS, _run

#: Idle time that ends a session. One microsecond is added to the window gap
#: because a session window closes *at* last event + gap, while a gap of
#: exactly 30 minutes still continues a session.
IDLE_GAP = "30 minutes 1 microsecond"

SESSION_COLUMNS = ["distinct_id", "session_start", "session_end", "events"]


def session_stream(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("time").isNotNull())
        .withWatermark("time", LATENESS)
        .groupBy("distinct_id", F.session_window("time", IDLE_GAP))
        .agg(F.min("time").alias("session_start"), F.max("time").alias("session_end"),
             F.count(F.lit(1)).alias("events"))
        .select(*SESSION_COLUMNS)
    )


def open_sessions(spark, checkpoint: str) -> DataFrame:
    """Sessions still held in the stream's state after its last committed batch."""
    state = spark.read.format("statestore").load(checkpoint)
    value = state.schema["value"].dataType.fieldNames()
    # The state row holds the key, the window, then the aggregates in query order (min, max, count).
    agg = [F.col("value." + n) for n in value[2:]]
    return state.select(
        F.col("value.distinct_id").alias("distinct_id"),
        agg[0].alias("session_start"),
        agg[1].alias("session_end"),
        agg[2].cast("bigint").alias("events"),
    )


def streaming_sessions(events: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Run the session stream and return all sessions: closed ones from the table, open ones from state."""
    _run(
        session_stream(events).writeStream.format("parquet").option("path", output).outputMode("append"),
        checkpoint,
    )
    spark = events.sparkSession
    closed = spark.read.parquet(output).select(*SESSION_COLUMNS)
    return closed.unionByName(open_sessions(spark, checkpoint))
