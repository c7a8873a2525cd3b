"""Turn dialogues into training examples, one for each speaker's point of view.

A dialogue of several speakers is rendered once per speaker: that speaker
becomes the assistant, the others become users with their names, and the mask
marks the characters the model learns to write. System messages stay what they
are in every rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from growthlens.session import prepare

#: Messages after which a dialogue goes on in a further row, so that none is gathered whole.
SEGMENT_TURNS = 64


def _plain(text: Column) -> Column:
    """Text in which no control mark can begin: ``<|`` becomes ``<||``."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _before(rows: WindowSpec, order: str) -> WindowSpec:
    """All rows that come earlier in the given order."""
    return rows.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def perspective_examples(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """One row per dialogue, segment and speaker with the rendered dialogue.

    Returns the conversation column, ``segment`` (numbered from 0),
    ``assistant`` (whose view it is), ``n_messages``, ``context``,
    ``starts_at``, ``rendered`` and ``mask``, the (start, end) character ranges
    to learn. Every speaker of the dialogue gets a row in all its segments.

    A dialogue has one segment unless it is longer than ``segment_turns``. The
    ``rendered`` texts of a speaker's segments, put together, are the whole
    dialogue: ``starts_at`` is the place of a segment's first character in it,
    and ``mask`` counts from the dialogue's start too. ``context`` holds the
    system messages of earlier segments, to be put before a segment that is
    used by itself.

    Messages stand in the order of turn, speaker and text; a message delivered
    twice with the same turn, speaker and text is one message. NULL speakers
    are named ``unknown``, NULL texts are empty, NULL turns come first. A row
    without a conversation id is a dialogue of its own. Control marks written in
    a message get a second bar, so that no message can pose as another turn.
    """
    alone = F.when(F.col(conversation).isNull(), F.xxhash64(turn, speaker, text))
    message = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(speaker), F.lit("unknown")).alias("name"), _plain(F.coalesce(F.col(text), F.lit(""))).alias("text")
    )
    dialogue = ["_conversation", "_alone"]
    whole = Window.partitionBy(*dialogue)
    gathered = turns.groupBy(
        F.col(conversation).alias("_conversation"), alone.alias("_alone"), F.floor(F.col(turn) / segment_turns).alias("_range"),
    ).agg(F.array_sort(F.collect_set(message)).alias("_messages"))
    # turn numbers may have gaps: neighbouring ranges are joined until a segment is full
    earlier = F.coalesce(F.sum(F.size("_messages")).over(_before(whole, "_range")), F.lit(0))
    names = F.array_distinct(F.transform("_messages", lambda m: m["name"]))
    speakers = F.array_sort(F.array_distinct(F.flatten(F.collect_set(names).over(whole))))
    segments = gathered.select(*dialogue, "_messages", F.floor(earlier / segment_turns).alias("_part"), speakers.alias("_speakers")).groupBy(*dialogue, "_part").agg(
        F.array_sort(F.flatten(F.collect_list("_messages"))).alias("_messages"), F.first("_speakers").alias("_speakers")
    )
    system = F.array_join(F.transform(F.filter("_messages", lambda m: m["name"] == "system"), lambda m: F.concat(F.lit("<|system|>\n"), m["text"], F.lit("<|end|>\n"))), "")
    numbered = segments.select(
        *dialogue, "_messages", "_speakers", (F.row_number().over(whole.orderBy("_part")) - 1).cast("long").alias("segment"),
        F.array_join(F.collect_list(system).over(_before(whole, "_part")), "").alias("context"),
    )
    views = numbered.withColumn("assistant", F.explode(F.filter("_speakers", lambda n: n != "system")))

    def header(m: Column) -> Column:
        role = F.when(m["name"] == F.col("assistant"), "assistant").when(m["name"] == "system", "system").otherwise(F.concat(F.lit("user name="), _plain(m["name"])))
        return F.concat(F.lit("<|"), role, F.lit("|>\n"))

    parts = F.transform("_messages", lambda m: F.struct(header(m).alias("head"), F.concat(m["text"], F.lit("<|end|>\n")).alias("body"), (m["name"] == F.col("assistant")).alias("own")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("mask"))

    def step(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["head"])
        end = begin + F.length(p["body"])
        own = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(p["own"], F.concat(state["mask"], own)).otherwise(state["mask"]).alias("mask"))

    rendered = views.withColumn("_parts", parts).select(
        *dialogue, "segment", "assistant", F.size("_messages").alias("n_messages"), "context",
        F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"),
        F.aggregate("_parts", start, step, lambda s: s["mask"]).alias("mask"),
    )
    view = Window.partitionBy(*dialogue, "assistant")
    placed = rendered.withColumn("starts_at", F.coalesce(F.sum(F.length("rendered")).over(_before(view, "segment")), F.lit(0)))
    mask = F.transform("mask", lambda m: F.struct((m["start"] + F.col("starts_at")).alias("start"), (m["end"] + F.col("starts_at")).alias("end")))
    return placed.select(F.col("_conversation").alias(conversation), "segment", "assistant", "n_messages", "context", "starts_at", "rendered", mask.alias("mask"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from each speaker's point of view."""
    prepare(spark)
    return perspective_examples(spark.read.parquet(f"{folder}/conversations.parquet"))
