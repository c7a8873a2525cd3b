"""Exact de-duplication that shuffles only rows that may have a copy.

Two passes over a Bloom filter: the first counts how often each of a text's
two filter cells is hit and keeps the cells hit more than once; the second
looks every row up there. A row with a cell of its own has no copy and passes
straight through. Only the others are grouped by the digest of their text.

The filter has a fixed number of cells and holds only the repeated ones, so
its size is bounded whatever the input. On inputs with far more rows than
cells more rows are grouped for nothing; the result stays the same, and
``cells`` can be raised.
"""

from __future__ import annotations

import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.session import checkpoint_root, prepare

#: Cells of the filter: at most 2,097,152 rows of 64 cells each are broadcast.
CELLS = 1 << 27
#: Parts that the rows of one text are spread over when they look up their group.
SHARES = 16


def folded_text(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; NULL reads as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _cells(key: Column, cells: int) -> list[Column]:
    return [key.bitwiseAND(F.lit(cells - 1)), F.shiftrightunsigned(key, 32).bitwiseAND(F.lit(cells - 1))]


def repeated_cells(keys: DataFrame, key: str, cells: int = CELLS) -> DataFrame:
    """First pass: the filter cells that more than one row hits, 64 to a row (``word``, ``bits``)."""
    hit = keys.select(F.explode(F.array(*_cells(F.col(key), cells))).alias("cell"))
    return (
        hit.groupBy("cell").count().where("count > 1")
        .groupBy(F.shiftright("cell", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("bits"))
    )


def with_possible_copies(rows: DataFrame, key: str, filter_words: DataFrame, cells: int = CELLS) -> DataFrame:
    """Second pass: add ``_maybe``, false for rows that certainly have no copy."""
    names, hits = rows.columns, []
    for i, cell in enumerate(_cells(F.col(key), cells)):
        words = F.broadcast(filter_words.select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}")))
        rows = rows.withColumn(f"_cell{i}", cell)
        rows = rows.join(words, F.shiftright(f"_cell{i}", 6) == F.col(f"_word{i}"), "left")
        hits.append(F.expr(f"coalesce(shiftright(_bits{i}, cast(_cell{i} & 63 as int)) & 1, 0) = 1"))
    return rows.select(*names, (hits[0] & hits[1]).alias("_maybe"))


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One narrow row per document, written to the shared checkpoint folder so that texts are read once."""
    checkpoint_root(docs.sparkSession)
    folded = docs.select(F.col(id_col).alias("_id"), folded_text(F.col(text_col)).alias("_folded"))
    return folded.select(
        "_id", F.xxhash64("_folded").alias("_key"), F.sha2(F.col("_folded").cast("binary"), 256).alias("text_sha256")
    ).checkpoint()


def _groups(rows: DataFrame) -> DataFrame:
    """Keeper and size of the group of every row that may have a copy; a large group is spread over tasks."""
    groups = rows.groupBy("text_sha256").agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    rows = rows.withColumn("_share", F.pmod(F.xxhash64("_id"), F.lit(SHARES)).cast("int"))
    return rows.join(groups, ["text_sha256", "_share"]).select("_id", "keep_id", "group_size", "text_sha256")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", cells: int = CELLS) -> DataFrame:
    """For every document, which of its exact copies stays.

    Texts are equal when they are identical after lower-casing A-Z; a NULL
    text counts as empty. The row with the largest id of a group stays.
    Returns the id column, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per input row. Ids must be unique for exactly
    one row of a group to stay; a group whose ids are all NULL stays whole.
    """
    digests = _digests(docs, id_col, text_col)
    checked = with_possible_copies(digests, "_key", repeated_cells(digests, "_key", cells), cells)
    alone = checked.where(~F.col("_maybe")).select("_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return alone.unionByName(_groups(checked.where("_maybe"))).select(
        F.col("_id").alias(id_col), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", cells: int = CELLS) -> DataFrame:
    """The documents that stay, with all their columns; only rows that may have a copy are shuffled."""
    digests = _digests(docs, id_col, text_col)
    words = repeated_cells(digests, "_key", cells)
    dropped = _groups(with_possible_copies(digests, "_key", words, cells).where("_maybe")).where(
        ~F.col("_id").eqNullSafe(F.col("keep_id"))
    )
    whole = F.struct(*[F.col(c) for c in docs.columns]).alias("_row")
    keyed = docs.select(whole, F.col(id_col).alias("_id"), F.xxhash64(folded_text(F.col(text_col))).alias("_key"))
    checked = with_possible_copies(keyed, "_key", words, cells)
    kept = checked.where("_maybe").join(dropped.select(F.col("_id").alias("_dropped")), F.col("_id") == F.col("_dropped"), "left_anti")
    return checked.where(~F.col("_maybe")).unionByName(kept).select("_row.*")


def duckdb_statement() -> str:
    """What ``exact_copies`` returns, as a DuckDB statement."""
    return Path(__file__).with_suffix(".sql").read_text()


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, ignoring the case of A-Z."""
    prepare(spark)
    return copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
