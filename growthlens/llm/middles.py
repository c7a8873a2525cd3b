"""Fill-in-the-middle examples: a text is cut in two places and its middle moved to the end.

A model trained on such texts learns to write what stands between a beginning
and an end. Cuts fall between units: whole words of A-Z, or any other single
character. Whole batches are worked on as Arrow arrays: texts become lists of
units, the units one flat array that knows each unit's text, and the units of
each role (before, between and behind the cuts) are joined again per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.session import prepare

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = "([A-Za-z]+|[^A-Za-z])"
#: Marks the end of a unit; this byte never occurs in UTF-8 text.
UNIT_END = b"\xff"
#: Text cut into units at a time; a longer text is worked on alone.
BLOCK_BYTES = 4 << 20
ADDED = {"n_units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "infill_text": "string"}


def _draws(key: Column, seed: str) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that depend only on the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"_draw{i}") for i in range(4)]


def _modulo(value: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, by), by))


def _joined(units: pa.Array, chosen: pa.Array, counts: pa.Array) -> pa.Array:
    """The chosen units put together again, ``counts`` of them for each text."""
    ends = pc.cumulative_sum(counts).cast(pa.int32())
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units.filter(chosen)), b"").cast(pa.string())


def _rearranged(text: pa.Array, draws: list[pa.Array], plain_percent: int, spm_percent: int) -> list[pa.Array]:
    """The columns of ``ADDED`` for a block of texts."""
    text = text.fill_null("")
    units = pc.split_pattern(pc.replace_substring_regex(text, UNIT, b"\\1" + UNIT_END).cast(pa.binary()), UNIT_END)
    places = pc.list_value_length(units).cast(pa.int64())  # one empty piece stands behind the last unit
    one, other = _modulo(draws[0], places), _modulo(draws[1], places)
    first, second = pc.min_element_wise(one, other), pc.max_element_wise(one, other)
    parent, flat = pc.list_parent_indices(units), pc.list_flatten(units)
    begin = pc.subtract(pc.cumulative_sum(places), places)
    ordinal = pc.subtract(pa.array(range(len(flat)), pa.int64()), begin.take(parent))
    before, behind = pc.less(ordinal, first.take(parent)), pc.greater_equal(ordinal, second.take(parent))
    prefix = _joined(flat, before, first)
    middle = _joined(flat, pc.invert(pc.or_(before, behind)), pc.subtract(second, first))
    suffix = _joined(flat, behind, pc.subtract(places, second))
    marked = pc.match_substring_regex(text, "|".join((PREFIX, SUFFIX, MIDDLE)))
    hundred = pa.array([100] * len(text), pa.int64())
    plain = pc.or_(pc.or_(pc.equal(text, ""), marked), pc.greater_equal(_modulo(draws[2], hundred), 100 - plain_percent))
    suffix_first = pc.less(_modulo(draws[3], hundred), spm_percent)
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    nothing = pa.scalar(None, pa.int64())
    return [
        pc.subtract(places, 1), form,
        *(pc.if_else(plain, nothing, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)),
        pc.if_else(plain, text, pc.if_else(suffix_first, spm, psm)),
    ]


def _by_size(batch: pa.RecordBatch, text_at: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``BLOCK_BYTES`` of text each."""
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(batch.column(text_at)).fill_null(0).to_pylist()):
        if held and held + size > BLOCK_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(batch):
        yield batch.slice(start)


def move_middles(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = "1", plain_percent: int = 10, spm_percent: int = 20
) -> DataFrame:
    """Every document with its text rearranged for infilling, as ``infill_text``.

    ``form`` says how: ``psm`` (prefix, suffix, middle), ``spm`` (suffix first)
    or ``plain``, the text as it is. Also adds ``n_units`` and the characters of
    prefix and middle, NULL where plain. Cuts and form depend only on the id and
    ``seed``, so equal ids are cut alike and a NULL id counts as an empty one.
    NULL and empty texts, and texts that contain a mark already, stay plain. All
    rows and columns are kept; columns with the added names are replaced.
    """
    rest = [c for c in docs.columns if c not in ADDED or c == text_col]
    schema = docs.select(*rest).schema
    names = [f"_{i}" for i in range(len(rest))]
    source = docs.select(*[F.col(c).alias(n) for c, n in zip(rest, names)], *_draws(F.col(id_col), seed))
    text_at = rest.index(text_col)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_size(batch, text_at):
                added = _rearranged(part.column(text_at), part.columns[-4:], plain_percent, spm_percent)
                yield pa.RecordBatch.from_arrays([*part.columns[:-4], *added], names=[*names, *ADDED])

    shape = source.select(*names).schema
    for name, kind in ADDED.items():
        shape = shape.add(name, kind)
    done = source.mapInArrow(rearrange, shape)
    kept = [F.col(n).alias(f.name) for n, f in zip(names, schema.fields) if f.name not in ADDED]
    return done.select(*kept, *ADDED)


def restore(infill_text: Column, form: Column) -> Column:
    """The original text of a rearranged one; each mark stands in it exactly once."""
    before_middle = F.substring_index(infill_text, MIDDLE, 1)
    middle = F.substring_index(infill_text, MIDDLE, -1)

    def halves(first: str, second: str) -> tuple[Column, Column]:
        head = F.substring_index(before_middle, second, 1)
        return F.substr(head, F.lit(len(first) + 1)), F.substring_index(before_middle, second, -1)

    prefix, suffix = halves(PREFIX, SUFFIX)
    spm_suffix, spm_prefix = halves(SUFFIX, PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(spm_prefix, middle, spm_suffix))
        .otherwise(infill_text)
    )


def infilling_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document's infilling text, and of the text restored from it."""
    prepare(spark)
    done = move_middles(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return done.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("infill_text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("infill_text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
