"""Find passages that earlier documents already contain, and remove them.

Every document is compared with reference texts, all documents with a smaller
id. Runs of words that also stand in a reference are its factors; one counts as
a repeat once it has ``PHRASE`` words, shorter ones are ordinary language. A
factor is found by looking up each of its phrases of that length, so its length
needs no second reading of the reference.

The corpus is cut into reference blocks. A task indexes the phrases of its own
block and factors its documents against it, which settles most copies on the
spot and leaves at most one document per block to ask for any phrase. The open
phrases then meet those of all other blocks. For that they travel in groups:
neighbouring phrases that share their smallest short run of words (the anchor)
go together, eight bytes each. Since equal phrases have equal anchors, they
always meet. Factors may end where a group or a block ends, so spans are
joined there, and every phrase across a boundary has been looked up itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.blocks import Block, find_words, hash_runs, hash_spans, mix, runs_in_rows, sliding_min, text_blocks
from growthlens.session import prepare

PHRASE, ANCHOR = 13, 5
#: Text a task indexes at a time.
REFERENCE_BYTES = 8 << 20
NO_ID = np.iinfo(np.int64).max
#: What travels: per group its anchor, document, first word and size; per phrase its hash.
COLUMNS = {"anchor": np.uint64, "doc": np.int64, "start": np.uint32, "size": np.uint8, "phrase": np.uint64}
FACTORS = "doc_id long, start long, length long, source_id long"


def _planes(values: np.ndarray) -> bytes:
    """Bytes of an array ordered by significance, so that the rarely used ones compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _from_planes(raw: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _factors(doc: np.ndarray, at: np.ndarray, source: np.ndarray, phrase: int) -> tuple[np.ndarray, ...]:
    """Join found phrases that follow each other and have the same source."""
    if not len(doc):
        return doc, at.astype(np.int64), at.astype(np.int64), source
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1) | (source[1:] != source[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(doc)))
    return doc[first], at[first].astype(np.int64), counts + phrase - 1, source[first]


def _parse_block(block: Block, ids: np.ndarray, phrase: int) -> tuple[tuple[np.ndarray, ...], dict[str, np.ndarray]]:
    """Factors found within a block whose rows are in order of id, and the groups still to look up."""
    words = find_words(block)
    hashes = hash_spans(block.data, words.start, words.end)
    at = runs_in_rows(words, phrase)
    phrases = hash_runs(hashes, phrase)[at]
    row, place = words.row[at], at - words.first[words.row[at]]
    _, first, which = np.unique(phrases, return_index=True, return_inverse=True)
    source = ids[row[first]][which]
    own = ids[row]
    found = source < own
    factors = _factors(own[found], place[found], source[found], phrase)
    still = ~found
    anchors = sliding_min(hash_runs(hashes, ANCHOR), phrase - ANCHOR + 1)[at[still]] if len(at) else phrases
    place, row, phrases = place[still], row[still], phrases[still]
    new = np.ones(len(place), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (place[1:] != place[:-1] + 1) | (row[1:] != row[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(place)))
    if len(sizes) and sizes.max() > 255:  # one short run all over a text
        extra = np.repeat(starts, (sizes - 1) // 255 + 1)
        step = np.arange(len(extra)) - np.searchsorted(extra, extra)
        starts = extra + 255 * step
        sizes = np.diff(np.append(starts, len(place)))
    groups = {"anchor": anchors[starts], "doc": ids[row[starts]], "start": place[starts], "size": sizes, "phrase": phrases}
    return factors, {k: v.astype(COLUMNS[k]) for k, v in groups.items()}


def _dealt(groups: dict[str, np.ndarray], buckets: int) -> Iterator[tuple]:
    """Split a block's groups by bucket of their anchor."""
    bucket = (mix(groups["anchor"]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = groups["size"].astype(np.int64)
    ends = np.cumsum(sizes)
    counts = sizes[order]
    flat = np.repeat((ends - sizes)[order] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    phrase = groups["phrase"][flat]
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    phrase_edges = np.concatenate([[0], np.cumsum(counts)])[edges]
    parts = {k: v[order] for k, v in groups.items() if k != "phrase"}
    for b in np.flatnonzero(np.diff(edges)).tolist():
        lo, hi = edges[b], edges[b + 1]
        yield (b, *(_planes(v[lo:hi]) for v in parts.values()), phrase[phrase_edges[b]: phrase_edges[b + 1]].tobytes())


def _look_up(rows: list[tuple[bytes, ...]], phrase: int) -> tuple[np.ndarray, ...]:
    """Factors of one bucket: its phrases that a smaller document has too."""
    doc, start, size = (np.concatenate([_from_planes(r[i], kind) for r in rows]) for i, kind in enumerate(list(COLUMNS.values())[1:4], 1))
    size = size.astype(np.int64)
    key = np.concatenate([np.frombuffer(r[4], np.uint64) for r in rows])
    owner = np.repeat(doc, size)
    at = np.repeat(start.astype(np.int64) - (np.cumsum(size) - size), size) + np.arange(len(owner))
    order = np.argsort(key)
    key = key[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    source = np.empty_like(owner)
    source[order] = np.minimum.reduceat(owner[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    found = source < owner
    return _factors(owner[found], at[found], source[found], phrase)


def repeated_factors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrase: int = PHRASE) -> DataFrame:
    """Word ranges of every document that a document with a smaller id contains too.

    Returns ``doc_id``, ``start`` (words before it), ``length`` in words and
    ``source_id``, the smallest document that has the factor's phrases.
    Together a document's factors cover exactly the words in runs of
    ``phrase`` or more that start in an earlier document; they may touch or
    overlap. Words are separated by ASCII white space.
    """
    if phrase <= ANCHOR:
        raise ValueError(f"phrases need more than {ANCHOR} words")
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * partitions
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    names = ["bucket", *COLUMNS]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            if (np.diff(ids) < 0).any():
                batch = batch.take(pa.array(np.argsort(ids, kind="stable")))
                ids = batch.column(0).to_numpy()
            for block in text_blocks(batch.column(1), REFERENCE_BYTES):
                factors, groups = _parse_block(block, ids[block.first: block.first + len(block)], phrase)
                rows = list(_dealt(groups, buckets))
                if len(factors[0]):  # settled already: they only travel along
                    rows.append((-1 - int(factors[0][0] % buckets), *(_planes(f) for f in factors), None))
                if rows:
                    columns = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=names)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = defaultdict(list)
        for batch in batches:
            for bucket, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket < 0:
                    yield pa.RecordBatch.from_arrays([pa.array(_from_planes(r, np.int64)) for r in row[:4]], names=["doc_id", "start", "length", "source_id"])
                else:
                    gathered[bucket].append(row)
        while gathered:
            yield pa.RecordBatch.from_arrays([pa.array(f) for f in _look_up(gathered.popitem()[1], phrase)], names=["doc_id", "start", "length", "source_id"])

    dealt = source.mapInArrow(parse, "bucket int, " + ", ".join(f"{c} binary" for c in COLUMNS))
    return dealt.repartition(partitions, "bucket").mapInArrow(look_up, FACTORS)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrase: int = PHRASE) -> DataFrame:
    """The documents without the passages that earlier documents contain.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, the remaining words
    joined by single spaces; all rows and columns stay (columns of these names
    are replaced). NULL and empty texts have no words. Ids must be unique; a
    row with a NULL id is left as it is and no reference for others.
    """
    rest = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    factors = repeated_factors(docs, id_col, text_col, phrase)
    spans = factors.where(F.col("doc_id") != NO_ID).groupBy(F.col("doc_id").alias("_owner")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("length").alias("_lengths")
    )
    sent = [*rest, *({text_col} - set(rest))]  # each text travels once
    joined = docs.select(*sent).join(spans, F.col(id_col) == F.col("_owner"), "left").drop("_owner")
    schema = docs.select(*rest).schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, (starts, lengths) = batch.column(sent.index(text_col)), batch.columns[-2:]
            total, removed, kept = [], [], []
            for text, start, length in zip(texts, starts, lengths):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if start.as_py():
                    begin = start.values.to_numpy()
                    edge = np.bincount(begin, minlength=len(words) + 1) - np.bincount(begin + length.values.to_numpy(), minlength=len(words) + 1)
                    stays = np.cumsum(edge[:-1]) == 0
                    words = list(compress(words, stays.tolist()))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=schema.names)

    return joined.mapInArrow(remove, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document keeps once passages of earlier documents are gone."""
    prepare(spark)
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
