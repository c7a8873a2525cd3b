"""Join documents whose word n-grams overlap, and group near copies.

A chosen-path join on the Jaccard similarity of five-word shingles. In each
run, sets are split by shingles sampled from them in a way that similar sets
mostly sample the same ones; sets that took the same path through two samples
meet in a bucket. Crowded buckets are split by two further samples. The number
of runs follows from the recall wanted of a pair that just reaches the
similarity. Within a bucket all pairs are compared by their samples, which
leaves clusters of candidates; within a cluster all pairs are compared exactly.

Documents with equal shingle sets take part once, so large groups of copies
cost no more than one document. Pairs are counted where they are found and
never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.blocks import find_words, hash_runs, hash_spans, mix, runs_in_rows, text_blocks
from growthlens.llm.pairs import LINKS, compared_parts, deal_parts, least_labels, linked_rows
from growthlens.operators.graph import linked_groups
from growthlens.session import checkpoint_root, prepare

SHINGLE, SIMILARITY, RECALL = 5, 0.8, 0.999
#: Samples on a full path; buckets are formed after half of them.
DEPTH = 4
#: Sets compared pair by pair in one bucket, and in one exact comparison.
BUCKET, CLUSTER = 256, 1024


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which a pair of that similarity has shared a full path with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**DEPTH)) if similarity < 1 else 1


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: its first row, the distinct shingle hashes row by row, and each row's edges.

    A text of fewer words than a shingle has one shingle, all its words.
    """
    for block in text_blocks(column):
        words = find_words(block)
        hashes = hash_spans(block.data, words.start, words.end)
        at = runs_in_rows(words, shingle)
        tokens, rows = hash_runs(hashes, shingle)[at], words.row[at]
        counts = np.diff(words.first)
        short = np.flatnonzero((counts > 0) & (counts < shingle))
        if len(short):
            whole = [hash_runs(hashes[words.first[r]: words.first[r + 1]], int(counts[r]))[0] for r in short]
            tokens, rows = np.append(tokens, np.array(whole, np.uint64)), np.append(rows, short)
        order = np.lexsort((tokens, rows))
        tokens, rows = tokens[order], rows[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
        tokens, rows = tokens[new], rows[new]
        yield block.first, tokens, np.searchsorted(rows, np.arange(len(block) + 1))


def _signatures(docs: DataFrame, samples: int, shingle: int) -> DataFrame:
    """Per document: 128-bit key of its shingle set, and the samples taken from it.

    The sample of a set is the shingle with the least value under a scrambling
    of all shingles, so two sets share a sample as often as they overlap.
    """
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**31, samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, samples, dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, edges in shingle_sets(batch.column(1), shingle):
                n = len(edges) - 1
                filled = np.flatnonzero(np.diff(edges))
                keys, mins = np.zeros((2, n), np.int64), np.zeros((n, samples), np.uint32)
                if len(filled):
                    begins = edges[filled]
                    keys[0, filled] = np.add.reduceat(mix(tokens), begins).view(np.int64)
                    keys[1, filled] = np.add.reduceat(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)), begins).view(np.int64)
                    short = (tokens >> np.uint64(32)).astype(np.uint32)
                    for i in range(samples):
                        mins[filled, i] = np.minimum.reduceat(short * factors[i] + shifts[i], begins)
                empty = np.diff(edges) == 0
                raw = mins.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n), pa.array(keys[0], mask=empty), pa.array(keys[1], mask=empty),
                        pa.array([raw[i: i + 4 * samples] for i in range(0, len(raw), 4 * samples)], pa.binary()),
                    ],
                    names=["id", "key1", "key2", "samples"],
                )

    return docs.select("id", "text").mapInArrow(sign, "id long, key1 long, key2 long, samples binary")


def _candidate_links(sets: DataFrame, runs: int, similarity: float, partitions: int) -> DataFrame:
    """(id, link): a set and one that it is likely similar to, directly or through others."""
    half = 2 * DEPTH  # bytes of the samples of half a path
    paths = sets.select("id", "samples", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")).selectExpr(
        "id",
        f"xxhash64(run, substring(samples, run * {2 * half} + 1, {half})) AS path",
        f"xxhash64(substring(samples, run * {2 * half} + {half + 1}, {half})) AS rest",
    )
    # Kept, since it is read three times below: so the paths are dealt out once.
    met = paths.join(paths.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "path").checkpoint()
    crowded = met.where(F.col("n") > BUCKET).select("id", F.xxhash64("path", "rest").alias("bucket"))
    split = crowded.join(crowded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("link")).where("n > 1"), "bucket").checkpoint()
    buckets = met.where(F.col("n") <= BUCKET).select("id", F.col("path").alias("bucket")).unionByName(
        split.where(F.col("n") <= BUCKET).select("id", "bucket")
    )
    # Sets that still crowd a bucket after a full path share all its samples: they are candidates of each other.
    alike = split.where(F.col("n") > BUCKET).select("id", "link")
    samples = runs * DEPTH
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / samples)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = [b for b in batches if b.num_rows]
        if not gathered:
            return
        rows = pa.Table.from_batches(gathered)
        bucket, ids = (rows.column(i).to_numpy() for i in (0, 1))
        mins = np.frombuffer(b"".join(rows.column(2).to_pylist()), "<u4").reshape(-1, samples)
        left, right, at, apart = [], [], np.arange(len(bucket) - 1), 1
        while len(at):
            at = at[at + apart < len(bucket)]
            at = at[bucket[at] == bucket[at + apart]]
            for part in np.array_split(at, len(at) // 100_000 + 1):
                near = part[(mins[part] == mins[part + apart]).mean(1) >= least]
                left.append(near)
                right.append(near + apart)
            apart += 1
        left, right = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
        linked = np.unique(np.concatenate([left, right]))
        label = least_labels(len(ids), left, right)[linked]
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label])], names=["id", "link"])

    dealt = buckets.join(sets.select("id", "samples"), "id").select("bucket", "id", "samples")
    return dealt.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(compare, "id long, link long").unionByName(alike)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 matrices."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    column, rows = (np.cumsum(counts > 1) - 1)[column[shared]], rows[shared]
    order = np.argsort(column, kind="stable")
    column, rows = column[order], rows[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for begin in range(0, int((counts > 1).sum()), width):
        lo, hi = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((len(sets), min(width, int(column[hi - 1]) - begin + 1)), np.float32)
        part[rows[lo:hi], column[lo:hi] - begin] = 1
        total += part @ part.T
    return total


def _exact_links(docs: DataFrame, clusters: DataFrame, similarity: float, shingle: int, partitions: int) -> DataFrame:
    """(id, n, link): documents linked to each set, and a set that stands for those it is similar to.

    A cluster of more than ``CLUSTER`` sets is cut into parts, and every two
    parts are compared in a task of their own.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, edges in shingle_sets(batch.column(3), shingle):
                raw = found.tobytes()
                sets = [raw[8 * a: 8 * b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(sets)) for c in batch.columns[:3]), pa.array(sets, pa.binary())], names=["id", "cluster", "weight", "payload"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in compared_parts(batches):
            sets = [np.frombuffer(r, np.uint64) for r in part.payload]
            size, shared = np.array([len(s) for s in sets]), _overlaps(sets)
            yield linked_rows(part, shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-6)

    sets = docs.join(clusters, "id").select("id", "cluster", "weight", "text").mapInArrow(tokens, "id long, cluster long, weight long, payload binary")
    return deal_parts(sets, clusters, CLUSTER, partitions).mapInArrow(compare, LINKS)


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, shingle: int = SHINGLE, recall: float = RECALL,
) -> DataFrame:
    """For every document, its group of near copies and how many documents it is linked to.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``similarity``. Returns the id column, ``class_id`` (smallest
    id reachable by links, its own included) and ``n_links`` (other documents
    linked directly, equal ones included). Every row of the input returns
    once, provided ids are unique. NULL texts and texts without words are
    linked to nothing; a text shorter than a shingle is one shingle. Rows with
    a NULL id stay alone with a NULL class.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = runs_for(similarity, recall)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = _signatures(docs, runs * DEPTH, shingle).checkpoint()
    classes = signed.where("key1 is not null and id is not null").groupBy("key1", "key2").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("weight"), F.min_by("samples", "id").alias("samples")
    ).checkpoint()
    links = _candidate_links(classes.select(F.col("first").alias("id"), "samples"), runs, similarity, partitions).distinct().checkpoint()
    clusters = linked_groups(links, "id", "link").select(F.col("node").alias("id"), F.col("group").alias("cluster"))
    clusters = clusters.join(classes.select(F.col("first").alias("id"), "weight"), "id").checkpoint()
    exact = _exact_links(docs, clusters, similarity, shingle, partitions).checkpoint()
    groups = linked_groups(exact, "id", "link").select(F.col("node").alias("id"), F.col("group").alias("component"))
    found = exact.groupBy("id").agg(F.sum("n").alias("n")).join(groups, "id")
    by_class = classes.select("key1", "key2", "first", "weight").join(found, F.col("first") == F.col("id"), "left").drop("id")
    return signed.select("id", "key1", "key2").join(by_class, ["key1", "key2"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("class_id"),
        F.when(F.col("id").isNull() | F.col("weight").isNull(), F.lit(0)).otherwise(F.coalesce("n", F.lit(0)) + F.col("weight") - 1).cast("long").alias("n_links"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near copies of others: the smallest id of each group stays, with all its columns."""
    dropped = near_copy_groups(docs, id_col, text_col, similarity).where(F.col("class_id") != F.col(id_col)).select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: shingles of five words, similarity 0.8 or more."""
    prepare(spark)
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
