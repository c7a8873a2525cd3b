"""Find near copies among embeddings with a neighbour graph refined by NN-descent.

Every vector keeps a short list of its nearest neighbours so far. The lists
start from random cuts of the space and are refined by comparing the
neighbours of each vector with one another, since a neighbour's neighbour is
likely near, until no list changes. A list that holds only links is saturated and may grow fourfold.

Linked vectors form clusters. A list can be full of links within one dense
group and so hide its links to the next, so the search is repeated with every
vector's own cluster left out of its list, until no clusters merge. An audit
then compares a sample of vectors with all others: as long as links are missing,
the search goes on. Every cluster counts the same there, however large it is.

At the end all pairs within a cluster are compared exactly in double precision,
so that links beyond a list's length are counted too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.blocks import mix
from growthlens.llm.pairs import LINKS, compared_parts, deal_parts, linked_rows
from growthlens.operators.graph import linked_groups
from growthlens.session import checkpoint_root, prepare

SIMILARITY, NEIGHBOURS, CUTS = 0.95, 8, 10
#: Vectors compared with one another in a group of the search, and in one exact comparison.
GROUP, CLUSTER = 128, 1024
#: Clusters and vectors outside them that the audit samples, and the average share of a vector's links that must be found.
AUDITED, AUDITED_ALONE, RECALL = 400, 4000, 0.99


def unit_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, payload, short): vectors of length one as binary, in double and in single precision.

    Left out are vectors that are NULL or zero, or hold a NULL or non-finite component.
    """
    vectors = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("id is not null and size(v) > 0")

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches, 1):
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            with np.errstate(all="ignore"):
                values = values / np.abs(values).max(1, keepdims=True)
                values = values / np.sqrt((values * values).sum(1, keepdims=True))
            good = np.isfinite(values).all(1)
            values = values[good]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(good)), _binary(values), _binary(values.astype(np.float32))], names=["id", "payload", "short"]
            )

    return vectors.mapInArrow(scale, "id long, payload binary, short binary")


def _by_length(batches: Iterator[pa.RecordBatch], vector: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose vectors, in the given column, have equally many components."""
    for batch in batches:
        column = batch.column(vector)
        length = pc.binary_length(column) if pa.types.is_binary(column.type) else pc.list_value_length(column)
        lengths = pc.unique(length)
        if len(lengths) == 1:
            yield batch
        else:
            yield from (batch.filter(pc.equal(length, n)) for n in lengths)


def _binary(rows: np.ndarray) -> pa.Array:
    raw, width = rows.tobytes(), rows.itemsize * rows.shape[1]
    return pa.array([raw[i: i + width] for i in range(0, len(raw), width)], pa.binary())


def _matrix(column: pa.Array | list[bytes], kind: type = np.float64) -> np.ndarray:
    raw = column if isinstance(column, list) else column.to_pylist()
    return np.frombuffer(b"".join(raw), kind).reshape(len(raw), -1)


def _cut_groups(vectors: DataFrame, cuts: int, seed: int, count: int) -> DataFrame:
    """(group, id, cluster, payload): for each of several random cuts, the vectors of one length on the same side of all planes."""
    planes = max(1, math.ceil(math.log2(max(2, count / 48))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches, 2):
            x = _matrix(batch.column(2), np.float32)
            length = mix(np.array([x.shape[1]], np.uint64))
            for k in range(cuts):
                normals = np.random.default_rng([seed, k]).standard_normal((x.shape[1], planes)).astype(np.float32)
                side = (x @ normals > 0) @ (1 << np.arange(planes, dtype=np.int64))
                group = mix(side.astype(np.uint64) + np.uint64((seed << 40) + (k << 32)) + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(group), *batch.columns], names=["group", "id", "cluster", "payload"])

    return vectors.select("id", "cluster", "short").mapInArrow(cut, "group long, id long, cluster long, payload binary")


def _nearest_in_groups(groups: DataFrame, partitions: int) -> DataFrame:
    """(id, other, cosine): for each vector its nearest ones within a group that are not of its cluster.

    Crowded groups are compared in portions of ``GROUP`` vectors, in an order
    that differs from group to group, so that no task meets a large one.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, ids, cluster = (batch.column(i).to_numpy() for i in range(3))
            edges = np.flatnonzero(np.append(True, np.append(group[1:] != group[:-1], True))) if len(group) else [0]
            out = []
            for a, b in zip(edges[:-1], edges[1:]):
                for lo in range(a, b, GROUP):
                    hi = min(b, lo + GROUP)
                    if hi - lo < 2:
                        continue
                    x = _matrix(batch.column(3).slice(lo, hi - lo), np.float32)
                    near = x @ x.T
                    near[cluster[lo:hi, None] == cluster[None, lo:hi]] = -2
                    k = min(NEIGHBOURS, hi - lo - 1)
                    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                    cosine = np.take_along_axis(near, best, 1).ravel()
                    other = cosine > -1.5
                    out.append((np.repeat(ids[lo:hi], k)[other], ids[lo + best.ravel()][other], cosine[other]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["id", "other", "cosine"])

    crowded = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / (32 * GROUP)).alias("portions")).where("portions > 1")
    dealt = groups.join(crowded, "group", "left").withColumn("order", F.xxhash64("group", "id"))
    dealt = dealt.withColumn("portion", F.pmod("order", F.coalesce("portions", F.lit(1))))
    return (
        dealt.repartition(partitions, "group", "portion").sortWithinPartitions("group", "portion", "order")
        .select("group", "id", "cluster", "payload").mapInArrow(compare, "id long, other long, cosine float")
    )


def _best(found: DataFrame, lists: DataFrame | None, similarity: float) -> DataFrame:
    """The nearest neighbours of each vector; lists full of links may hold four times as many.

    ``fresh`` marks those that were not in ``lists``. All links rank the same
    and the older ones first, so a list full of links stays as it is.
    """
    found = found.withColumn("fresh", F.lit(True))
    found = found if lists is None else found.union(lists.withColumn("fresh", F.lit(False)))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc(F.least("cosine", F.lit(similarity).cast("float"))), "fresh", F.xxhash64("id", "other")))
    ranked = found.groupBy("id", "other").agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")).withColumn("place", place)
    ranked = ranked.where(F.col("place") <= F.when(F.col("cosine") >= similarity, 4 * NEIGHBOURS).otherwise(NEIGHBOURS))
    return ranked.select("id", "other", "cosine", "fresh").checkpoint()


def _neighbour_groups(lists: DataFrame, links: DataFrame, vectors: DataFrame) -> DataFrame:
    """(group, id, cluster, payload): for each vector, itself, its neighbours and those it is a neighbour of.

    Only groups with a fresh neighbour are formed, the others have been compared.
    """
    fresh = lists.where("fresh")
    changed = fresh.select(F.col("id").alias("group")).union(fresh.select(F.col("other").alias("group"))).distinct()
    lists = lists.select("id", "other").union(links)
    there, back = lists.select(F.col("id").alias("group"), F.col("other").alias("id")), lists.select(F.col("other").alias("group"), "id")
    own = vectors.select(F.col("id").alias("group"), "id")
    return there.union(back).union(own).distinct().join(changed, "group", "left_semi").join(vectors.select("id", "cluster", F.col("short").alias("payload")), "id").select("group", "id", "cluster", "payload")


def _audit(vectors: DataFrame, similarity: float, seed: int = 0) -> float:
    """Estimated share of a vector's links that lie within its cluster, averaged over clusters.

    One vector from each of a sample of clusters and a sample of the vectors
    outside them are compared with all others. A vector outside that has a
    link counts as a cluster of which nothing was found.
    """
    order = F.xxhash64("id", F.lit(seed))
    clusters = vectors.groupBy("cluster").agg(F.min_by("id", order).alias("id"), F.count(F.lit(1)).alias("n"))
    picked, alone = clusters.where("n > 1").select("id"), clusters.where("n = 1").select("id")
    n_clusters, n_alone = picked.count(), alone.count()
    members, others = (
        vectors.join(part.orderBy(order, "id").limit(most), "id").select("id", "cluster", "payload").collect()
        for part, most in ((picked, AUDITED), (alone, AUDITED_ALONE))
    )
    sample = members + others
    if not sample:
        return 1.0
    ids, own = np.array([r["id"] for r in sample]), np.array([r["cluster"] for r in sample])
    raw = [bytes(r["payload"]) for r in sample]
    length = np.array([len(v) for v in raw])
    queries = {n: (np.flatnonzero(length == n), _matrix([v for v in raw if len(v) == n])) for n in set(length.tolist())}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, found = np.zeros((2, len(ids)), np.int64)
        for batch in _by_length(batches, 2):
            x = _matrix(batch.column(2))
            if x.nbytes // len(x) in queries:
                at, y = queries[x.nbytes // len(x)]
                near = (x @ y.T >= similarity) & (batch.column(0).to_numpy()[:, None] != ids[at])
                links[at] += near.sum(0)
                found[at] += (near & (batch.column(1).to_numpy()[:, None] == own[at])).sum(0)
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(links[some]), pa.array(found[some])], names=["query", "links", "found"])

    counted = vectors.select("id", "cluster", "payload").mapInArrow(count, "query long, links long, found long")
    shares = {q: found / links for q, links, found in counted.groupBy("query").agg(F.sum("links"), F.sum("found")).collect()}
    inside = [share for q, share in shares.items() if q < len(members)]
    lost = n_alone * (len(shares) - len(inside)) / max(1, len(others))
    known = n_clusters * len(inside) / max(1, len(members))
    return known * float(np.mean(inside or [0.0])) / (known + lost) if known + lost else 1.0


def linked_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """For every vector, how many others are near copies of it, and its group.

    Vectors are linked when their cosine is at least ``similarity``. Returns
    the id column, ``n_links``, ``component_id`` (smallest id reachable by
    links, its own included) and ``kept`` (whether that is the vector itself).
    Vectors without a direction (see ``unit_vectors``) are linked to nothing;
    equal vectors are linked to each other, and vectors with different numbers
    of components never. Ids must be unique; a row with a
    NULL id has no component and is kept.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vectors = unit_vectors(table, id_col, vector_col).checkpoint()
    count, seed, merged = vectors.count(), 0, True
    labelled, links = vectors.withColumn("cluster", F.col("id")), spark.createDataFrame([], "id long, other long")
    while merged or _audit(labelled, similarity, seed) < RECALL:
        lists = _best(_nearest_in_groups(_cut_groups(labelled, CUTS, seed, count), partitions), None, similarity)
        while not lists.where("fresh").isEmpty():
            lists = _best(_nearest_in_groups(_neighbour_groups(lists, links, labelled), partitions), lists.drop("fresh"), similarity)
        near = lists.where(F.col("cosine") >= similarity - 1e-4).select("id", "other")
        merged, seed = not near.isEmpty(), seed + 1
        if merged or seed == 1:
            links = links.union(near)
            clusters = linked_groups(links, "id", "other").select(F.col("node").alias("id"), F.col("group").alias("cluster"))
            labelled = vectors.join(clusters, "id", "left").withColumn("cluster", F.coalesce("cluster", "id")).checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in compared_parts(batches):
            x = _matrix(part.payload)
            yield linked_rows(part, x @ x.T >= similarity)

    members = vectors.join(clusters, "id").select("id", "cluster", F.lit(1).cast("long").alias("weight"), "payload")
    exact = deal_parts(members, clusters, CLUSTER, partitions).mapInArrow(compare, LINKS).checkpoint()
    groups = linked_groups(exact, "id", "link").select(F.col("node").alias("id"), F.col("group").alias("component"))
    found = exact.groupBy("id").agg(F.sum("n").alias("n")).join(groups, "id")
    own = F.col(id_col)
    return table.select(id_col).join(found, own == F.col("id"), "left").select(
        own, F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", own).alias("component_id"),
        F.coalesce("component", own).eqNullSafe(own).alias("kept"),
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings, at a cosine of 0.95 or more."""
    prepare(spark)
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
