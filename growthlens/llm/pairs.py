"""Compare all pairs within clusters of candidates, in parts of bounded size.

A cluster of any size is dealt out in parts, and every two parts meet in a
group of their own. Links are counted where they are found; what comes back is
one row per item and group, never one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Per item: the weight of the items it is linked to, and one item that stands for all those linked in its part.
LINKS = "id long, n long, link long"


class Part(NamedTuple):
    """Items of one cluster that are compared in one task; with two sides, only across."""

    key: tuple[int, int, int]
    ids: np.ndarray
    weight: np.ndarray
    side: np.ndarray
    payload: list[bytes]


def least_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Component of each of ``n`` items under the given links, named by its first item."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def deal_parts(items: DataFrame, clusters: DataFrame, most: int, partitions: int) -> DataFrame:
    """Bring together, for every cluster, each two parts of about ``most`` items.

    ``items`` has ``id``, ``cluster``, ``weight`` and ``payload`` (binary);
    ``clusters``, from which sizes are counted, has a row per item and no payload.
    """
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "cluster", F.ceil(F.col("n") / most).cast("int").alias("parts")
    )
    dealt = items.join(sizes, "cluster").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "weight", "part", "payload"
    )
    key = ["cluster", "low", "high"]
    return dealt.repartition(partitions, *key).sortWithinPartitions(*key)


def compared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    """The groups of a partition made by ``deal_parts``, one at a time."""
    def part(key: tuple, rows: list[list]) -> Part:
        ids, weight, side, payload = zip(*rows)
        return Part(key, np.array(ids, np.int64), np.array(weight, np.int64), np.array(side), list(payload))

    key, rows = None, []
    for batch in batches:
        for cluster, low, high, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if (cluster, low, high) != key:
                if len(rows) > 1:
                    yield part(key, rows)
                key, rows = (cluster, low, high), []
            rows.append(row)
    if len(rows) > 1:
        yield part(key, rows)


def linked_rows(part: Part, near: np.ndarray) -> pa.RecordBatch:
    """Rows of ``LINKS`` for the pairs marked in a square matrix over the part's items."""
    _, low, high = part.key
    near = near & ((part.side[:, None] != part.side[None, :]) if low != high else ~np.eye(len(part.ids), dtype=bool))
    label, linked = least_labels(len(part.ids), *np.nonzero(near)), np.flatnonzero(near.any(1))
    columns = part.ids[linked], (near @ part.weight)[linked], part.ids[label[linked]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "n", "link"])
