"""Pack documents into training sequences of a fixed number of tokens.

Overlong documents are first cut into full windows. What is left of each
document is packed by best-fit decreasing: pieces go in by falling length,
each into the open window with the least room that still takes it. A segment
tree over the remaining capacities finds that window in a few steps.

A task packs its own documents in groups of bounded size, so no step needs to
see the whole corpus, and the padding left over does not grow with it: in each
group, the emptiest windows are taken apart to fill the gaps of the others,
and the one window that stays short is written in parts whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.blocks import find_words, text_blocks
from growthlens.llm.fragments import encoder, read_bytes
from growthlens.session import prepare

#: Tokens a task gathers before it packs them.
GROUP_TOKENS = 2_000_000
#: Gaps shorter than this stay padding: filling them would cut documents for nothing.
LEAST_PIECE = 8

Piece = tuple[int, int, int]  # document (its place in the group), start, length


class OpenWindows:
    """Windows by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += by
            node >>= 1

    def add(self, room: int, window: list[Piece]) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def tightest(self, length: int) -> int:
        """The smallest remaining capacity of at least ``length``, or -1."""
        node = length + self.leaves
        if self.tree[node]:
            return length
        while node > 1:
            if not node & 1 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return -1

    def take(self, room: int) -> list[Piece]:
        self._count(room, -1)
        return self.windows[room].pop()


def pack(lengths: list[int], size: int) -> list[list[Piece]]:
    """Sequences of at most ``size`` tokens that hold every token of every document once."""
    full, rest = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % size
        full += [[(doc, at, size)] for at in range(0, whole, size)]
        if length > whole:
            rest.append((length - whole, doc, whole))
    rest.sort(key=lambda x: (-x[0], x[1]))
    windows = OpenWindows(size)
    for length, doc, at in rest:
        room = windows.tightest(length)
        window = windows.take(room) if room >= 0 else []
        window.append((doc, at, length))
        windows.add((room if room >= 0 else size) - length, window)
    return full + _fill_gaps([(room, w) for room in range(size + 1) for w in windows.windows[room]], size)


def _fill_gaps(windows: list[tuple[int, list[Piece]]], size: int) -> list[list[Piece]]:
    """Close the gaps of nearly full windows with pieces cut from the emptiest ones."""
    first, last = 0, len(windows) - 1
    done: list[list[Piece]] = []
    donor: list[Piece] = []
    while first <= last:
        room, window = windows[first]
        if room >= LEAST_PIECE:
            while room and (donor or last > first):
                if not donor:
                    donor, last = windows[last][1], last - 1
                doc, at, length = donor.pop()
                take = min(length, room)
                window.append((doc, at, take))
                if length > take:
                    donor.append((doc, at + take, length - take))
                room -= take
        done += [window] if room < LEAST_PIECE else _powers_of_two(window)
        first += 1
    return done + (_powers_of_two(donor) if donor else [])


def _powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """Cut one window into sequences whose lengths are powers of two."""
    total, pieces, out = sum(p[2] for p in window), list(reversed(window)), []
    for bit in range(total.bit_length() - 1, -1, -1):
        room, part = total & (1 << bit), []
        while room:
            doc, at, length = pieces.pop()
            take = min(length, room)
            part.append((doc, at, take))
            if length > take:
                pieces.append((doc, at + take, length - take))
            room -= take
        out += [part] if part else []
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    size: int = 4096,
    end_id: int = 2,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Pieces of all documents with the sequence and offset each is packed at.

    Returns the ``keep`` columns with ``start``, ``length``, ``ids`` (unsigned
    32-bit little-endian, as binary), ``doc_tokens``, ``sequence_id`` and
    ``offset``. Every document ends with ``end_id``, so NULL and empty texts
    are one piece of one token; repeated rows are packed as often as they
    occur; other columns are not read. Sequences shorter than ``size`` need
    padding unless their length is a power of two. The tokenizer must drop
    white space, so that words can be encoded one by one.
    """
    spec = read_bytes(tokenizer_path).decode()
    source = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = docs.select(*keep).schema
    for name in ("start", "length"):
        schema = schema.add(name, "long")
    schema = schema.add("ids", "binary").add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")

    def flush(kept: list[pa.RecordBatch], ids: list[np.ndarray], lengths: list[int], first: int) -> tuple[pa.RecordBatch, int]:
        sequences = pack(lengths, size)
        rows = np.array([(*p, s) for s, window in enumerate(sequences) for p in window], np.int64).reshape(-1, 4)
        doc, start, length, sequence = rows.T
        ends = np.cumsum(length)
        opens = np.searchsorted(sequence, sequence)
        before = (ends - length)
        base = np.concatenate([[0], np.cumsum(lengths)])[doc]
        raw = np.concatenate(ids).astype("<u4").tobytes()
        at = 4 * (base + start)
        table = pa.Table.from_batches(kept).take(pa.array(doc)).combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns]
        return pa.RecordBatch.from_arrays(
            columns
            + [
                pa.array(start), pa.array(length),
                pa.array([raw[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist())], pa.binary()),
                pa.array(np.array(lengths, np.int64)[doc]), pa.array(sequence + first), pa.array(before - before[opens]),
            ],
            names=schema.names,
        ), first + len(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sequence = encoder(spec), TaskContext.get().partitionId() << 36
        kept, ids, lengths, held = [], [], [], 0
        for batch in batches:
            for block in text_blocks(batch.column(len(keep))):
                words = find_words(block)
                found, counts = own.encode(block.data, words.start, words.end)
                until = np.concatenate([[0], np.cumsum(counts)])[words.first]
                ids.append(np.insert(found, until[1:], end_id))
                lengths += (np.diff(until) + 1).tolist()
                kept.append(pa.RecordBatch.from_arrays([c.slice(block.first, len(block)) for c in batch.columns[:-1]], names=batch.schema.names[:-1]))
                held += len(ids[-1])
                if held >= GROUP_TOKENS:
                    out, sequence = flush(kept, ids, lengths, sequence)
                    yield out
                    kept, ids, lengths, held = [], [], [], 0
        if lengths:
            yield flush(kept, ids, lengths, sequence)[0]

    return source.mapInArrow(run, schema)


def packed_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens, with a checksum of its ids."""
    prepare(spark)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
