"""Byte-pair encoding by forced boundaries, and decoding.

Two neighbouring bytes that stand next to each other inside no vocabulary
token can never be merged, so a text may be cut between them: the pieces are
encoded on their own and their ids concatenated, with the result of encoding
the whole text. In practice that cuts before every space and punctuation mark
and inside rare letter pairs. Most pieces repeat, so each worker encodes a
piece once and looks it up afterwards.

Cuts also have to leave the tokenizer's split into words alone. That split
looks ahead at white space and at contractions, so no cut is made before an
apostrophe, inside a character, or after white space unless it is a single
white-space byte behind a plain one.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.blocks import _SPACE, Block, text_blocks
from growthlens.llm.fragments import encoder, read_bytes
from growthlens.session import prepare


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, back to the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def vocabulary_bytes(tokenizer_json: str) -> tuple[list[bytes], list[bytes]]:
    """Bytes of every token by id, and the strings of the added tokens."""
    spec, letters = json.loads(tokenizer_json), byte_letters()
    added = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    plain = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in added}
    tokens = [b""] * (max([*plain, *added]) + 1)
    for i, token in (plain | added).items():
        tokens[i] = token
    return tokens, list(added.values())


def unmergeable_pairs(tokens: list[bytes]) -> np.ndarray:
    """256 x 256 table: True where no token holds the two bytes side by side."""
    free = np.ones((256, 256), bool)
    joined = np.frombuffer(b"".join(tokens), np.uint8)
    last = np.cumsum([len(t) for t in tokens if t])[:-1] - 1
    inside = np.ones(len(joined) - 1, bool)
    inside[last] = False
    free[joined[:-1][inside], joined[1:][inside]] = False
    return free


def forced_cuts(block: Block, free: np.ndarray, added: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the pieces of a block that can be encoded on their own."""
    data, n = block.data, len(block.data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(n + 1, bool)
    if n > 1:
        before, after = data[:-1], data[1:]
        cut[1:n] = free[before, after] & (after != 0x27) & ((after & 0xC0) != 0x80)
        white = np.flatnonzero(cut[1:n] & _SPACE[before]) + 1
        lone = (white >= 2) & (data[white - 2] < 0x80) & ~_SPACE[data[white - 2]]
        cut[white[~lone]] = False
        wide = np.flatnonzero(cut[1:n] & (before >= 0x80)) + 1  # white space beyond ASCII starts with these bytes
        lead2, lead3 = data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
        cut[wide[(lead2 == 0xC2) | ((lead3 >= 0xE1) & (lead3 <= 0xE3))]] = False
    raw = data.tobytes()
    for token in added:
        at = raw.find(token)
        while at >= 0:
            end, row_end = at + len(token), int(block.offsets[np.searchsorted(block.offsets, at, "right")])
            if end <= row_end:  # else its string stands in two rows and is no token
                cut[at: end + 1] = False
                cut[[at, end]] = True
            at = raw.find(token, min(end, row_end))
    cut[block.offsets] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


def encode_documents(docs: DataFrame, tokenizer_path: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token ids of every text, and the text decoded from them.

    Returns the ``keep`` columns with ``n_tokens``, ``ids`` (unsigned 32-bit
    little-endian, as binary) and ``decoded``. NULL and empty texts have no
    ids and decode to empty text; repeated rows are encoded alike; other
    columns are not read. The tokenizer must be a byte-level BPE in the
    ``tokenizers`` JSON format; strings of its added tokens in a text become
    those tokens, as that library does.
    """
    spec = read_bytes(tokenizer_path).decode()
    source = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = docs.select(*keep).schema.add("n_tokens", "long").add("ids", "binary").add("decoded", "string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, added = vocabulary_bytes(spec)
        free, own = unmergeable_pairs(tokens), encoder(spec)
        lengths = np.array([len(t) for t in tokens], np.int64)
        places, letters = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for block in text_blocks(batch.column(len(keep))):
                start, end = forced_cuts(block, free, added)
                ids, counts = own.encode(block.data, start, end)
                until = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(start, block.offsets)]
                size = lengths[ids]
                stop = np.cumsum(size)
                text = letters[np.repeat(places[ids] - (stop - size), size) + np.arange(stop[-1] if len(stop) else 0)].tobytes()
                edges = np.concatenate([[0], stop])[until]
                raw = ids.astype("<u4").tobytes()
                rows = list(zip(until[:-1].tolist(), until[1:].tolist()))
                yield pa.RecordBatch.from_arrays(
                    [c.slice(block.first, len(block)) for c in batch.columns[:-1]]
                    + [
                        pa.array(np.diff(until)),
                        pa.array([raw[4 * a: 4 * b] for a, b in rows], pa.binary()),
                        pa.array([text[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.string()),
                    ],
                    names=schema.names,
                )

    return source.mapInArrow(encode, schema)


def encoding_digest(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, id digest and digest of the decoded text of every document."""
    prepare(spark)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
