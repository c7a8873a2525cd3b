"""Encode texts by encoding their distinct fragments once.

A byte-pair tokenizer that works within words gives each fragment the same
ids wherever it stands, so a worker encodes a fragment when it first meets it
and looks it up afterwards. All lookups of a block are array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow.fs as pafs

from growthlens.llm.blocks import hash_spans

#: Distinct fragments a worker remembers before it starts anew (about 30 bytes each).
REMEMBERED = 2_000_000
#: Fragments given to the tokenizer in one call; its results take about a kilobyte each.
AT_ONCE = 4096
_encoders: dict[tuple, "FragmentEncoder"] = {}


def read_bytes(path: str) -> bytes:
    """Contents of a small file, from a local path or a store that Arrow reads."""
    if "://" in path:
        fs, inner = pafs.FileSystem.from_uri(path)
        with fs.open_input_file(inner) as f:
            return f.read()
    with open(path, "rb") as f:
        return f.read()


class FragmentEncoder:
    """Token ids of byte ranges, remembered by the ranges' hashes."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int32)
        self.flat = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        found, sizes = [], []
        for first in range(0, len(texts), AT_ONCE):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts[first: first + AT_ONCE], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int32, len(ids)))
            found.append(np.fromiter((i for x in ids for i in x), np.uint32, int(sizes[-1].sum())))
        counts, new = np.concatenate(sizes), np.concatenate(found)
        at = len(self.flat) + np.cumsum(counts, dtype=np.int64) - counts
        where = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, where, keys)
        self.at = np.insert(self.at, where, at)
        self.counts = np.insert(self.counts, where, counts)
        self.flat = np.concatenate([self.flat, new])

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the ranges in order, and how many each range has."""
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        keys, sample, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        if not known.all():
            raw, fresh = data.tobytes(), np.flatnonzero(~known)
            spans = zip(start[sample[fresh]].tolist(), end[sample[fresh]].tolist())
            self._learn(keys[fresh], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            place = np.searchsorted(self.keys, keys)
        place = place[which]
        counts = self.counts[place].astype(np.int64)
        ends = np.cumsum(counts)
        source = np.repeat(self.at[place] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)
        return self.flat[source], counts


def encoder(tokenizer_json: str) -> FragmentEncoder:
    """This worker's encoder for a tokenizer; it is kept for the worker's next task."""
    key = (hash(tokenizer_json), len(tokenizer_json))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = FragmentEncoder(tokenizer_json)
    return _encoders[key]
