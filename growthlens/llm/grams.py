"""Character n-grams of texts as hashed features, and samples to fit classifiers on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE, STOP = 32, 10
BLOCK_CHARS = 1 << 18


def _classes() -> np.ndarray:
    """For each 16-bit character: itself if a letter, STOP if it ends a sentence, else SPACE."""
    table = np.array([i if chr(i).isalpha() else SPACE for i in range(1 << 16)], np.uint32)
    table[[ord(c) for c in ".!?\n;。！？"]] = STOP
    return table


_table: list[np.ndarray] = []


class Letters(NamedTuple):
    """Texts as lower-case letters with single separators, one after the other.

    ``source`` is each character's position in its original text.
    """

    codes: np.ndarray
    first: np.ndarray
    has_letter: np.ndarray
    source: np.ndarray


def letters_of(texts: list[str | None]) -> Letters:
    """Fold texts to letters; each starts with a separator and ends with three."""
    if not _table:
        _table.append(_classes())
    parts, first, at = [], [], 0
    for text in texts:
        text = text or ""
        lower = text.lower()
        if len(lower) != len(text):
            lower = "".join(c.lower()[0] for c in text)
        parts.append(" " + lower + "   ")
        first.append(at)
        at += len(parts[-1])
    raw = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)
    codes = _table[0][np.minimum(raw, 0xFFFF)]
    for i in np.flatnonzero(raw > 0xFFFF):
        codes[i] = raw[i] if chr(raw[i]).isalpha() else SPACE
    begin = np.array(first, np.int64)
    letter = codes > SPACE
    apart = np.ones(len(codes), bool)
    apart[1:] = letter[1:] | letter[:-1] | ((codes[1:] == STOP) & (codes[:-1] != STOP))
    ends = np.append(begin[1:], at)
    for back in (1, 2, 3):
        apart[ends - back] = True
    apart[begin] = True
    kept = np.flatnonzero(apart)
    starts = np.searchsorted(kept, begin)
    any_letter = np.add.reduceat(letter, begin) > 0 if len(begin) else np.zeros(0, bool)
    return Letters(codes[kept], np.append(starts, len(kept)), any_letter, kept - np.repeat(begin + 1, np.diff(np.append(starts, len(kept)))))


def gram_buckets(codes: np.ndarray, length: int, bits: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each character (the last ones are cut short)."""
    plain = np.where(codes == STOP, np.uint32(SPACE), codes)
    total = plain.copy()
    for i in range(1, length):
        total *= np.uint32(0x9E3779B1)
        total[: len(codes) - i] += plain[i:]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x85EBCA6B + 2 * length)
    return total >> np.uint32(32 - bits)


def text_groups(texts: Iterable[str | None], most: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts of about ``most`` characters in all, with the place of the first."""
    group, size, first = [], 0, 0
    for i, text in enumerate(texts):
        group.append(text)
        size += len(text or "")
        if size >= most:
            yield first, group
            group, size, first = [], 0, i + 1
    if group:
        yield first, group


def choose_labelled(docs: DataFrame, text: Column, label: Column, key: Column, per_label: int, longest: int = 1_000_000) -> tuple[DataFrame, dict]:
    """About ``per_label`` texts ``t`` of each label ``y`` to fit a classifier on, and the rows each label has.

    Rows are chosen by a hash of ``key``, at a rate set from the label's
    count, so the sample's size does not grow with the input. NULL labels and
    texts over ``longest`` characters are not learned from.
    """
    rows = docs.select(text.alias("t"), label.alias("y"), key.alias("k")).where("y is not null and t is not null").where(F.length("t") <= longest)
    totals = {r["y"]: r["count"] for r in rows.groupBy("y").count().collect()}
    draw = F.pmod(F.xxhash64("k", F.lit(17)), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for value, count in totals.items():
        chosen = chosen | ((F.col("y") == F.lit(value)) & (draw < min(1.0, per_label / count)))
    return rows.where(chosen).select("t", "y"), totals


def labelled_sample(docs: DataFrame, text: Column, label: Column, key: Column, per_label: int) -> tuple[list[tuple[str, object]], dict]:
    """The rows of :func:`choose_labelled` as a list."""
    chosen, totals = choose_labelled(docs, text, label, key, per_label)
    return ([(r["t"], r["y"]) for r in chosen.collect()] if totals else []), totals
