"""How the sources of each language differ in their use of words.

The corpus is folded into stripes, one per language and term: the number of
documents with the term and its occurrences per source. A task folds whole
documents into a table of stripes, hands the table on when it is full, and
equal stripes are merged after the shuffle. So a word that stands in every
document costs one row per task, not one per document. Each merged stripe then
gives its part of every divergence between two sources.

A term's share of a source is a whole number of billionths, smoothed by two
extra occurrences, and the divergence of two shares p and q is
(p - q)^2 / (p + q), rounded down. All sums are exact whatever the order.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.session import prepare, work_dir

#: Runs of letters: A-Z and every character beyond ASCII, after A-Z are lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")
MIN_DOCUMENTS, TOP_TERMS = 10, 10
EXTRA = 2
#: Term and source counts a task holds before it hands them on.
HELD_COUNTS = 200_000
ROWS_A_BATCH = 10_000
STRIPE = "lang string, term string, documents long, sources array<string>, counts array<long>"
PARTS = "lang string, source string, part string, item string, value long"


def _stripes(lang: pa.Array, term: pa.Array, documents: np.ndarray, row: np.ndarray, source: np.ndarray, count: np.ndarray, names: pa.Array) -> pa.RecordBatch:
    """One stripe per term from counts given by row of the term and place of the source in ``names``."""
    key = row * len(names) + source
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    key = key[first]
    ends = pa.array(np.searchsorted(key, np.arange(len(term) + 1) * len(names)), pa.int32())
    sources = pa.ListArray.from_arrays(ends, names.take(pa.array(key % len(names))))
    counts = pa.ListArray.from_arrays(ends, pa.array(np.add.reduceat(count[order], first)))
    return pa.RecordBatch.from_arrays([lang, term, pa.array(documents), sources, counts], names=["lang", "term", "documents", "sources", "counts"])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold documents (lang, source, text) into stripes; a full table is handed on and begun anew."""
    documents: dict[str, Counter[bytes]] = defaultdict(Counter)
    counts: dict[str, dict[str, Counter[bytes]]] = defaultdict(lambda: defaultdict(Counter))
    held = 0

    def hand_on() -> Iterator[pa.RecordBatch]:
        for lang, of_term in documents.items():
            place = dict(zip(of_term, range(len(of_term))))
            by_source = counts[lang]
            row = [np.fromiter(map(place.__getitem__, c), np.int64, len(c)) for c in by_source.values()]
            count = [np.fromiter(c.values(), np.int64, len(c)) for c in by_source.values()]
            source = np.repeat(np.arange(len(by_source)), [len(c) for c in by_source.values()])
            if place:
                terms = pa.array(of_term, pa.binary()).cast(pa.string())
                stripes = _stripes(
                    pa.repeat(lang, len(place)), terms, np.fromiter(of_term.values(), np.int64, len(place)),
                    np.concatenate(row), source, np.concatenate(count), pa.array(by_source, pa.string()),
                )
                yield from (stripes.slice(i, ROWS_A_BATCH) for i in range(0, len(stripes), ROWS_A_BATCH))
        documents.clear()
        counts.clear()

    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            terms = TERM.findall(text.as_py().lower())
            documents[lang].update(set(terms))
            of_source = counts[lang][source]
            held -= len(of_source)
            of_source.update(terms)
            held += len(of_source)
            if held >= HELD_COUNTS:
                yield from hand_on()
                held = 0
    yield from hand_on()


def _merge(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Add up stripes that follow each other and have the same language and term."""
    lang, term = stripes.column(0), stripes.column(1)
    new = np.ones(len(stripes), bool)
    new[1:] = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    first = np.flatnonzero(new)
    parent = pc.list_parent_indices(stripes.column(3)).to_numpy()
    sources = pc.list_flatten(stripes.column(3)).dictionary_encode()
    return _stripes(
        lang.take(pa.array(first)), term.take(pa.array(first)), np.add.reduceat(stripes.column(2).to_numpy(), first),
        (np.cumsum(new) - 1)[parent], sources.indices.to_numpy().astype(np.int64), pc.list_flatten(stripes.column(4)).to_numpy(), sources.dictionary,
    )


def _merger(min_documents: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge sorted stripes; the last one waits for the next batch, which may go on with its term."""
        last = None
        for batch in batches:
            if len(batch):
                merged = _merge(pa.concat_batches([last, batch]) if last else batch)
                last = merged.slice(len(merged) - 1)
                done = merged.slice(0, len(merged) - 1)
                yield done.filter(pc.greater_equal(done.column(2), min_documents))
        if last:
            yield last.filter(pc.greater_equal(last.column(2), min_documents))

    return merge


def term_stripes(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms in at least ``min_documents`` documents of a language, with their count per source.

    ``docs`` has the columns lang, source and text, none of them NULL.
    """
    folded = docs.select("lang", "source", "text").mapInArrow(_fold, STRIPE)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = folded.repartition(partitions, "lang", "term").sortWithinPartitions("lang", "term")
    return dealt.mapInArrow(_merger(min_documents), STRIPE)


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``floor(10^9 * part / whole)`` by long division, exact while ``whole`` is below 9 * 10^15."""
    out, rest = part // whole, part % whole
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // whole, rest % whole
    return out


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _comparer(totals: dict[str, tuple[list[str], np.ndarray]], top: int):
    """``totals``: per language its sources, and the smoothed count of all terms in each and in the language."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {lang: np.zeros((len(sources), len(sources)), np.int64) for lang, (sources, _) in totals.items()}
        best: dict[tuple[str, str], list[tuple[int, bytes]]] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                rows = batch.filter(pc.equal(batch.column(0), lang))
                rows = rows.take(pc.sort_indices(rows.column(1).cast(pa.binary())))
                sources, whole = totals[lang]
                terms = rows.column(1).cast(pa.binary()).to_pylist()
                counts = np.zeros((len(sources) + 1, len(terms)), np.int64)
                at = pc.index_in(pc.list_flatten(rows.column(3)), pa.array(sources, pa.string())).to_numpy()
                counts[at, pc.list_parent_indices(rows.column(3)).to_numpy()] = pc.list_flatten(rows.column(4)).to_numpy()
                counts[-1] = counts.sum(axis=0)
                share = 1 + billionths(counts + EXTRA, whole[:, None])
                for i, source in enumerate(sources):
                    pairs[lang][i, i + 1:] += _divergence(share[i + 1: -1], share[i]).sum(axis=1)
                    above = np.flatnonzero((counts[i] > 0) & (share[i] > share[-1]))
                    value = _divergence(share[i][above], share[-1][above])
                    order = np.argsort(-value, kind="stable")[:top]
                    found = [(-int(value[k]), terms[above[k]]) for k in order]
                    best[lang, source] = heapq.nsmallest(top, best.get((lang, source), []) + found)
        out = []
        for lang, sums in pairs.items():
            names = totals[lang][0]
            for i, j in zip(*np.nonzero(sums)):
                value = int(sums[i, j])
                out += [(lang, names[i], "pair", names[j].encode(), value), (lang, names[j], "pair", names[i].encode(), value)]
        out += [(*key, "term", term, -value) for key, found in best.items() for value, term in found]
        for start in range(0, len(out), ROWS_A_BATCH):
            lang, source, part, item, value = zip(*out[start: start + ROWS_A_BATCH])
            columns = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(part, pa.string()), pa.array(item, pa.binary()).cast(pa.string()), pa.array(value, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set a source apart.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every
    other source of the language with the sum over all terms; part ``term`` the
    ``top`` terms that the source uses more than its language does. Ranks start
    at 1 with the largest value; of equal values the smaller item comes first.

    NULL text, language or source reads as empty, and a source without any
    common term still meets the others. Repeated rows count each time. An empty
    table gives no rows. The totals per source pass through the driver; they are
    fewer than the rows of the result, which has one for every pair of sources.
    """
    prepare(docs.sparkSession)
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    path = work_dir(docs.sparkSession, "term-stripes")
    term_stripes(rows, min_documents).write.parquet(path)
    stripes = docs.sparkSession.read.schema(STRIPE).parquet(path)

    groups = rows.select("lang", "source").distinct()
    used = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("c")).groupBy("lang", F.col("c.sources").alias("source")).agg(F.sum("c.counts").alias("n"))
    terms = {r["lang"]: r["count"] for r in stripes.groupBy("lang").count().collect()}
    by_lang: dict[str, dict[str, int]] = {}
    for r in groups.join(used, ["lang", "source"], "left").collect():
        by_lang.setdefault(r["lang"], {})[r["source"]] = r["n"] or 0
    totals = {
        lang: (list(n), np.array([*n.values(), sum(n.values())], np.int64) + EXTRA * terms[lang])
        for lang, n in by_lang.items() if lang in terms
    }

    parts = stripes.mapInArrow(_comparer(totals, top), PARTS)
    others = groups.select("lang", F.col("source").alias("item"))
    every_pair = groups.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = parts.unionByName(every_pair).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources of the documents, per language."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source"))
