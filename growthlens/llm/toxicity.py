"""Score texts for toxicity and point at the sentences that cause it.

Only whole documents carry labels, though usually one sentence is to blame.
The model therefore scores sentences and combines them by noisy-or: a document
is toxic unless every sentence is clean. Fitting that to the documents' labels
teaches the sentence scores (multiple-instance learning). Sentences without
any telling n-gram count as clean, with one small leak per document for what
the n-grams miss, so a long harmless text does not add up to a toxic one.

Sentences are described by character n-grams, word boundaries included, so
that inflected and compound forms count too. Only n-grams that are clearly
more frequent under one label are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from growthlens.llm.grams import STOP, Letters, gram_buckets, labelled_sample, letters_of, text_groups
from growthlens.session import prepare

LENGTHS, BITS = (4, 5, 6), 20
SENTENCES = ArrayType(StructType().add("start", "integer").add("end", "integer").add("score", "double"))


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # one per n-gram bucket
    bias: float


def _sentences(found: Letters) -> np.ndarray:
    """First character of every sentence; each text starts one."""
    begins = np.zeros(len(found.codes), bool)
    begins[1:] = found.codes[:-1] == STOP
    begins[found.first[:-1]] = True
    return np.flatnonzero(begins)


def _clean_log_chance(logits: np.ndarray) -> np.ndarray:
    """log(1 - sigmoid(x)) without overflow."""
    return -np.logaddexp(0.0, logits)


def _marked_buckets(texts: list[str], toxic: np.ndarray, least_docs: int, z_least: float) -> np.ndarray:
    """Buckets whose share of documents differs clearly between the labels."""
    counts = np.zeros((2, 1 << BITS))
    for first, group in text_groups(texts):
        found = letters_of(group)
        buckets = [gram_buckets(found.codes, n, BITS) for n in LENGTHS]
        for y, a, b in zip(toxic[first:].astype(int), found.first[:-1], found.first[1:]):
            counts[y, np.unique(np.concatenate([x[a:b] for x in buckets]))] += 1
    sizes = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)
    share, total = counts / sizes[:, None], counts.sum(0) / sizes.sum()
    z = (share[1] - share[0]) / np.sqrt(np.maximum(total * (1 - total), 1e-9) * (1 / sizes).sum())
    return (np.abs(z) >= z_least) & (counts.sum(0) >= least_docs)


def _telling_grams(texts: list[str], marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sentences that hold marked n-grams: row and marked bucket of each occurrence, and each row's document."""
    column, rows, columns, docs, done = np.cumsum(marked) - 1, [], [], [], 0
    for first, group in text_groups(texts):
        found = letters_of(group)
        sentence = _sentences(found)
        of_char = np.repeat(np.arange(len(sentence)), np.diff(np.append(sentence, len(found.codes))))
        hits = []
        for n in LENGTHS:
            own = gram_buckets(found.codes, n, BITS)
            hit = marked[own]
            hits.append(np.stack([of_char[hit], column[own[hit]]]))
        row, col = np.unique(np.concatenate(hits, axis=1), axis=1)
        told, row = np.unique(row, return_inverse=True)
        rows.append(row + done)
        columns.append(col)
        docs.append(first + np.searchsorted(found.first, sentence[told], "right") - 1)
        done += len(told)
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(docs)


def fit_toxicity_model(
    sample: list[tuple[str, int]], totals: dict[int, int], least_docs: int = 3, z_least: float = 4.0, l1: float = 2e-5, rounds: int = 400,
) -> ToxicityModel:
    """Fit sentence weights by proximal gradient steps on the documents' noisy-or likelihood."""
    weights = np.zeros(1 << BITS, np.float32)
    toxic = np.array([bool(y) for _, y in sample])
    if not len(toxic) or toxic.all() or not toxic.any():
        return ToxicityModel(weights, 20.0 if len(toxic) and toxic.all() else -20.0)
    texts = [t for t, _ in sample]
    marked = _marked_buckets(texts, toxic, least_docs, z_least)
    rows, columns, doc_of_sentence = _telling_grams(texts, marked)
    doc_of_sentence = np.concatenate([doc_of_sentence, np.arange(len(toxic))])  # the leaks come last
    size, n_sentences = int(marked.sum()), len(doc_of_sentence)
    class_size = np.bincount(toxic.astype(int), minlength=2)
    share = np.array([totals.get(0, 1), totals.get(1, 1)]) / class_size
    importance = share[toxic.astype(int)]
    importance = importance / importance.sum()
    w, bias = np.zeros(size), -9.0
    speed_w, speed_b = np.full(size, 1e-12), 1e-12
    for _ in range(rounds):
        logits = bias + np.bincount(rows, w[columns], n_sentences)
        clean = np.bincount(doc_of_sentence, _clean_log_chance(logits), len(toxic))
        chance = -np.expm1(clean)
        # derivative of the log-likelihood by the log chance of being clean
        pull = np.where(toxic, -np.exp(clean) / np.maximum(chance, 1e-9), 1.0) * importance
        slope = -pull[doc_of_sentence] / (1 + np.exp(-logits))
        g_w, g_b = np.bincount(columns, slope[rows], size), slope.sum()
        speed_w, speed_b = speed_w + g_w * g_w, speed_b + g_b * g_b
        step = 0.5 / np.sqrt(speed_w)
        w = w + step * g_w
        w = np.sign(w) * np.maximum(np.abs(w) - step * l1, 0)
        bias += 0.5 * g_b / np.sqrt(speed_b)
    weights[marked] = w
    return ToxicityModel(weights, float(bias))


def train_toxicity_model(docs: DataFrame, text_col: str = "text", label_col: str = "toxic", key_col: str = "doc_id", per_label: int = 2500) -> ToxicityModel:
    """Train on documents labelled 0 or 1; ``per_label`` bounds the sample it is fitted on."""
    sample, totals = labelled_sample(docs, F.col(text_col), F.col(label_col).cast("int"), F.col(key_col), per_label)
    return fit_toxicity_model(sample, totals)


def score_texts(texts: list[str | None], model: ToxicityModel, flag: float = 0.5) -> tuple[np.ndarray, list[list[dict]]]:
    """Chance that each text is toxic, and its sentences of at least ``flag`` as (start, end, score)."""
    found = letters_of(texts)
    total = sum(model.weights[gram_buckets(found.codes, n, BITS)] for n in LENGTHS)
    sentence = _sentences(found)
    evidence = np.add.reduceat(total, sentence, dtype=np.float64)
    told = np.flatnonzero(evidence)
    ends = np.append(sentence[1:], len(found.codes))[told] - 1
    sentence, logits = sentence[told], model.bias + evidence[told]
    doc = np.searchsorted(found.first, sentence, "right") - 1
    clean = np.bincount(doc, _clean_log_chance(logits), len(texts)) + _clean_log_chance(np.array(model.bias))
    chances = -np.expm1(clean)
    spans: list[list[dict]] = [[] for _ in texts]
    for i in np.flatnonzero(logits >= np.log(flag / (1 - flag))):
        text = texts[doc[i]] or ""
        start, end = max(0, int(found.source[sentence[i]])), min(len(text), int(found.source[ends[i]]) + 1)
        spans[doc[i]].append({"start": start, "end": max(start, end), "score": float(1 / (1 + np.exp(-logits[i])))})
    return np.clip(chances, 0.0, 1.0), spans


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences`` (start, end, score) to every row.

    Positions count characters of the text. NULL and empty texts get the
    score of a clean text; repeated rows get equal results; columns of
    these names are replaced.
    """
    rest = [c for c in docs.columns if c not in ("toxicity", "toxic_sentences")]
    source = docs.select(*rest, F.col(text_col).alias("_scored"))
    schema = docs.select(*rest).schema.add("toxicity", "double").add("toxic_sentences", SENTENCES)
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances, spans = [np.zeros(0)], []
            for _, texts in text_groups(v.as_py() for v in batch.column(len(rest))):
                chance, own = score_texts(texts, model)
                chances.append(chance)
                spans += own
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(chances)), pa.array(spans, spans_type)], names=schema.names)

    return source.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the sentences to blame; a third of the labels is held out."""
    prepare(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity_model(docs.join(labels.where(~held_out), "doc_id"))
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), F.col("text").alias("_text")), model, "_text")
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_sentences")
