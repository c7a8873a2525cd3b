"""Identify the language of texts.

A sparse multinomial logistic regression on TF-IDF weighted character n-grams,
trained by follow-the-regularised-leader with an elastic-net penalty and
calibrated with a temperature, so that scores can be read as chances.

Document frequencies are counted over all training documents; the weights are
fitted on a sample of bounded size. A text's score is a sum over its n-grams,
so texts are scored whole, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.grams import choose_labelled, gram_buckets, letters_of, text_groups
from growthlens.session import prepare

LENGTHS, BITS = (2, 3), 16
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # (n-gram buckets, languages), inverse document frequencies included
    bias: np.ndarray
    temperature: float


def document_frequencies(docs: DataFrame, text: Column) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram bucket occurs, and the number of texts."""
    size = 1 << BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(size, np.int64), 0
        for batch in batches:
            for _, texts in text_groups(v.as_py() for v in batch.column(0)):
                found = letters_of(texts)
                buckets = [gram_buckets(found.codes, n, BITS) for n in LENGTHS]
                for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
                    seen = np.zeros(size, bool)
                    for own in buckets:
                        seen[own[a:b]] = True
                    total += seen
                rows += len(texts)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], rows))], names=["bucket", "n"])

    counted = docs.select(text.alias("t")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size + 1, np.int64)
    out[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return out[:size], int(out[size])


def _frequencies(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text with their share of its n-grams."""
    for _, group in text_groups(texts):
        found = letters_of(group)
        buckets = [gram_buckets(found.codes, n, BITS) for n in LENGTHS]
        for a, b in zip(found.first[:-1], found.first[1:]):
            own, counts = np.unique(np.concatenate([x[a:b] for x in buckets]), return_counts=True)
            yield own.astype(np.uint16), (counts / (len(LENGTHS) * (b - a))).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def fit_language_model(
    sample: list[tuple[str, str]], frequencies: np.ndarray, n_docs: int,
    l1: float = 0.002, l2: float = 0.01, rate: float = 8.0, epochs: int = 3, seed: int = 1,
) -> LanguageModel:
    """Fit weights on four fifths of the sample and the temperature on the rest."""
    languages = sorted({y for _, y in sample})
    k, size = len(languages), 1 << BITS
    if not k:
        return LanguageModel([], np.zeros((size, 0), np.float32), np.zeros(0), 1.0)
    idf = (np.log((1 + n_docs) / (1 + frequencies)) + 1).astype(np.float32)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    rows = [(b, f * idf[b], languages.index(sample[i][1])) for i, (b, f) in zip(order, _frequencies([sample[i][0] for i in order]))]
    held = rows[: len(rows) // 5] if len(rows) >= 10 * k else rows
    learn = rows[len(rows) // 5:] if len(rows) >= 10 * k else rows
    z, n = np.zeros((size, k)), np.zeros((size, k))

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((0.01 + np.sqrt(ns)) / rate + l2))

    for _ in range(epochs):
        for i in rng.permutation(len(learn)):
            own, x, y = learn[i]
            w = weights(z[own], n[own])
            error = _softmax(x @ w)
            error[y] -= 1
            g = x[:, None] * error
            step = (np.sqrt(n[own] + g * g) - np.sqrt(n[own])) / rate
            z[own] += g - step * w
            n[own] += g * g
    w = weights(z, n)
    scores, truth = np.array([x @ w[own] for own, x, _ in held]), np.array([y for _, _, y in held])
    temperatures = np.geomspace(0.05, 20, 60)
    loss = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)).mean() for t in temperatures]
    return LanguageModel(languages, (w * idf[:, None]).astype(np.float32), np.zeros(k), float(temperatures[int(np.argmin(loss))]))


def train_language_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id", per_language: int = 1500) -> LanguageModel:
    """Train on labelled documents; rows with a NULL text or label are left out.

    ``per_language`` bounds the sample that the weights are fitted on. They
    are fitted in a task of its own; only the model returns.
    """
    known = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sample, totals = choose_labelled(known, F.col(text_col), F.col(label_col), F.col(key_col), per_language)
    if not totals:
        return fit_language_model([], np.zeros(1 << BITS), 0)
    frequencies, n_docs = document_frequencies(known, F.col(text_col))

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("y", "ascending"), ("t", "ascending")])  # a task that runs again fits the same weights
        model = fit_language_model(list(zip(rows["t"].to_pylist(), rows["y"].to_pylist())), frequencies, n_docs)
        return pa.table({"languages": [model.languages], "weights": [model.weights.tobytes()], "temperature": [model.temperature]})

    fitted = sample.groupBy().applyInArrow(fit, "languages array<string>, weights binary, temperature double").first()
    if fitted is None:
        return fit_language_model([], frequencies, n_docs)
    k = len(fitted["languages"])
    weights = np.frombuffer(bytes(fitted["weights"]), np.float32).reshape(-1, k)
    return LanguageModel(list(fitted["languages"]), weights, np.zeros(k), fitted["temperature"])


def predict_languages(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Most likely language of each text and its calibrated chance."""
    found = letters_of(texts)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    total = sum(model.weights[gram_buckets(found.codes, n, BITS)] for n in LENGTHS)
    sums = np.add.reduceat(total, found.first[:-1], axis=0, dtype=np.float64)
    chances = _softmax((sums / (len(LENGTHS) * np.diff(found.first))[:, None] + model.bias) / model.temperature)
    best = chances.argmax(1)
    names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, found.has_letter)]
    return names, np.where(found.has_letter, chances.max(1), 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row.

    NULL texts and texts without a letter are ``und`` with score 0, as is
    every text when the model has seen no language. Repeated rows get equal
    results; columns of these names are replaced.
    """
    rest = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    source = docs.select(*rest, F.col(text_col).alias("_scored"))
    schema = docs.select(*rest).schema.add("lang_pred", "string").add("lang_score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, chances = [], []
            for _, texts in text_groups(v.as_py() for v in batch.column(len(rest))):
                own, chance = predict_languages(texts, model)
                names += own
                chances.append(chance)
            chances = np.concatenate(chances) if chances else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(chances)], names=schema.names)

    return source.mapInArrow(score, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    prepare(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    scored = identify_languages(docs.select("doc_id", held_out.alias("held_out"), F.col("text").alias("_text")), model, "_text")
    return scored.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
