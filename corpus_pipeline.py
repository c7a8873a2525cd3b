"""Turn raw documents into packed training sequences.

Five stages: keep documents in a known language, drop exact copies, keep one
document of each group of near copies, blank out secrets, and pack the rest
into sequences. ``run`` writes each stage's result as Parquet into the shared
checkpoint folder and reads it back, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm import exact_copies, language, near_copies, packing, secrets
from growthlens.session import prepare, work_dir

#: Least chance of the best language; below it no language holds most of the text.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts that no language explains.

    Where no document has a language label there is nothing to learn from, and
    every text with a letter stays. An empty table stays empty.
    """
    prepare(spark)
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored = language.identify_languages(docs, model)
    clear = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return scored.where(clear).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts equal up to the case of A-Z, keep the one with the largest id."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts that share four fifths of their five-word shingles, keep the one with the smallest id."""
    prepare(spark)
    return near_copies.drop_near_copies(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mark; texts without any stay as they are."""
    text = secrets.redact(F.col("text"), F.col("secret_spans"))
    found = secrets.find_secrets(docs).withColumn("_clean", text)
    changed = {"text": F.col("_clean"), "n_chars": F.when(F.size("secret_spans") > 0, F.length("_clean").cast("long")).otherwise(F.col("n_chars"))}
    return found.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 4,096 tokens."""
    prepare(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed pieces."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{root}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
