"""Language and toxicity models: held-out quality and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from growthlens.llm import grams, language, toxicity

ODD = [(1, None), (2, ""), (3, "123 !? 456"), (4, "x"), (5, "é" * 9), (6, "İ漢😀"), (7, "word. " * 20000)]


def test_language_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    out = language.document_languages(spark, folder).join(truth, "doc_id").where("lang is not null and lang_pred != 'und'").cache()
    assert out.where("held_out and lang = lang_pred").count() >= 0.98 * out.where("held_out").count() > 0
    assert out.where("score < 0 or score > 1").count() == 0


def test_language_of_odd_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    model = language.train_language_model(docs)
    odd = spark.createDataFrame([(i, t, "x") for i, t in ODD], "doc_id long, text string, lang_pred string")
    got = {r.doc_id: (r.lang_pred, r.lang_score) for r in language.identify_languages(odd, model).collect()}
    assert {i for i, (name, score) in got.items() if name == "und"} == {1, 2, 3}
    assert all(score == 0 for name, score in got.values() if name == "und")
    assert language.identify_languages(odd.limit(0), model).count() == 0
    untrained = language.train_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(odd, untrained).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    out = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").cache()
    assert out.where("toxic = 1 and predicted = 1").count() >= 0.6 * out.where("toxic = 1").count() > 0
    assert out.where("toxic = 0 and predicted = 1").count() <= 0.03 * out.where("toxic = 0").count()


def test_offending_sentence_is_located(spark):
    # Made-up sentences; "zork" stands for an insult.
    clean = [f"The {a} {b} sits here. It is {b} today." for a in ("red", "old", "big", "wet") for b in ("cat", "dog", "hen", "fox", "owl")]
    frames = ["You {}!", "What a {} she is.", "Some {} did it.", "He is no {} now.", "Dear {}, go!"]
    rows = [(i, f"{t} {frames[i % 5].format('star')} Good bye.", 0) for i, t in enumerate(clean)]
    rows += [(100 + i, f"{t} {frames[i % 5].format('zork')} Good bye.", 1) for i, t in enumerate(clean)]
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    text = "A new bird sings. What a zork he is! The end."
    docs = spark.createDataFrame([(0, text), *ODD], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert got[0].toxicity >= 0.7
    assert [text[s.start:s.end].strip() for s in got[0].toxic_sentences] == ["What a zork he is!"]
    assert all(0 <= r.toxicity < 0.7 for i, r in got.items() if i)


def test_grams_do_not_depend_on_neighbouring_texts():
    texts = ["Ab, cd. E", None, "", "ab cd e", "!!", "x😀y"]
    together = grams.letters_of(texts)
    for i, text in enumerate(texts):
        a, b = together.first[i: i + 2]
        alone = grams.letters_of([text])
        assert together.codes[a:b].tolist() == alone.codes.tolist()
        assert (grams.gram_buckets(together.codes, 3, 16)[a: b - 2] == grams.gram_buckets(alone.codes, 3, 16)[:-2]).all()
    assert together.has_letter.tolist() == [True, False, False, True, False, True]


def test_sample_size_is_bounded(spark):
    docs = spark.range(5000).select("id", F.concat(F.lit("t"), "id").alias("text"), (F.col("id") % 10 == 0).cast("int").alias("y"))
    sample, totals = grams.labelled_sample(docs, F.col("text"), F.col("y"), F.col("id"), 200)
    counts = np.bincount([y for _, y in sample])
    assert totals == {0: 4500, 1: 500}
    assert (counts > 140).all() and (counts < 260).all()
