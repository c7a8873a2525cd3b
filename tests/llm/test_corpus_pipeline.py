"""The stages in order, on a table with known cases."""

import corpus_pipeline
from growthlens.llm import secrets


def test_stages(spark, data_dir):
    folder = f"{data_dir}/odd"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs, counts = documents, {"input": documents.count()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.schema.simpleString() == documents.schema.simpleString()
        counts[name] = docs.count()
    assert counts["input"] > counts["language"] > counts["exact copies"] > counts["near copies"] == counts["secrets"] > 0.6 * counts["input"]
    assert not [r for r in secrets.find_secrets(docs).select("secret_spans").collect() if any(s.kind != "random" for s in r.secret_spans)]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == counts["secrets"]


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "1 2 3", None), (3, None, None), (4, "où", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").collect() == []
