"""Repeated passages against a brute-force search over all phrases."""

import random

import numpy as np
import pyarrow as pa

from growthlens.llm import repeats
from growthlens.llm.blocks import hash_runs, text_blocks


def brute_force(docs, phrase):
    """(words, removed, kept text) by id, from the definition."""
    words = {i: (t or "").encode().split() for i, t in docs}
    owner = {}
    for i in sorted(words):
        for p in range(len(words[i]) - phrase + 1):
            owner.setdefault(tuple(words[i][p: p + phrase]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - phrase + 1):
            if owner[tuple(w[p: p + phrase])] < i:
                gone.update(range(p, p + phrase))
        out[i] = (len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode())
    return out


def check(spark, rows, phrase=13, partitions=5):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, start string, id int").repartition(partitions)
    out = repeats.remove_repeats(docs, phrase=phrase)
    assert out.columns == [*docs.columns, "n_words", "n_removed", "kept_text"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in out.collect()} == brute_force(rows, phrase)


def test_passages_shared_in_parts(spark):
    rng = random.Random(4)
    passages = [[f"p{k}w{j}" for j in range(rng.randint(5, 60))] for k in range(12)]
    rows = [(1000, None), (1001, ""), (1002, " \n\t "), (1003, "one"), (1004, "it " * 900), (1005, "so it " + "it " * 700), (1006, "a b " * 300)]
    for i in range(300):
        text = []
        for _ in range(rng.randint(1, 5)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) - 1)
            text += p[a: rng.randint(a, len(p))] + [rng.choice("abcdé") for _ in range(rng.randint(0, 6))]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(text)))
    check(spark, rows)
    check(spark, rows, phrase=6, partitions=1)


def test_small_vocabulary_and_copies(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice("ab") for _ in range(rng.randint(0, 80)))) for i in range(120)]
    rows += [(500 + i, rows[7][1] + " same " * 15) for i in range(80)]
    check(spark, rows)


def test_table_of_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text")
    expected = brute_force([tuple(r) for r in docs.collect()], 13)
    got = {r.doc_id: (r.n_words, r.n_removed) for r in repeats.repeated_passages(spark, f"{data_dir}/odd").collect()}
    assert got == {i: v[:2] for i, v in expected.items()}


def test_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text), (3, text), (5, text)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()} == {None: 0, 3: 0, 5: 20}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_phrases_that_differ_in_half_their_hash_are_different(monkeypatch):
    low = np.uint64(2**32 - 1)
    monkeypatch.setattr(repeats, "hash_runs", lambda hashes, n: hash_runs(hashes, n) & (low if n == repeats.PHRASE else np.uint64(0)))
    rows = []
    for doc in (1, 2, 3):
        text = " ".join(f"w{doc % 2}x{i}" for i in range(40))  # the third repeats the first
        (block,) = text_blocks(pa.array([text]))
        _, groups = repeats._parse_block(block, np.array([doc]), repeats.PHRASE)
        rows += [r[1:] for r in repeats._dealt(groups, 1)]
    found = repeats._look_up(rows, repeats.PHRASE)
    assert [f.tolist() for f in found] == [[3], [0], [40], [1]]
