"""Infilling texts against a plain rendering of the rule, and back to the original."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from growthlens.llm import middles


def by_hand(doc_id, text, seed="1", plain_percent=10, spm_percent=20):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    parts = ["".join(u) for u in (units[:a], units[a:b], units[b:])]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - plain_percent:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = parts
    if h[3] % 100 < spm_percent:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(5)
    odd = [None, "", " ", "a", "é", "\n", "a<P>b", "x <M> y", "<", "<P", "S>", "\x00\x1f\x7f", "𝔸b𝔸", "a\r\nb", "<<S", "\\1 $1", "word " * 60_000]
    return odd + ["".join(rng.choice(["ab", "C", " ", "<", ">", "P", "é", "漢", "\n", " "]) for _ in range(rng.randint(0, 40))) for _ in range(300)]


@pytest.mark.parametrize("options", [{}, {"seed": "x", "plain_percent": 0, "spm_percent": 50}])
def test_equals_the_rule_and_restores_the_text(spark, options):
    rows = [(i if i != 3 else None, t, "kept", "other") for i, t in enumerate(texts())] + [(5, "twice", None, "a"), (5, "twice", None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, _0 string").repartition(3)
    out = middles.move_middles(docs, **options).withColumn("back", middles.restore(F.col("infill_text"), F.col("form")))
    assert out.columns == ["doc_id", "text", "_0", *middles.ADDED, "back"]
    got = sorted(((r.doc_id, r.text, r._0, *[r[c] for c in middles.ADDED]) for r in out.collect()), key=repr)
    assert got == sorted(((i, t, x, *by_hand(i, t, **options)) for i, t, _, x in rows), key=repr)
    assert out.where("back <> coalesce(text, '')").count() == 0


def test_blocks_of_text_do_not_matter_and_empty_tables_work(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    whole = sorted(middles.move_middles(docs).collect(), key=repr)
    monkeypatch.setattr(middles, "BLOCK_BYTES", 50)
    assert sorted(middles.move_middles(docs).collect(), key=repr) == whole
    assert middles.move_middles(docs.limit(0)).collect() == []
