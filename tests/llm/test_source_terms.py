"""Divergence between sources against a count over all documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from growthlens.llm import source_terms


def by_hand(rows, least, top):
    documents, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        sources[lang].add(source)
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def share(count, total):
            return 1 + 10**9 * (count + 2) // (total + 2 * len(kept))

        total = {s: sum(counts[lang, s][t] for t in kept) for s in names}
        p = {s: {t: share(counts[lang, s][t], total[s]) for t in kept} for s in names}
        q = {t: share(sum(counts[lang, s][t] for s in names), sum(total.values())) for t in kept}

        def f(a, b):
            return (a - b) ** 2 // (a + b)

        for s in names:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), "pair") for o in names if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode(), "term") for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for found in (sorted(pairs), sorted(terms)[:top]):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item, part) in enumerate(found, 1)}
    return out


def check(spark, rows, least=3, top=4):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string").repartition(4)
    got = source_terms.source_divergence(docs, min_documents=least, top=top).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == by_hand(rows, least, top)


def corpus():
    rng = random.Random(3)
    words = ["The", "the", "cat", "É", "é", "naïve", "漢字", "x1y", "a-b", "Z", *(f"w{c}" for c in "abcdefghij")]
    rows = [(" ".join(rng.choice(words[: 8 + 3 * k]) for _ in range(rng.randint(0, 30))), rng.choice(["en", "de"]), f"s{k}") for k in (rng.randint(0, 4) for _ in range(200))]
    rows += [("the " * 5000, "en", "s0"), (None, "en", "silent"), ("", None, None), ("the cat", None, "s1"), ("1 2 3", "xx", "a"), ("rare", "xx", "b")]
    return rows + [("the same cat", "en", "s1")] * 20


def test_equals_counts_over_all_documents(spark):
    check(spark, corpus())


def test_small_tables_of_stripes_and_few_rows(spark, monkeypatch):
    monkeypatch.setattr(source_terms, "HELD_COUNTS", 5)
    monkeypatch.setattr(source_terms, "ROWS_A_BATCH", 3)
    check(spark, corpus(), least=2, top=2)
    check(spark, [("one", "en", "a")])
    check(spark, [])


def test_shares_stay_exact_for_large_counts():
    rng = random.Random(1)
    whole = [rng.randint(1, 9 * 10**15) for _ in range(500)]
    part = [rng.randint(0, n) for n in whole]
    got = source_terms.billionths(np.array(part), np.array(whole))
    assert got.tolist() == [10**9 * a // b for a, b in zip(part, whole)]
