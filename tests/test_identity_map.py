"""Linked ids against a plain union-find, with one id in a large share of the rows."""

import random

import pytest

from growthlens.operators import graph
from growthlens.plans.identity import identity_map


def by_hand(pairs):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)), key=str.encode)
        parent[high] = low
    groups = {x: root(x) for x in list(parent)}
    sizes = list(groups.values())
    return {(x, g, sizes.count(g)) for x, g in groups.items()}


@pytest.mark.parametrize("least", [graph.LEAST_CROWDED, 5])
def test_groups_equal_union_find(spark, monkeypatch, least):
    monkeypatch.setattr(graph, "LEAST_CROWDED", least)
    rng = random.Random(least)
    ids = [f"{rng.choice('aBé')}{i}" for i in range(700)]
    events = [(rng.choice(ids), rng.choice(ids)) for _ in range(300)] + [("hot", rng.choice(ids)) for _ in range(60)]
    events += [(f"c{i}", f"c{i + 1}") for i in range(90)] + [("alone", None), (" ", "alone too"), (None, ""), ("x", "x"), ("\t", None)]
    customers = [("u1", ("c3",)), ("u2", None), ("u3", ("u2",))]
    out = identity_map(
        spark.createDataFrame(customers, "u_id string, bank_account struct<card_holder_id:string>"),
        spark.createDataFrame([("u1", "k1"), ("k1", None)], "customer_id string, linked_to_customer_id string"),
        spark.createDataFrame(events * 2, "user_id string, distinct_id string"),
    )
    rows = out.collect()
    pairs = [(a or b, b or a) for a, b in ((a if (a or "").strip() else None, b if (b or "").strip() else None) for a, b in events) if a or b]
    pairs += [("u1", "c3"), ("u2", "u2"), ("u3", "u2"), ("u1", "k1"), ("k1", "k1")]
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == by_hand(pairs)


def test_no_links(spark):
    assert graph.linked_groups(spark.createDataFrame([], "a string, b string")).collect() == []


def test_stars_end_the_search_at_once(spark, monkeypatch):
    kept, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df, *a: kept.append(df) or cut(df, *a))
    links = [(1, n) for n in range(2, 40)] + [(50, 51), (51, 50), (60, 60), (1, 1), (None, 7), (70, None)]
    groups = graph.linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, groups)) == [(n, 1) for n in range(1, 40)] + [(50, 50), (51, 50), (60, 60)]
    assert len(kept) == 2  # the links and their nodes; each further round writes the graph again
