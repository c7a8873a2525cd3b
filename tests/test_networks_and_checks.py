"""Graph jobs, velocity bursts and sketches against brute-force answers on small data."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthlens.operators.graph import connected_components, follow_pointers, pagerank
from growthlens.plans import ledger_checks, networks, sketches
from growthlens.plans.customers import referral_performance
from growthlens.plans.identity import customer_profile
from growthlens.plans.events import deposit_events


def _odd(spark, data_dir, table):
    return spark.read.parquet(os.path.join(data_dir, "odd", f"{table}.parquet"))


@pytest.fixture
def no_broadcasts(spark):
    """Any broadcast of a table fails."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_clusters_equal_union_find(spark, data_dir):
    docs = _odd(spark, data_dir, "customer_docs")
    links = networks.identifier_links(docs).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = defaultdict(list)
    for r in links:
        by_link[r["link"]].append(r["u_id"])
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for u in {r["u_id"] for r in links}:
        groups[find(u)].append(u)
    want = {u: (min(g), len(g)) for g in groups.values() if len(g) > 1 for u in g}
    got = {r["u_id"]: (r["cluster_id"], r["cluster_size"]) for r in networks.shared_identifier_clusters(docs).collect()}
    assert got == want


def test_clusters_and_chains_need_no_broadcast(spark, no_broadcasts):
    links = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3")]
    found = connected_components(spark.createDataFrame(links, "node string, link string")).collect()
    assert {r["node"]: r["component"] for r in found} == {"a": "a", "b": "a", "c": "a", "d": "d"}
    chains = follow_pointers(spark.createDataFrame([("a", None), ("b", "a"), ("c", "b")], "node string, parent string")).collect()
    assert {r["node"]: r["depth"] for r in chains} == {"a": 0, "b": 1, "c": 2}


def test_pointer_doubling_with_cycles(spark):
    # Made-up referral pointers: a chain, a dangling pointer and a two-node cycle fed by a third node.
    edges = [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "zz"), ("x", "y"), ("y", "x"), ("w", "x")]
    out = {r["node"]: (r["root"], r["depth"]) for r in follow_pointers(
        spark.createDataFrame(edges, "node string, parent string")).collect()}
    assert out == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 3), "e": ("e", 0),
                   "x": (None, None), "y": (None, None), "w": (None, None)}


def test_pagerank_equals_power_iteration(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("d", "c", 3)]
    got = {r["node"]: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    nodes = sorted({n for e in edges for n in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = m @ np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_ranks_need_no_broadcast(spark, no_broadcasts):
    ring = [(f"n{i}", f"n{(i + 1) % 4}", 1) for i in range(4)]
    ranks = pagerank(spark.createDataFrame(ring, "src string, dst string, weight long")).collect()
    assert [round(r["rank"], 9) for r in ranks] == [0.25] * 4


def test_velocity_alerts_equal_brute_force(spark, data_dir):
    cleared = _odd(spark, data_dir, "cleared_transactions")
    got = {(r["sender_id"], r["burst_start"], r["tx_count"])
           for r in ledger_checks.transaction_velocity_alerts(cleared).collect()}
    dated = cleared.where(F.col("sender_id").isNotNull() & F.col("date").isNotNull()).select("sender_id", "date")
    a, b = dated.alias("a"), dated.alias("b")
    pairs = a.join(b, (F.col("a.sender_id") == F.col("b.sender_id")) & (F.col("b.date") >= F.col("a.date"))
                   & (F.col("b.date") < F.col("a.date") + F.expr("INTERVAL 1 HOUR")))
    counts = pairs.groupBy(F.col("a.sender_id").alias("s"), F.col("a.date").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    multiplicity = dated.groupBy("sender_id", "date").agg(F.count(F.lit(1)).alias("m"))
    brute = counts.join(multiplicity, (counts["s"] == multiplicity["sender_id"]) & (counts["d"] == multiplicity["date"]))
    want = {(r["s"], r["d"], r["n"] // r["m"]) for r in brute.collect() if r["n"] // r["m"] >= 5}
    assert got == want


def test_sketches_stay_within_bounds(spark, data_dir):
    ev = _odd(spark, data_dir, "product_events")
    est = {r["day"]: r["active_users"] for r in sketches.approx_daily_active_users(ev).collect()}
    exact = {r["day"]: r["n"] for r in ev.where(F.col("time").isNotNull()).groupBy(F.to_date("time").alias("day"))
             .agg(F.count_distinct("distinct_id").alias("n")).collect()}
    for day, n in exact.items():
        assert abs(est[day] - n) <= max(5, 0.05 * n)
    q = sketches.approx_deposit_quantiles(deposit_events(ev)).collect()
    assert all(r["p50"] <= r["p90"] <= r["p99"] for r in q)


def test_profile_has_one_row_per_name(spark, data_dir):
    docs, cards, ev = (_odd(spark, data_dir, t) for t in ("customer_docs", "cards", "product_events"))
    prof = customer_profile(docs, cards, ev)
    assert len(prof.columns) == 112
    names = prof.groupBy("full_name_source_customer_collection").count()
    assert names.where(F.col("count") > 1).count() == 0
    folded = customer_profile(docs, cards, ev, dedupe_ignore_case=True)
    lower = folded.groupBy(F.lower("full_name_source_customer_collection")).count()
    assert lower.where(F.col("count") > 1).count() == 0
    assert folded.count() <= prof.count()


def test_referral_performance_counts(spark, data_dir):
    docs, cleared = _odd(spark, data_dir, "customer_docs"), _odd(spark, data_dir, "cleared_transactions")
    out = referral_performance(docs, cleared).collect()
    assert all(r["referred"] >= r["carded"] >= r["transacted"] for r in out)


def test_profile_customer_id_prefers_card_then_event(spark, data_dir):
    import json

    from tests.builders import rows, schema_of, ts

    # Made-up customers, cards and deposit events.
    docs = rows(spark, schema_of(spark, data_dir, "customer_docs"), [
        {"u_id": "a", "first_name": "Ann", "last_name": "Lee", "created_at": {"date_time": ts("2024-01-01 10:00")}},
        {"u_id": "b", "first_name": "Bo", "last_name": "Ko", "created_at": {"date_time": ts("2024-01-01 10:00")}},
        {"u_id": "c", "first_name": "Cy", "last_name": "Mo", "created_at": {"date_time": ts("2024-01-01 10:00")}},
    ])
    cards = rows(spark, schema_of(spark, data_dir, "cards"), [
        {"customer_id": "CH2", "linked_to_customer_id": "c1", "linked_to_customer_name": "ann lee",
         "date_linked": ts("2024-02-01 10:00")},
        {"customer_id": "CH1", "linked_to_customer_id": "c0", "linked_to_customer_name": "ANN LEE",
         "date_linked": ts("2024-02-01 10:00")},
    ])
    def deposit(name, cid, t):
        return {"distinct_id": "x", "event_name": "account_deposit", "time": ts(t),
                "properties": json.dumps({"customer_name": name, "customer_id": cid})}

    events = rows(spark, schema_of(spark, data_dir, "product_events"), [
        deposit("Ann Lee", "e9", "2024-03-01 10:00"),
        deposit("Bo Ko", "e1", "2024-03-01 10:00"),
        deposit("Bo Ko", "e0", "2024-02-01 10:00"),
    ])
    out = {r["u_id"]: r["customer_id"] for r in customer_profile(docs, cards, events).collect()}
    # Two cards linked at the same instant: the smaller card id wins.
    assert out == {"a": "c0", "b": "e1", "c": None}

