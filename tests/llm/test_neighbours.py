"""Linked embeddings against all pairs in double precision."""

import numpy as np

from growthlens.llm import neighbours


def brute_force(ids, vectors, similarity=0.95):
    x = np.array(vectors, np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= similarity
    np.fill_diagonal(near, False)
    label = np.array(ids)
    while True:
        lower = np.minimum(label, np.where(near, label[None, :], label.max() + 1).min(1))
        if (lower == label).all():
            return {i: (int(n), int(c), i == c) for i, n, c in zip(ids, near.sum(1), label)}
        label = lower


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CLUSTER", 64)
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((500, 32))
    rows = [c for c in centres] + [c + 0.15 * rng.standard_normal(32) for c in centres[:150]]
    rows += [centres[3] + 0.12 * rng.standard_normal(32) for _ in range(300)] + [centres[9] * s for s in (1, 2, 1e-30)]
    rows = [r.tolist() for r in rows]
    ids = rng.permutation(len(rows)).tolist()
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] + [1.0] * 31), (5004, [float("inf")] + [1.0] * 31), (5005, []), (5006, [1.0, 2.0])]
    table = spark.createDataFrame([*zip(ids, rows), *odd], "vec_id long, embedding array<double>").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in neighbours.linked_vectors(table).collect()}
    expected = brute_force(ids, rows) | {i: (0, i, True) for i, _ in odd}
    assert got.keys() == expected.keys()
    links = sum(n for n, _, _ in expected.values())
    assert sum(n for n, _, _ in got.values()) >= 0.99 * links
    assert all(got[i][0] <= expected[i][0] for i in expected)
    assert sum(got[i] != expected[i] for i in expected) <= 0.02 * len(expected)


def test_dense_groups_that_touch_are_one(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_audit", lambda *_: 1.0)  # the search has to find them by itself
    rng = np.random.default_rng(4)
    first, second = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    centres = [first, 0.96 * first + np.sqrt(1 - 0.96**2) * second]
    rows = [(c * (1 + i)).tolist() for c in centres for i in range(50)]
    got = neighbours.linked_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute_force(range(100), rows)
    assert {(r.n_links, r.component_id) for r in got} == {(99, 0)}


def test_audit_sees_lost_pairs_beside_a_large_group(spark):
    rng = np.random.default_rng(5)
    large, pairs = rng.standard_normal(32), rng.standard_normal((20, 32))
    rows = [(i, large, 0) for i in range(600)] + [(1000 + i, pairs[i // 2], 1000 + i) for i in range(40)]
    rows = [(i, (v / np.linalg.norm(v)).tobytes(), cluster) for i, v, cluster in rows]
    table = spark.createDataFrame(rows, "id long, payload binary, cluster long")
    assert neighbours._audit(table, 0.95) < 0.5


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, 0.1 * i, 0.0]) for i in range(3)] + [(10, [1.0, 0.0]), (11, [3.0, 0.1]), (12, [0.0, 1.0]), (20, [2.0]), (21, [5.0]), (22, [-1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.linked_vectors(table).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 10: (1, 10), 11: (1, 10), 12: (0, 12), 20: (1, 20), 21: (1, 20), 22: (0, 22)}


def test_empty_table(spark):
    assert neighbours.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
