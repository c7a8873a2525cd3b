"""Near copies against all pairs compared one by one."""

import random

from growthlens.llm import near_copies


def brute_force(rows, similarity=0.8, shingle=5):
    sets = {}
    for i, text in rows:
        words = (text or "").split()
        n = min(shingle, len(words))
        sets[i] = {tuple(words[p: p + n]) for p in range(len(words) - n + 1)} if words else set()
    links = {i: set() for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
                links[a].add(b)
                links[b].add(a)
    group = {}
    for i in ids:
        if i not in group:
            todo = [i]
            while todo:
                j = todo.pop()
                if j not in group:
                    group[j] = i
                    todo += links[j]
    return {i: (group[i], len(links[i])) for i in ids}


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    rows = [(9000, None), (9001, ""), (9002, " "), (9003, "a b"), (9004, "a  b"), (9005, "a c"), (9006, "x " * 4000)]
    for i in range(60):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(30, 200))]
        if i % 3 == 0:
            base[5:5] = passage
        for j in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((100 * i + j, " ".join(copy)))
    return rows


def result(docs):
    return {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copy_groups(docs).collect()}


def test_all_links_are_found(spark):
    rows = made_up_rows(1)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, samples string, id int").repartition(6)
    assert result(docs) == brute_force(rows)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (group, _) in brute_force(rows).items() if group == i}


def test_crowded_buckets_and_clusters(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET", 8)
    monkeypatch.setattr(near_copies, "CLUSTER", 16)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    rows = made_up_rows(2)
    for i in range(90):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = f"v{rng.randint(0, 9)}"
        rows.append((20000 + i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(docs) == brute_force(rows)


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert result(docs) == {None: (None, 0), 4: (2, 1), 2: (2, 1)}
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0
