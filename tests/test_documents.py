"""Loading, comparing and following made-up export documents."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from growthlens.plans.document_history import document_versions, extend_history, unusable_documents


def by_hand(rows):
    """Versions from the definition: the state of every document on every snapshot day."""
    def value(text):
        try:
            found = json.loads(text)
        except (TypeError, ValueError):
            return None
        return json.dumps(found, sort_keys=True) if isinstance(found, dict) else None

    out = set()
    for collection in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == collection]
        days = sorted({r[0] for r in own})
        for doc in {r[2] for r in own}:
            texts, state, states = {r[0]: r[3] for r in own if r[2] == doc}, None, []
            for day in days:
                state = (value(texts[day]) or state) if day in texts else None
                states.append(state)
            version = 0
            for i, state in enumerate(states):
                if state is not None and (i == 0 or states[i - 1] != state):
                    version += 1
                    end = next((days[j] for j in range(i, len(days)) if states[j] != state), None)
                    out.add((collection, doc, version, days[i], end, state))
    return out


def as_set(history):
    rows = [(r.collection, r.doc_id, r.version, r.valid_from, r.valid_to, json.dumps(json.loads(r.document), sort_keys=True)) for r in history.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


SNAPSHOTS = "snapshot_day date, collection string, doc_id string, document string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    texts = ['{"a":1,"b":null}', '{ "b" : null, "a" : 1 }', '{"a":"1","b":null}', '{"a":1}', '{"a":', None, "[1]"]
    out = []
    for collection, step in (("cards", 1), ("notes", 2)):
        for i in range(0, 12, step):
            out += [(dt.date(2024, 1, 1 + i), collection, f"d{k}", rng.choice(texts)) for k in range(40) if rng.random() < 0.7]
    return out + [(dt.date(2024, 1, 1), "gone", "x", "{}"), (dt.date(2024, 1, 4), "gone", "y", None), (dt.date(2024, 1, 8), "gone", "x", "{}")]


def test_history_equals_the_definition(spark, rows):
    snapshots = spark.createDataFrame(rows + rows[:50], SNAPSHOTS)
    assert as_set(document_versions(snapshots)) == by_hand(rows)
    assert unusable_documents(snapshots).count() == sum(r[3] in ('{"a":', None, "[1]") for r in rows)
    assert document_versions(snapshots.limit(0)).collect() == []


def test_day_by_day_equals_all_at_once(spark, rows):
    snapshots = spark.createDataFrame(rows, SNAPSHOTS)
    history, seen = document_versions(snapshots.where("snapshot_day <= '2024-01-03'")), dt.date(2024, 1, 3)
    for until in (dt.date(2024, 1, 4), dt.date(2024, 1, 7), dt.date(2024, 1, 12)):
        last = snapshots.where(F.col("snapshot_day") <= seen).groupBy("collection").agg(F.max("snapshot_day").alias("snapshot_day"))
        new = snapshots.where((F.col("snapshot_day") > seen) & (F.col("snapshot_day") <= until))
        history, seen = extend_history(history, last, new), until
        history = spark.createDataFrame(history.collect(), history.schema)
    assert as_set(history) == by_hand(rows)
