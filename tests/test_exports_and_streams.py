"""Routing, snapshots, the arrival loader and the streaming jobs."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from growthlens.plans.events import event_dedup
from growthlens.sources import exports
from growthlens.streaming import arrival
from growthlens.streaming import events as stream_events
from growthlens.streaming.upsert import stream_table
from tests.builders import ts

FILES_SCHEMA = "bucket string, name string, size bigint, time_created timestamp, generation bigint"


def test_routing(spark):
    files = spark.createDataFrame(
        [("b", n, 1, ts("2024-01-01 00:00"), i) for i, n in enumerate(
            ["d/x/kind_cards/f", "d/x/kind_other/f", "d/f", "f", "d/x/kind_kind_cards/f", "d/x/kind_Customers/f"])],
        FILES_SCHEMA)
    out = [(r["collection"], r["action"], r["target_table"], r["metadata_path"])
           for r in exports.route_export_files(files).collect()]
    assert out == [
        ("cards", "load", "cards", "b/d/x/kind_cards/all_namespaces_kind_cards.export_metadata"),
        ("other", "skip", None, None),
        ("d", "skip", None, None),
        (None, "malformed", None, None),
        ("cards", "load", "cards", "b/d/x/kind_kind_cards/all_namespaces_kind_kind_cards.export_metadata"),
        ("Customers", "skip", None, None),
    ]


def _notices(spark, names, day_offset=0):
    return spark.createDataFrame(
        [("b", n, 10, ts("2024-01-05 00:00"), i + day_offset) for i, n in enumerate(names)], FILES_SCHEMA)


def _day(d, collection="cards", marker=True):
    names = [f"{d}/all_namespaces/kind_{collection}/output-0",
             f"{d}/all_namespaces/kind_{collection}/all_namespaces_kind_{collection}.export_metadata"]
    return names + ([f"{d}/{d}.overall_export_metadata"] if marker else [])


def test_loader_keeps_newest_complete_day_and_resumes(spark):
    base = tempfile.mkdtemp(prefix="arrival-test-")
    landing = os.path.join(base, "landing")
    state = os.path.join(base, "state")

    def land(batch_names, offset):
        _notices(spark, batch_names, offset).coalesce(1).write.mode("append").parquet(landing)

    land(_day("2024-01-02"), 0)                     # day 2 completes
    land(_day("2024-01-03", marker=False), 100)     # day 3 never completes
    out = arrival.load_on_arrival(stream_table(spark, landing), state, state + "/ckpt").collect()
    assert [(r["collection"], r["snapshot_day"], r["files"]) for r in out] == [("cards", dt.date(2024, 1, 2), 2)]
    land(_day("2024-01-01") + _day("2024-01-02"), 200)   # an older day arrives late; repeats of day 2
    out = arrival.load_on_arrival(stream_table(spark, landing), state, state + "/ckpt").collect()
    assert [(r["collection"], r["snapshot_day"], r["files"]) for r in out] == [("cards", dt.date(2024, 1, 2), 2)]
    status = spark.read.parquet(state + "/status/*").collect()
    assert sum(1 for r in status if r["status"] == "loaded") == 1


def test_loader_keeps_every_collection_over_batches(spark):
    base = tempfile.mkdtemp(prefix="arrival-test-")
    landing, state = base + "/landing", base + "/state"

    def land(names, offset):
        _notices(spark, names, offset).coalesce(1).write.mode("append").parquet(landing)
        out = arrival.load_on_arrival(stream_table(spark, landing), state, state + "/ckpt")
        assert out.columns == ["collection", "snapshot_day", "files"]
        return {r["collection"]: r["snapshot_day"].day for r in out.collect()}

    assert land(_day("2024-01-02") + _day("2024-01-02", "agents") + _day("2024-01-02", "banks"), 0) == {"cards": 2, "agents": 2, "banks": 2}
    assert land(_day("2024-01-03", "banks"), 100) == {"cards": 2, "agents": 2, "banks": 3}
    assert land(_day("2024-01-01", "agents"), 200) == {"cards": 2, "agents": 2, "banks": 3}
    status = spark.read.parquet(state + "/status/*").where("status = 'loaded'")
    assert sorted(r["collection"] for r in status.collect()) == ["agents", "banks", "banks", "cards"]


def test_contents_of_the_newest_snapshot_in_any_batches(spark):
    # Made-up documents.
    def doc(day, collection, doc_id, text):
        return dt.date(2024, 1, day), collection, doc_id, text

    batches = [
        [doc(2, "customers", "a", '{"first_name":"Ann","address":{"geo":{"zone":1}}}'), doc(2, "cards", "k", '{"daily_limit":"5"}'), doc(2, "secret", "x", "{}")],
        [doc(3, "customers", "a", '{"first_name":7,"available_balance":2.50,"address":{"city":"X","street":"Y"}}'), doc(3, "customers", "b", '{"first')],
        [doc(3, "customers", "c", '{"available_balance":2,"more":[1]}'), doc(1, "cards", "old", "{}"), doc(3, "customers", "c", '{"available_balance":2,"more":[1]}')],
    ]
    schema = "snapshot_day date, collection string, doc_id string, document string"
    results = []
    for cut in ([[0], [1], [2]], [[0, 1, 2]], [[2], [0], [1]]):
        base = tempfile.mkdtemp(prefix="contents-test-")
        for part in cut:
            rows = [r for i in part for r in batches[i]]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(base + "/landing")
            out = arrival.load_contents_on_arrival(stream_table(spark, base + "/landing"), base + "/state", base + "/ckpt")
        results.append({r["doc_id"]: r.asDict(True) for r in out.collect()})
        assert [r["doc_id"] for r in spark.read.parquet(base + "/state/quarantine/*").collect()] == ["b"]
    assert results[0] == results[1] == results[2] and results[0].keys() == {"a", "c", "k"}
    a = results[0]["a"]
    assert a["first_name"] is None and a["address"] == {"city": "X", "geo": None}
    assert a["available_balance"] == {"integer": None, "float": 2.5, "string": None, "provided": "float"}


def test_snapshot_rerun_replaces_only_that_day(spark):
    root = tempfile.mkdtemp(prefix="snapshots-test-")
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    exports.snapshot_export({"one": a, "two": b}, root, "2024-01-01")
    exports.snapshot_export({"one": a}, root, "2024-01-02")
    again = exports.snapshot_export({"one": b}, root, "2024-01-01")
    assert [(r["collection"], r["row_count"]) for r in again.collect()] == [("one", 1)]
    other = exports.read_snapshot(spark, root, "2024-01-02").collect()
    assert [(r["collection"], r["row_count"]) for r in other] == [("one", 2)]


def test_streaming_dedup_equals_batch_dedup(spark, data_dir):
    path = os.path.join(data_dir, "odd", "product_events.parquet")
    base = tempfile.mkdtemp(prefix="dedup-test-")
    streamed = stream_events.streaming_event_dedup(stream_table(spark, path), base + "/out", base + "/ckpt")
    batch = event_dedup(spark.read.parquet(path))
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    # Running again from the checkpoint adds nothing.
    again = stream_events.streaming_event_dedup(stream_table(spark, path), base + "/out", base + "/ckpt")
    assert again.count() == streamed.count()


def test_the_smallest_copy_stays_in_any_order(spark):
    copies = [("u", "d", "login", ts("2024-01-05 10:00"), f'{{"$insert_id":"i","n":{n}}}') for n in (2, 1, 3)]
    for order in ([0, 1, 2], [1, 2, 0], [2, 0, 1]):
        base = tempfile.mkdtemp(prefix="copies-test-")
        for i in order:
            events = spark.createDataFrame([copies[i], (None, None, "x", None, "same")], "user_id string, distinct_id string, event_name string, time timestamp, properties string")
            events.coalesce(1).write.mode("append").parquet(base + "/in")
            out = stream_events.streaming_event_dedup(stream_table(spark, base + "/in"), base + "/out", base + "/ckpt")
        assert {r["properties"] for r in out.collect()} == {"same", '{"$insert_id":"i","n":1}'} and out.count() == 2


def test_dedup_is_idempotent(spark, data_dir):
    ev = spark.read.parquet(os.path.join(data_dir, "odd", "product_events.parquet"))
    once = event_dedup(ev)
    assert once.count() == event_dedup(once).count()
    assert once.count() < ev.count()


def test_streaming_hourly_matches_batch(spark, data_dir):
    path = os.path.join(data_dir, "odd", "product_events.parquet")
    base = tempfile.mkdtemp(prefix="hourly-test-")
    streamed = stream_events.streaming_deposit_totals_hourly(stream_table(spark, path), base + "/out", base + "/ckpt")
    from growthlens.plans.events import deposit_events
    from growthlens.functions.numbers import parse_amount_text
    dep = deposit_events(spark.read.parquet(path)).where(F.col("time").isNotNull())
    batch = dep.groupBy(F.window("time", "1 hour").start.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("distinct_id").alias("u"),
        F.sum(parse_amount_text(F.col("amount"))).alias("a"))
    got = {r["window_start"]: (r["deposits"], r["depositors"], r["total_amount"]) for r in streamed.collect()}
    want = {r["w"]: (r["n"], r["u"], r["a"]) for r in batch.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2]
        assert (got[k][2] is None and want[k][2] is None) or abs(got[k][2] - want[k][2]) < 1e-6


def test_streaming_sessions_equal_batch_sessions(spark, data_dir):
    from pyspark.sql import Window
    from growthlens.streaming.sessions import streaming_sessions

    path = os.path.join(data_dir, "odd", "product_events.parquet")
    base = tempfile.mkdtemp(prefix="sessions-test-")
    got = streaming_sessions(stream_table(spark, path), base + "/out", base + "/ckpt")
    ev = spark.read.parquet(path).where(F.col("time").isNotNull())
    w = Window.partitionBy("distinct_id").orderBy("time")
    gap = F.unix_micros("time") - F.unix_micros(F.lag("time").over(w))
    starts = ev.withColumn("_new", F.when(gap.isNull() | (gap > 30 * 60 * 1_000_000), 1).otherwise(0))
    numbered = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = numbered.groupBy("distinct_id", "_sid").agg(
        F.min("time").alias("s"), F.max("time").alias("e"), F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("distinct_id", "s", "e", "n").collect()))


def test_ledger_upsert_replaces_changed_documents_and_resumes(spark, data_dir):
    from growthlens.streaming.ledger import incremental_ledger_upsert
    from growthlens.sources.sinks import list_dirs

    base = tempfile.mkdtemp(prefix="upsert-test-")
    landing = os.path.join(base, "landing")
    src = spark.read.parquet(os.path.join(data_dir, "sf0.001", "cleared_transactions.parquet"))
    first = src.where(F.col("transaction_id").isNotNull()).limit(20)
    first.coalesce(1).write.parquet(landing, mode="append")
    out = incremental_ledger_upsert(stream_table(spark, landing), base + "/table", base + "/ckpt")
    assert out.count() == first.select("transaction_id").distinct().count()
    # A later document for the same ids, settled later, with a new state.
    changed = first.limit(5).withColumn("state", F.lit("reversed")).withColumn(
        "date_settled", F.col("date_settled") + F.expr("INTERVAL 1 DAY"))
    changed.coalesce(1).write.parquet(landing, mode="append")
    out = incremental_ledger_upsert(stream_table(spark, landing), base + "/table", base + "/ckpt")
    states = {r["transaction_id"]: r["state"] for r in out.collect()}
    assert all(states[r["transaction_id"]] == "reversed" for r in changed.collect())
    versions = list_dirs(spark, base + "/table")
    incremental_ledger_upsert(stream_table(spark, landing), base + "/table", base + "/ckpt")
    assert list_dirs(spark, base + "/table") == versions


def test_ledger_latest_state_is_order_free_and_resumes(spark, data_dir):
    from growthlens.streaming.ledger import streaming_ledger_latest_state

    folder = os.path.join(data_dir, "odd")
    base = tempfile.mkdtemp(prefix="state-test-")
    out = streaming_ledger_latest_state(
        stream_table(spark, os.path.join(folder, "cleared_transactions.parquet")),
        stream_table(spark, os.path.join(folder, "uncleared_transactions.parquet")), base + "/out", base + "/ckpt",
    ).collect()
    cleared = spark.read.parquet(os.path.join(folder, "cleared_transactions.parquet"))
    pending = spark.read.parquet(os.path.join(folder, "uncleared_transactions.parquet"))
    ids = cleared.select("transaction_id").union(pending.select("transaction_id")).where(
        F.col("transaction_id").isNotNull()).distinct().count()
    assert len(out) == ids
    both = {r["transaction_id"] for r in out if r["seen_pending"] and r["seen_cleared"]}
    common = cleared.select("transaction_id").intersect(pending.select("transaction_id"))
    assert both == {r[0] for r in common.collect() if r[0] is not None}
    again = streaming_ledger_latest_state(
        stream_table(spark, os.path.join(folder, "cleared_transactions.parquet")),
        stream_table(spark, os.path.join(folder, "uncleared_transactions.parquet")), base + "/out", base + "/ckpt",
    ).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, out), key=str)


def test_finished_hours_are_appended_once(spark, data_dir):
    from growthlens.streaming.upsert import read_appended

    path = os.path.join(data_dir, "odd", "product_events.parquet")
    base = tempfile.mkdtemp(prefix="finished-test-")
    report = stream_events.streaming_deposit_totals_hourly(stream_table(spark, path), base + "/out", base + "/ckpt")
    finished = read_appended(spark, base + "/out_finished", stream_events.FINISHED_SCHEMA)
    rows = {r["window_start"]: tuple(r) for r in report.collect()}
    done = [tuple(r) for r in finished.select(*report.columns).collect()]
    assert done and len(done) == len({d[0] for d in done})
    assert all(rows[d[0]] == d for d in done)
    latest = max(r[1] for r in rows.values())
    assert all(d[1] <= latest - dt.timedelta(days=11) for d in done)
