"""Reruns and later micro-batches replace what they should."""

import datetime as dt

from growthlens import jobs
from growthlens.session import work_dir
from growthlens.sources import exports, sinks
from growthlens.streaming.events import FINISHED_SCHEMA, streaming_deposit_totals_hourly
from growthlens.streaming.ledger import incremental_ledger_upsert
from growthlens.streaming import upsert
from growthlens.streaming.upsert import bucket_folders, read_appended, read_upserted, stream_table, upsert_batch
from tests.builders import rows, schema_of, ts


def test_rows_with_null_keys_are_replaced_by_a_later_batch(spark):
    location = work_dir(spark, "upsert")
    schema = "source string, device string, opens long"
    upsert_batch(spark.createDataFrame([(None, "d1", 1), ("ads", "d2", 1)], schema), location, ["source", "device"], 0)
    later = spark.createDataFrame([(None, "d1", 2), ("ads", None, 1)], schema)
    for _ in range(2):  # the second call is a replay
        upsert_batch(later, location, ["source", "device"], 1)
    assert {tuple(r) for r in read_upserted(spark, location).collect()} == {(None, "d1", 2), ("ads", "d2", 1), ("ads", None, 1)}


def test_a_snapshot_rerun_minutes_later_wins(spark, monkeypatch):
    root = work_dir(spark, "snapshots")
    start = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)

    class Clock(dt.datetime):
        minutes = 0

        @classmethod
        def now(cls, tz=None):
            return start + dt.timedelta(minutes=cls.minutes)

    monkeypatch.setattr(sinks.dt, "datetime", Clock)
    tables = {"cards": spark.range(3), "customers": spark.range(5)}
    exports.snapshot_export(tables, root, "2024-05-01")
    for minutes in (5, 9, 70):
        Clock.minutes = minutes
        got = exports.snapshot_export({"cards": spark.range(minutes)}, root, "2024-05-01").collect()
        assert [(r.collection, r.row_count) for r in got] == [("cards", minutes)]


def test_a_rebuilt_table_has_the_new_rows(spark):
    source, warehouse = work_dir(spark, "source"), work_dir(spark, "warehouse")
    spark.range(4).write.parquet(f"{source}/year=2024/month=1")
    assert sinks.materialize_table(spark.read.parquet(source), warehouse, "t").count() == 4
    spark.range(2).write.parquet(f"{source}/year=2024/month=2")
    sinks.materialize_table(spark.read.parquet(source), warehouse, "t")
    assert sinks.read_table(spark, f"{warehouse}/t").count() == 6


def test_a_one_key_update_leaves_the_other_buckets_alone(spark):
    location = work_dir(spark, "upsert")
    upsert_batch(spark.range(300).selectExpr("id", "0 as n"), location, ["id"], 0)
    before = bucket_folders(spark, location)
    upsert_batch(spark.range(1).selectExpr("id", "1 as n"), location, ["id"], 1)
    after = bucket_folders(spark, location)
    assert len([b for b in after if after[b] != before[b]]) == 1
    got = read_upserted(spark, location)
    assert got.count() == 300 and [r.id for r in got.where("n = 1").collect()] == [0]


def test_buckets_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(upsert, "ROWS_A_BUCKET", 10)
    location = work_dir(spark, "upsert")
    for batch in range(4):
        upsert_batch(spark.range(100 * batch, 100 * batch + 150).selectExpr("id", f"{batch} as n"), location, ["id"], batch)
    folders = bucket_folders(spark, location)
    upsert_batch(spark.range(2).selectExpr("id", "9 as n"), location, ["id"], 4)
    after = bucket_folders(spark, location)
    assert len(folders) > 40 and sum(after[b] != folders[b] for b in after) <= 2
    assert {(r.id, r.n) for r in read_upserted(spark, location).collect()} == {(i, 9 if i < 2 else min(3, i // 100)) for i in range(450)}


def test_documents_that_arrive_late_do_not_replace_newer_ones(spark, data_dir):
    base = work_dir(spark, "late")
    cleared, pending = (schema_of(spark, data_dir, f"{kind}_transactions") for kind in ("cleared", "uncleared"))
    batches = [
        ([("a", "settled", "2024-01-03 00:00")], [("a", "waiting", "2024-01-09 00:00"), ("b", "waiting", "2024-01-01 00:00")]),
        ([("a", "created", "2024-01-02 00:00")], [("b", "held", "2024-01-02 00:00")]),
    ]
    for batch in batches:
        for name, schema, entries in zip(("cleared", "pending"), (cleared, pending), batch):
            docs = [{"transaction_id": i, "state": state, "date": ts(day)} for i, state, day in entries]
            rows(spark, schema, docs).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
        out = incremental_ledger_upsert(
            stream_table(spark, f"{base}/cleared"), f"{base}/table", f"{base}/checkpoint", stream_table(spark, f"{base}/pending")
        )
    assert {(r.transaction_id, r.state, r.cleared) for r in out.collect()} == {("a", "settled", True), ("b", "held", False)}


def test_an_hour_is_finished_only_when_no_deposit_can_join_it(spark, data_dir):
    base = work_dir(spark, "hours")
    schema = schema_of(spark, data_dir, "product_events")
    # The watermark is 11 days behind the latest deposit: 10:05 on the 1st, then 11:05.
    for days in (["2024-01-01 10:30", "2024-01-12 10:05"], ["2024-01-01 10:40", "2024-01-12 11:05"]):
        events = [{"event_name": "account_deposit", "distinct_id": "u", "time": ts(day), "properties": "{}"} for day in days]
        rows(spark, schema, events).coalesce(1).write.mode("append").parquet(f"{base}/events")
        streaming_deposit_totals_hourly(stream_table(spark, f"{base}/events"), f"{base}/out", f"{base}/checkpoint")
        finished = [(r.window_start.hour, r.deposits) for r in read_appended(spark, f"{base}/out_finished", FINISHED_SCHEMA).collect()]
        assert finished == ([] if days[0].endswith("30") else [(10, 2)])


def test_with_an_output_folder_set_a_second_run_replaces_the_table(spark, data_dir):
    root = work_dir(spark, "output")
    spark.conf.set("spark.growthlens.output.dir", root)
    try:
        counts = [jobs.card_accounts(spark, f"{data_dir}/sf0.001").count() for _ in range(2)]
        streamed = [jobs.streaming_first_open_counts(spark, f"{data_dir}/sf0.001").collect() for _ in range(2)]
    finally:
        spark.conf.unset("spark.growthlens.output.dir")
    assert counts[0] == counts[1] == sinks.read_table(spark, f"{root}/tables/card_accounts").count()
    assert sorted(map(str, streamed[0])) == sorted(map(str, streamed[1]))
