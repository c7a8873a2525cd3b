"""Plan shape and result laws: no Python or Cartesian steps, pushed filters, pruned reads, stable results."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from growthlens import jobs
from growthlens.plans import events, identity, ledger, retention
from growthlens.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_filter_reaches_the_scan(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(events.deposit_events(t.product_events))
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,account_deposit)]" in plan


def test_events_are_parsed_once_to_be_quarantined(spark):
    bad = [None, "", "null", "[1]", "5", '{"a":', '{"a":1} x', '{"a":1},"b":2', '{"a":1}] x', '{"a":1}} x']  # made up for this test
    good = ["{}", ' \n{"a":1,"a":2} ', '{"a":1}']
    rows = [(None, "u", "open", dt.datetime(2024, 1, 1), text) for text in [*bad, *good, *good]]
    rows += [(None, "u", None, None, None), (None, "u", "open", None, "{}")]
    table = spark.createDataFrame(rows, "user_id string, distinct_id string, event_name string, time timestamp, properties string")
    clean, quarantined = events.split_malformed_events(table)
    assert sorted(r.properties for r in clean.collect()) == sorted(good + good)
    assert sorted((r.reason, r.properties or "") for r in quarantined.collect()) == sorted(
        [("bad_properties", text or "") for text in bad] + [("null_event_name", ""), ("null_time", "{}")]
    )
    # Inside an array and inside an object, each once.
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 2


def test_retention_laws_and_partitioning_independence(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    profile = identity.customer_profile(t.customers, t.cards, t.product_events)
    priced = ledger.transaction_ledger(t.transactions, t.uncleared_transactions, profile).cache()
    cohorts = retention.retention_cohorts(priced).collect()
    dated_senders = priced.where(F.col("sender_id").isNotNull() & F.col("date").isNotNull()).select(
        "sender_id").distinct().count()
    assert sum(r["month_0"] or 0 for r in cohorts if r["cohort_date"] is not None) == dated_senders
    for r in cohorts:
        cells = [r[f"month_{k}"] for k in range(12)]
        assert all(c is None or c <= (r["month_0"] or 0) for c in cells)
    reshuffled = retention.retention_cohorts(priced.repartition(7, "transaction_id")).collect()
    assert sorted(map(tuple, reshuffled), key=str) == sorted(map(tuple, cohorts), key=str)


def test_unique_ids_reconcile_to_their_union(spark):
    cleared = spark.createDataFrame([("a", 1), ("b", 2)], "transaction_id string, x int")
    pending = spark.createDataFrame([("b", 3), ("c", 4)], "transaction_id string, x int")
    merged = ledger.reconcile_ledgers(cleared, pending).select(
        F.coalesce("transaction_id", "u_transaction_id").alias("id")).collect()
    assert sorted(r["id"] for r in merged) == ["a", "b", "c"]


def test_top1_per_key_combines_inside_tasks_before_the_shuffle(spark):
    from growthlens.operators.relational import asc, top1_per_key

    # A third of the rows share one key.
    rows = [("hot", i, f"v{i}") for i in range(300)] + [(f"k{i}", i, f"v{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    out = top1_per_key(df, ["k"], [asc("t")])
    plan = _plan(out)
    assert "partial_min" in plan
    got = {r["k"]: (r["t"], r["v"]) for r in out.collect()}
    assert got["hot"] == (0, "v0") and len(got) == 601


def test_null_ledger_keys_are_spread_not_hashed_together(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    profile = identity.customer_profile(t.customers, t.cards, t.product_events)
    plan = _plan(ledger.transaction_ledger(t.transactions, t.uncleared_transactions, profile))
    assert "xxhash64" in plan


def _scanned(df, table) -> list[int]:
    """How many columns each scan of ``table`` reads."""
    scans = re.findall(r"FileScan parquet \[([^\]]*)\].*?(\w+)\.parquet", _plan(df))
    return [columns.count("#") for columns, name in scans if name == table]


def test_revenue_reports_scan_the_ledger_once_and_read_only_its_few_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.debug.maxToStringFields", "500")
    try:
        (ledger_columns,) = _scanned(jobs.revenue_by_month_category(spark, folder), "cleared_transactions")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert ledger_columns <= 10
