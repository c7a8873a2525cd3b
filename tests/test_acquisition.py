import datetime as dt


from growthlens.plans.acquisition import cost_per_install, download_attribution
from tests.builders import rows, schema_of, ts


def _inputs(spark, data_dir):
    ads = rows(spark, schema_of(spark, data_dir, "ad_stats"), [
        {"segments_date": dt.date(2024, 1, 9), "campaign_id": 1, "ad_group_id": 1, "metrics_cost_micros": 10_000_000},
        {"segments_date": dt.date(2024, 1, 9), "campaign_id": 1, "ad_group_id": 2, "metrics_cost_micros": 20_000_000},
        {"segments_date": dt.date(2024, 1, 10), "campaign_id": 1, "ad_group_id": 1, "metrics_cost_micros": 5_000_000},
        {"segments_date": dt.date(2024, 1, 11), "campaign_id": 1, "ad_group_id": 1, "metrics_cost_micros": 1},
    ])
    inst = rows(spark, schema_of(spark, data_dir, "installs"), [
        {"date_created": ts("2024-01-09 01:00"), "installs": 1},
        {"date_created": ts("2024-01-09 12:00"), "installs": 2},
        {"date_created": ts("2024-01-09 23:59"), "installs": 3},
        {"date_created": ts("2024-01-10 05:00"), "installs": 0},
        {"date_created": ts("2024-01-12 05:00"), "installs": 4},
    ])
    return ads, inst


def test_cost_per_install_multiplies_rows_of_a_day(spark, data_dir):
    ads, inst = _inputs(spark, data_dir)
    out = {r["date_created"]: r for r in cost_per_install(ads, inst).collect()}
    assert set(out) == {dt.date(2024, 1, 9), dt.date(2024, 1, 10)}
    day = out[dt.date(2024, 1, 9)]
    assert (day["total_installs"], day["total_ad_spend"], day["cost_per_install"]) == (12, 90.0, 7.5)
    assert out[dt.date(2024, 1, 10)]["cost_per_install"] is None


def test_cost_per_install_daily_sums(spark, data_dir):
    ads, inst = _inputs(spark, data_dir)
    day = [r for r in cost_per_install(ads, inst, fanout=False).collect() if r["date_created"] == dt.date(2024, 1, 9)][0]
    assert (day["total_installs"], day["total_ad_spend"], day["cost_per_install"]) == (6, 30.0, 5.0)


def test_download_attribution_cap_is_ordered_and_exact_name(spark, data_dir):
    schema = schema_of(spark, data_dir, "app_events")
    base = {"event_timestamp": 1, "user_pseudo_id": "u"}
    recs = [dict(base, event_date=f"202401{d:02d}", event_name="first_open") for d in range(1, 6)]
    recs.append(dict(base, event_date="20240101", event_name="First_Open"))
    out = download_attribution(rows(spark, schema, recs), limit=3).collect()
    assert [r["event_date"] for r in out] == ["20240101", "20240102", "20240103"]
    assert all(r["manual_campaign"] is None for r in out)


def test_nested_fields_are_pruned_in_the_scan(spark, data_dir):
    df = download_attribution(spark.read.parquet(f"{data_dir}/sf0.001/app_events.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "user_pseudo_id" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan


def test_shards_are_read_as_one_table_and_pruned_by_day(spark, data_dir):
    import tempfile

    from growthlens.sources.tables import scan_shards

    folder = tempfile.mkdtemp(prefix="shards-test-")
    src = spark.read.parquet(f"{data_dir}/sf0.001/app_events.parquet")
    for day in ("20240101", "20240102", "20240103"):
        src.limit(3).write.parquet(f"{folder}/events_{day}")
    assert scan_shards(spark, f"{folder}/events_").count() == 9
    assert scan_shards(spark, f"{folder}/events_", first_day="20240102").count() == 6
    assert scan_shards(spark, f"{folder}/events_", "20240101", "20240101").count() == 3
