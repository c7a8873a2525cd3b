"""Journey, latency, time to first deposit, cohorts and event attributes."""

import datetime as dt

from growthlens.plans import events, retention
from growthlens.plans.quality import deposit_event_not_null_test
from tests.builders import rows, schema_of, ts

LEDGER_SCHEMA = "sender_id string, date timestamp, transaction_id string"


def _events(spark, data_dir, recs):
    return rows(spark, schema_of(spark, data_dir, "product_events"), recs)


def _busy_user(spark, data_dir):
    """Made-up events: one user opens the app 150 times among 600 events over five hours, some at one time."""
    start = ts("2024-01-01 10:00")
    busy = [{"distinct_id": "m", "event_name": "login" if i % 4 else "$ae_first_open", "time": start + dt.timedelta(minutes=i // 2)} for i in range(600)]
    others = [{"distinct_id": d, "event_name": name, "time": start + dt.timedelta(hours=i)} for d in "az" for i, name in enumerate(["$ae_first_open", "login"])]
    return _events(spark, data_dir, busy + others), busy


def test_json_attributes_as_written(spark, data_dir):
    # Made-up properties; the last document is deliberately cut short (invalid JSON).
    ev = _events(spark, data_dir, [
        {"distinct_id": "d", "event_name": "$ae_first_open", "time": ts("2024-01-01 10:00"),
         "properties": '{"$city":"X","profession":"p","$os":{"a":1}}'},
        {"distinct_id": "d", "event_name": "account_deposit", "time": ts("2024-01-01 10:00"),
         "properties": '{"amount":150.00,"customer_id":"c1","deposit_type":["x"]}'},
        {"distinct_id": "d", "event_name": "account_deposit", "time": ts("2024-01-01 10:00"),
         "properties": '{"amount":"R 150"'},
    ])
    onboard = events.onboarding_events(ev).collect()[0]
    assert (onboard["city"], onboard["profession"], onboard["os"]) == ("X", None, None)
    deps = sorted(events.deposit_events(ev).collect(), key=lambda r: str(r["amount"]))
    assert [(r["amount"], r["customer_id"], r["deposit_type"]) for r in deps] == [("150.00", "c1", None), (None, None, None)]
    test = deposit_event_not_null_test(events.deposit_events(ev)).collect()[0]
    assert (test["failures"], test["passed"]) == (0, True)


def test_retention_example(spark):
    recs = [("A", ts(f"{d} 12:00"), None) for d in ("2024-01-31", "2024-02-01", "2024-02-15", "2025-01-05")]
    recs += [("B", ts("2024-01-10 12:00"), None), ("B", ts("2024-04-01 12:00"), None), (None, ts("2024-01-02 00:00"), None),
             ("C", None, None)]
    out = retention.retention_cohorts(spark.createDataFrame(recs, LEDGER_SCHEMA)).collect()
    assert out[0]["cohort_date"] is None and all(out[0][f"month_{k}"] is None for k in range(12))
    jan = out[1]
    assert jan["cohort_date"] == dt.date(2024, 1, 1)
    assert [jan[f"month_{k}"] for k in range(12)] == [2, 1, None, 1] + [None] * 8


def test_number_text_comes_from_the_top_level_key(spark, data_dir):
    # Made-up properties where the key also appears inside a nested object first.
    ev = _events(spark, data_dir, [
        {"distinct_id": "d", "event_name": "account_deposit", "time": ts("2024-01-01 10:00"),
         "properties": '{"meta":{"amount":7},"amount":12.50}'},
    ])
    assert events.deposit_events(ev).collect()[0]["amount"] == "12.50"


def test_numbers_stay_as_written_and_text_must_be_one_document(spark, data_dir):
    # Made-up properties: equal nested value, repeated key, text after the document, brackets in strings.
    cases = {
        '{"meta":{"amount":12.5},"amount":12.50}': "12.50",
        '{"a":[{"amount":"}"},"]{"],"b":"\\"amount\\": 3","amount" : 1.0e2}': "1.0e2",
        '{"amount":1} xyz': None, '{"amount":1},{"amount":2}': None, '{"amount":7,"x":1,"x":2}': "7",
        '{"amount":true}': "true", '{"amount":{"v":1}}': None, "": None,
    }
    ev = _events(spark, data_dir, [
        {"distinct_id": str(i), "event_name": "account_deposit", "time": ts("2024-01-01 10:00"), "properties": text}
        for i, text in enumerate(cases)
    ])
    got = {int(r["distinct_id"]): r["amount"] for r in events.deposit_events(ev).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
