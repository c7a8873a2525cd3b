"""Hand-worked ledger cases: rules, measures, merge and day lags."""

from pyspark.sql import functions as F

from growthlens.plans.ledger import CORRECTED_REVENUE_RULES, transaction_ledger
from growthlens.functions.numbers import tagged_number
from tests.builders import num, rows, schema_of, ts

PROFILE_SCHEMA = (
    "full_name_source_customer_collection string, created_at_datetime timestamp, date_issued timestamp, "
    "status_from_cards string, billing_account_type string, customer_id string"
)


def _ledger(spark, data_dir, cleared, uncleared=(), plans=(), rules=None):
    c = rows(spark, schema_of(spark, data_dir, "cleared_transactions"), list(cleared))
    u = rows(spark, schema_of(spark, data_dir, "uncleared_transactions"), list(uncleared))
    p = spark.createDataFrame(list(plans), PROFILE_SCHEMA)
    kwargs = {"rules": rules} if rules else {}
    return transaction_ledger(c, u, p, **kwargs)


def _by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


def test_flexpay_rules_read_cleared_amounts(spark, data_dir):
    out = _by_id(_ledger(spark, data_dir, [
        {"transaction_id": "a", "transaction_type": "flexpay", "credit": num(5), "debit": num(5)},
        {"transaction_id": "b", "transaction_type": "flexpay", "debit": num(5)},
        {"transaction_id": "c", "transaction_type": "flexpay", "credit": num(0), "debit": num(0)},
    ]))
    assert [out[k]["transaction_category"] for k in "abc"] == ["Deposit", "Card Transactions Volume", "Unknown"]


def test_fee_spelling_and_subscriber_plan(spark, data_dir):
    # Customer names here are made up for the test.
    cleared = [
        {"transaction_id": "fee", "transaction_type": "card_replacement_fee", "debit": num(50)},
        {"transaction_id": "eft", "transaction_type": "bank_eft", "debit": num(10), "sender_name": "ann lee"},
        {"transaction_id": "basic", "transaction_type": "bank_eft", "debit": num(10), "sender_name": "Bo Ko"},
    ]
    plans = [("Ann Lee", None, None, None, "Subscriber", None), ("BO KO", None, None, None, "BASIC", None)]
    default = _by_id(_ledger(spark, data_dir, cleared, plans=plans))
    fixed = _by_id(_ledger(spark, data_dir, cleared, plans=plans, rules=CORRECTED_REVENUE_RULES))
    assert default["fee"]["transaction_category"] == "Once-off Revenue" and default["fee"]["mrr_amount"] == 0.0
    assert fixed["fee"]["mrr_amount"] == 50.0
    assert default["eft"]["transaction_category"] == "Unknown"
    assert fixed["eft"]["transaction_category"] == "Transfers"
    b = default["basic"]
    assert (b["transaction_category"], b["revenue_bank_eft"], b["mrr_amount"]) == ("Transfers Revenue", 8.5, 8.5)


def test_pending_only_rows_and_fallback_values(spark, data_dir):
    cleared = [{"transaction_id": "t1", "transaction_type": "monthly_account_fee", "debit": None}]
    uncleared = [
        {"transaction_id": "t1", "transaction_type": "monthly_account_fee", "debit": num(30)},
        {"transaction_id": "p1", "transaction_type": "airtime_purchase", "debit": num(200)},
    ]
    default = _by_id(_ledger(spark, data_dir, cleared, uncleared))
    fixed = _by_id(_ledger(spark, data_dir, cleared, uncleared, rules=CORRECTED_REVENUE_RULES))
    assert default["t1"]["debit"] == 30.0 and default["t1"]["mrr_amount"] is None
    assert default["p1"]["transaction_category"] == "Unknown" and default["p1"]["VAS_revenue"] == 0.0
    assert fixed["p1"]["transaction_category"] == "VAS" and fixed["p1"]["VAS_revenue"] == 5.0


def test_null_ids_never_match(spark, data_dir):
    out = _ledger(spark, data_dir, [{"transaction_id": None, "transaction_type": "salary"}],
                  [{"transaction_id": None, "transaction_type": "salary"}]).collect()
    assert len(out) == 2


def test_first_deposit_is_first_cleared_row_of_any_type(spark, data_dir):
    cleared = [
        {"transaction_id": "x", "transaction_type": "bank_eft", "sender_id": "s", "date": ts("2024-01-01 10:00")},
        {"transaction_id": "y", "transaction_type": "salary", "sender_id": "s", "date": ts("2024-01-05 10:00")},
    ]
    c = rows(spark, schema_of(spark, data_dir, "cleared_transactions"), cleared)
    u = rows(spark, schema_of(spark, data_dir, "uncleared_transactions"), [])
    p = spark.createDataFrame([], PROFILE_SCHEMA)
    only_deposits = transaction_ledger(c, u, p, deposit_types=("salary",)).collect()
    assert {r["first_deposit_date"] for r in only_deposits} == {ts("2024-01-05 10:00").replace(tzinfo=None)}
    out = _ledger(spark, data_dir, [
        {"transaction_id": "x", "transaction_type": "bank_eft", "sender_id": "s", "date": ts("2024-01-01 10:00")},
        {"transaction_id": "y", "transaction_type": "salary", "sender_id": "s", "date": ts("2024-01-05 10:00")},
        {"transaction_id": "z", "transaction_type": "salary", "sender_id": None, "date": ts("2024-02-05 10:00")},
    ], [{"transaction_id": "q", "sender_id": "s", "date": ts("2023-01-01 10:00")}]).collect()
    firsts = {r["transaction_id"]: r["first_deposit_date"] for r in out}
    assert firsts["x"] == firsts["y"] == ts("2024-01-01 10:00").replace(tzinfo=None)
    # A pending-only row belongs to the group of rows without a cleared sender.
    assert firsts["q"] == firsts["z"] == ts("2024-02-05 10:00").replace(tzinfo=None)


def test_day_lags_count_whole_24_hour_days(spark, data_dir):
    # A made-up customer, signed up late in the evening.
    out = _ledger(spark, data_dir, [
        {"transaction_id": "x", "transaction_type": "salary", "sender_id": "s", "sender_name": "Ann Lee",
         "date": ts("2024-01-03 01:00")},
    ], plans=[("Ann Lee", ts("2024-01-01 23:00"), ts("2024-01-02 01:00"), None, None, None)]).collect()[0]
    assert out["Download_to_Account_Issued_in_days"] == 0
    assert out["Account_Issued_to_1st_Deposit_in_days"] == 1
    assert out["Download_to_1st_Deposit_in_days"] == 1


def test_tagged_numbers(spark):
    df = spark.createDataFrame(
        [((3, 4.5, None, "integer"),), ((None, None, "12.5", "string"),), ((None, None, "n/a", "string"),),
         ((None, None, " 12,50", "string"),), ((None, None, "12d", "string"),)],
        "v struct<integer bigint, float double, string string, provided string>",
    )
    got = [r[0] for r in df.select(tagged_number(F.col("v"), ("integer", "float", "string"))).collect()]
    assert got == [3.0, 12.5, None, None, None]


def test_ledger_has_91_columns_in_order(spark, data_dir):
    out = _ledger(spark, data_dir, [{"transaction_id": "x"}])
    assert len(out.columns) == 91
    assert out.columns[:4] == ["date", "download_date", "account_issued_date", "first_deposit_date"]
    assert out.columns[-4:] == ["transaction_category", "revenue_bank_eft", "mrr_amount", "VAS_revenue"]


def test_the_ledger_is_the_same_without_broadcasts(spark, data_dir):
    import os

    from growthlens.plans.identity import customer_profile
    from growthlens.sources.tables import Tables

    t = Tables(spark, os.path.join(data_dir, "odd"))
    profile = customer_profile(t.customers, t.cards, t.product_events)
    cols = ["transaction_id", "sender_id", "date", "download_date", "first_deposit_date", "billing_account_type",
            "transaction_category", "mrr_amount", "debit", "credit"]
    small = transaction_ledger(t.transactions, t.uncleared_transactions, profile).select(*cols).collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = transaction_ledger(t.transactions, t.uncleared_transactions, profile).select(*cols).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, small), key=str) == sorted(map(tuple, large), key=str)


def test_plain_columns_come_from_the_cleared_side(spark, data_dir):
    """Columns that the ledger takes over unchanged, found by name and type, match the cleared entries."""
    from growthlens import jobs
    from growthlens.sources.tables import Tables

    folder = f"{data_dir}/odd"
    ledger = jobs.transaction_ledger(spark, folder)
    source = Tables(spark, folder).transactions
    merged = {"transaction_id", "transaction_type", "sender_id", "merchant_id", "state", "date", "date_settled"}
    plain = [c for c, kind in source.dtypes if (c, kind) in ledger.dtypes and c not in merged]
    assert len(plain) > 50

    def counts(df):
        return {c: df.where(F.col(c).isNotNull()).agg(F.count("*"), F.sum(F.xxhash64(c).cast("decimal(38,0)"))).first() for c in plain}

    once = source.join(source.groupBy("transaction_id").count().where("count = 1"), "transaction_id")
    rows = ledger.join(once.select("transaction_id"), "transaction_id").dropDuplicates(["transaction_id"])
    assert counts(rows) == counts(once)
