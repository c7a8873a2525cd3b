"""The lending book, the money trail and shared conversions against step-by-step versions on the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from growthlens import jobs
from growthlens.plans.balances import cash_advance_book
from growthlens.plans.networks import money_trail
from growthlens.sources.tables import Tables
from growthlens.streaming.onboarding import stalled_onboarding
from tests.helpers import assert_same_rows

MONEY = "struct<integer:bigint,float:double>"
ENTRY = f"transaction_id string, transaction_type string, sender_id string, receiver_id string, date timestamp, debit {MONEY}, credit {MONEY}"


def day(n, hour=0):
    return dt.datetime(2024, 3, 1, hour) + dt.timedelta(days=n)


def entry(tid, kind, sender, date, debit=None, credit=None, receiver=None):
    return tid, kind, sender, receiver, date, (None, debit), (None, credit)


def number(tagged):
    return None if tagged is None else tagged["integer"] if tagged["integer"] is not None else tagged["float"]


def step_by_step_book(rows):
    """Pay off each sender's advances one repayment at a time, in cents."""
    latest = max((r["date"] for r in rows if r["date"]), default=None)
    entries = defaultdict(list)
    for r in {str(r): r for r in rows}.values():
        lends = r["transaction_type"] in ("advance_transfer", "credit_transfer")
        if not (lends or r["transaction_type"] == "advance_payback") or r["sender_id"] is None or r["date"] is None:
            continue
        amount = number(r["credit"] if lends else r["debit"])
        cents = 0 if amount is None else int((Decimal(str(amount)) * 100).quantize(Decimal(1), ROUND_HALF_UP))
        if cents > 0:
            entries[r["sender_id"]].append((r["date"], not lends, r["transaction_id"] is not None, r["transaction_id"] or "", cents))
    out = []
    for sender, own in entries.items():
        book = []
        for date, repays, named, tid, cents in sorted(own):
            if not repays:
                book.append([tid if named else None, sender, date, cents, 0, None])
                continue
            for advance in book:
                paid = min(cents, advance[3] - advance[4])
                cents -= paid
                advance[4] += paid
                if paid and advance[3] == advance[4]:
                    advance[5] = date
        out += [(t, s, at, lent / 100, paid / 100, (lent - paid) / 100, end, ((end or latest) - at).days) for t, s, at, lent, paid, end in book]
    return out


def test_lending_book_pays_the_oldest_debt_first(spark):
    rows = [
        entry("r0", "advance_payback", "a", day(0), debit=500.0),  # nothing owed yet
        entry("l1", "advance_transfer", "a", day(1), credit=100.0), entry("l2", "credit_transfer", "a", day(2), credit=70.0),
        entry("r1", "advance_payback", "a", day(3), debit=120.0), entry("r1", "advance_payback", "a", day(3), debit=120.0),
        entry("l3", "advance_transfer", "b", day(4), credit=10.0), entry("r2", "advance_payback", "b", day(4), debit=30.0),
        entry("l4", "advance_transfer", "b", day(5), credit=10.0), entry(None, "advance_transfer", "b", day(6), credit=-1.0), entry("x", "salary", "c", day(9)),
    ]
    got = {r.transaction_id: (r.repaid, r.outstanding, r.settled_at, r.days_open) for r in cash_advance_book(spark.createDataFrame(rows, ENTRY)).collect()}
    assert got == {"l1": (100.0, 0.0, day(3), 2), "l2": (20.0, 50.0, None, 7), "l3": (10.0, 0.0, day(4), 0), "l4": (0.0, 10.0, None, 4)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lending_book_of_all_entries(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    expected = step_by_step_book(Tables(spark, folder).transactions.collect())
    assert expected
    assert_same_rows(jobs.cash_advance_book(spark, folder).collect(), expected)


def step_by_step_trail(flagged, transfers):
    """Follow all transfers in order of time; those at one instant do not feed each other."""
    reached, total, hops = {}, Counter(), {}
    for date in sorted({t[2] for t in transfers}):
        new = []
        for sender, receiver, at, amount in transfers:
            if at == date and (sender in flagged or sender in reached):
                new.append((receiver, amount, 1 if sender in flagged else hops[sender] + 1))
        for receiver, amount, n in new:
            if receiver not in flagged:
                total[receiver] += amount
        for receiver, _, n in new:
            if receiver not in flagged:
                reached.setdefault(receiver, date)
                hops[receiver] = min(n, hops.get(receiver, n))
    return [(a, reached[a], hops[a], float(total[a])) for a in reached]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_money_trail_of_all_transfers(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    t = Tables(spark, folder)
    flagged = {r[0] for r in t.customers.where("fraud_risk.status_level = 'high'").select("bank_account.card_holder_id").collect()} - {None}
    rows = {str(r): r for r in t.transactions.where("transaction_type in ('peer_to_peer', 'bank_eft') and sender_id != receiver_id and date is not null").collect()}
    transfers = [(r["sender_id"], r["receiver_id"], r["date"], number(r["debit"]) or 0) for r in rows.values()]
    assert_same_rows(jobs.fraud_money_trail(spark, folder).collect(), step_by_step_trail(flagged, transfers))


def test_money_trail_needs_later_transfers(spark):
    customers = spark.createDataFrame([(("A",), ("high",)), (("Z",), ("low",))], "bank_account struct<card_holder_id:string>, fraud_risk struct<status_level:string>")
    moves = [("A", "B", 2, 5.0), ("B", "C", 1, 1.0), ("B", "D", 3, 4.0), ("D", "E", 3, 1.0), ("D", "F", 9, 2.0), ("A", "F", 20, 1.0), ("F", "A", 21, 1.0), ("F", "B", 22, 1.0)]
    rows = [entry(str(i), "peer_to_peer", a, day(n), debit=m, receiver=b) for i, (a, b, n, m) in enumerate(moves)]
    got = {r.account_id: (r.first_reached, r.hops, r.received) for r in money_trail(customers, spark.createDataFrame(rows, ENTRY)).collect()}
    assert got == {"B": (day(2), 1, 6.0), "D": (day(3), 2, 4.0), "F": (day(9), 1, 3.0)}


def test_money_trail_needs_no_broadcast(spark):
    customers = spark.createDataFrame([(("A",), ("high",))], "bank_account struct<card_holder_id:string>, fraud_risk struct<status_level:string>")
    moves = spark.createDataFrame([entry("1", "peer_to_peer", "A", day(1), debit=5.0, receiver="B"), entry("2", "peer_to_peer", "B", day(2), debit=3.0, receiver="C")], ENTRY)
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast of a table fails
    try:
        assert {(r.account_id, r.hops, r.received) for r in money_trail(customers, moves).collect()} == {("B", 1, 5.0), ("C", 2, 3.0)}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_late_deposit_takes_a_user_off_the_list(spark, tmp_path):
    schema = "distinct_id string, event_name string, time timestamp"
    batches = [
        [("a", "$ae_first_open", day(0)), ("b", "$ae_first_open", day(1)), ("b", "account_issued", day(2)), ("c", "$ae_first_open", day(3)), ("z", "login", day(9))],
        [("a", "account_deposit", day(-5)), ("b", "account_issued", day(1)), (None, None, None)],
        [("z", "login", day(10))],
    ]
    source = str(tmp_path / "events")
    lists = []
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        stalled = stalled_onboarding(spark.readStream.schema(schema).parquet(source), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        lists.append({tuple(r) for r in stalled.collect()})
    b = ("b", day(1), "issued", day(1))
    assert lists == [{("a", day(0), "opened", day(0)), ("b", day(1), "issued", day(2))}, {b}, {b, ("c", day(3), "opened", day(3))}]
