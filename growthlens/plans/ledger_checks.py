"""Checks and operational reports over the raw ledgers: balance continuity,
duplicates, reconciliation of cleared and pending entries, settlement lag,
receiving banks, velocity bursts and app-versus-ledger deposits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.dates import month_label, seconds_between, to_utc_day
from growthlens.functions.numbers import tagged_number, tagged_number_of
from growthlens.operators.relational import spread_null_key
from growthlens.plans.ledger import classify


def balance_continuity_check(cleared: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Entries whose balance after payment differs from before - debit + credit by more than ``tolerance``."""
    before = tagged_number(F.col("running_account_balance_before_payment"))
    after = tagged_number(F.col("running_account_balance_after_payment"))
    debit = tagged_number(F.col("debit"))
    credit = tagged_number(F.col("credit"))
    rows = cleared.select(
        "transaction_id", "sender_id", (before - debit + credit).alias("expected"), after.alias("actual")
    )
    return rows.where(
        F.col("expected").isNotNull()
        & F.col("actual").isNotNull()
        & (F.abs(F.col("expected") - F.col("actual")) > F.lit(tolerance))
    ).withColumn("difference", F.col("actual") - F.col("expected"))


def duplicate_transaction_report(cleared: DataFrame) -> DataFrame:
    """Ids with more than one cleared row, and whether all copies are identical.

    Repeated ids are found on the id column alone; only their rows are
    then compared whole. Copies are identical when the smallest and largest
    whole row of the id are equal (NULL equal to NULL), which needs two
    running values per id rather than the set of its rows.
    """
    keyed = cleared.where(F.col("transaction_id").isNotNull())
    repeated = (
        keyed.groupBy(F.col("transaction_id").alias("_id")).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    rows = keyed.join(repeated, keyed["transaction_id"] == repeated["_id"], "left_semi")
    row = F.struct(*[F.col(c) for c in cleared.columns])
    compared = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    return compared.select("transaction_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def ledger_reconciliation_report(cleared: DataFrame, uncleared: DataFrame) -> DataFrame:
    """Per transaction id: cleared, pending or both, row counts, and type or debit disagreement.

    Each side is aggregated per id first (counts and the min and max of the
    type and debit, NULL encoded so two NULLs compare equal), then the two
    summaries are fully joined one to one. Sides disagree when the union of
    their values has more than one element.
    """
    def summary(df: DataFrame, prefix: str) -> DataFrame:
        debit = tagged_number_of(df, "debit")
        # Encode NULL as a value that sorts apart, so NULL = NULL.
        t = F.struct(F.col("transaction_type").isNull().alias("n"), F.col("transaction_type").alias("v"))
        d = F.struct(debit.isNull().alias("n"), debit.alias("v"))
        return (
            df.where(F.col("transaction_id").isNotNull())
            .groupBy(F.col("transaction_id").alias(prefix + "id"))
            .agg(
                F.count(F.lit(1)).alias(prefix + "rows"),
                F.min(t).alias(prefix + "tmin"), F.max(t).alias(prefix + "tmax"),
                F.min(d).alias(prefix + "dmin"), F.max(d).alias(prefix + "dmax"),
            )
        )

    c = summary(cleared, "c_")
    u = summary(uncleared, "u_")
    both = c.join(u, c["c_id"] == u["u_id"], "full")
    on_both = F.col("c_id").isNotNull() & F.col("u_id").isNotNull()

    def mismatch(a: str) -> F.Column:
        lo = F.least(F.col(f"c_{a}min"), F.col(f"u_{a}min"))
        hi = F.greatest(F.col(f"c_{a}max"), F.col(f"u_{a}max"))
        return on_both & (lo != hi)

    return both.select(
        F.coalesce("c_id", "u_id").alias("transaction_id"),
        F.when(on_both, "both").when(F.col("c_id").isNotNull(), "cleared_only").otherwise("uncleared_only").alias(
            "status"
        ),
        F.coalesce(F.col("c_rows"), F.lit(0)).cast("bigint").alias("cleared_rows"),
        F.coalesce(F.col("u_rows"), F.lit(0)).cast("bigint").alias("uncleared_rows"),
        F.coalesce(mismatch("t"), F.lit(False)).alias("type_mismatch"),
        F.coalesce(mismatch("d"), F.lit(False)).alias("debit_mismatch"),
    )


def settlement_lag_summary(cleared: DataFrame) -> DataFrame:
    """Count, minimum, mean and maximum seconds from booking to settlement per type."""
    lag = seconds_between(F.col("date"), F.col("date_settled"))
    return (
        cleared.where(F.col("date").isNotNull() & F.col("date_settled").isNotNull())
        .groupBy("transaction_type")
        .agg(
            F.count(F.lit(1)).alias("settled"),
            F.min(lag).alias("min_seconds"),
            F.avg(lag).alias("avg_seconds"),
            F.max(lag).alias("max_seconds"),
        )
    )


def top_receiving_banks(cleared: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` receiving banks of outgoing bank transfers by count, then value, then name."""
    per_bank = (
        cleared.where((F.col("transaction_type") == "bank_eft") & F.col("receiver_bank_name").isNotNull())
        .groupBy(F.upper(F.regexp_replace("receiver_bank_name", r"^\s+|\s+$", "")).alias("bank"))
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum(tagged_number(F.col("debit"))).alias("value"))
    )
    ranked = per_bank.orderBy(
        F.col("transfers").desc(), F.col("value").desc_nulls_last(), F.col("bank").asc()
    ).limit(top)
    w = Window.orderBy(F.col("transfers").desc(), F.col("value").desc_nulls_last(), F.col("bank").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "bank", "transfers", "value")


def transaction_velocity_alerts(cleared: DataFrame, threshold: int = 5, window_seconds: int = 3600) -> DataFrame:
    """Sender bursts: rows with at least ``threshold`` rows of the sender in [date, date + 1 hour).

    Rows are first counted per (sender, exact time). A range frame over that
    per-sender timeline counts the rows in the following hour. The timeline
    is partitioned by sender and hour bucket: a row's hour window spans its
    own bucket and the next, so each bucket also receives a copy of the next
    bucket's rows, and no partition holds more than two hours of one sender.
    """
    per_instant = (
        cleared.where(F.col("sender_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("sender_id", "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_us", F.unix_micros(F.col("date")))
    )
    span = int(window_seconds) * 1_000_000
    bucketed = per_instant.withColumn("_b", F.floor(F.col("_us") / F.lit(span)))
    # Each row belongs to its own bucket (as an anchor) and to the previous one (as a follower).
    anchors = bucketed.withColumn("_home", F.lit(True))
    followers = bucketed.withColumn("_b", F.col("_b") - 1).withColumn("_home", F.lit(False))
    timeline = anchors.unionByName(followers)
    w = Window.partitionBy("sender_id", "_b").orderBy("_us").rangeBetween(0, span - 1)
    counted = timeline.withColumn("tx_count", F.sum("n").over(w))
    return counted.where(F.col("_home") & (F.col("tx_count") >= threshold)).select(
        "sender_id", F.col("date").alias("burst_start"), F.col("tx_count").cast("bigint")
    )


#: Ledger types that are deposits into an account.
LEDGER_DEPOSIT_TYPES = ("salary", "account_deposit", "one_voucher_redeem", "absa_atm_deposit")


def deposit_events_vs_ledger(deposits: DataFrame, cleared: DataFrame) -> DataFrame:
    """App-reported deposits versus ledger deposit entries per customer id and UTC day."""
    app = (
        deposits.where(F.col("customer_id").isNotNull() & F.col("time").isNotNull())
        .groupBy("customer_id", to_utc_day(F.col("time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("app_deposits"))
    )
    led = (
        cleared.where(
            F.col("sender_id").isNotNull()
            & F.col("date").isNotNull()
            & F.col("transaction_type").isin(*LEDGER_DEPOSIT_TYPES)
        )
        .groupBy(F.col("sender_id").alias("customer_id"), to_utc_day(F.col("date")).alias("day"))
        .agg(F.count(F.lit(1)).alias("ledger_deposits"))
    )
    both = app.join(led, ["customer_id", "day"], "full")
    a = F.coalesce(F.col("app_deposits"), F.lit(0)).cast("bigint")
    lg = F.coalesce(F.col("ledger_deposits"), F.lit(0)).cast("bigint")
    return both.select(
        "customer_id",
        "day",
        a.alias("app_deposits"),
        lg.alias("ledger_deposits"),
        F.when((a > 0) & (lg > 0), "matched").when(a > 0, "app_only").otherwise("ledger_only").alias("status"),
    )


#: Age buckets of pending entries, in days: label and inclusive lower bound.
AGE_BUCKETS = (("0-1d", 0), ("2-7d", 2), ("8-30d", 8), ("31-90d", 31), ("90d+", 91))


def pending_entry_aging(cleared: DataFrame, uncleared: DataFrame) -> DataFrame:
    """Pending entries that never cleared, by type and age, as of the latest date in either ledger.

    A pending entry has cleared when a cleared entry shares its id; entries
    without an id cannot clear. Age is whole 24-hour days from the entry's
    date to the as-of date (a scalar subquery); undated entries form their
    own ``undated`` bucket. Returns (transaction_type, age_bucket, entries, debit_total).
    """
    as_of = (
        cleared.select("date").unionByName(uncleared.select("date")).agg(F.max("date")).scalar()
    )
    cleared_ids = cleared.where(F.col("transaction_id").isNotNull()).select(
        F.col("transaction_id").alias("_cid")
    ).distinct()
    # Entries without an id are spread over partitions by a marker key that matches no id.
    keyed = uncleared.withColumn(
        "_k", spread_null_key(F.col("transaction_id"), F.col("date"), F.col("sender_id"), F.col("transaction_type"))
    )
    pending = keyed.join(cleared_ids, keyed["_k"] == cleared_ids["_cid"], "left_anti").drop("_k")
    pending = pending.withColumn("_age", F.timestamp_diff("DAY", F.col("date"), as_of))
    bucket = F.lit("undated")
    for label, low in AGE_BUCKETS:  # the last (highest) bound is tested first
        bucket = F.when(F.col("_age") >= low, F.lit(label)).otherwise(bucket)
    return pending.groupBy("transaction_type", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum(tagged_number_of(uncleared, "debit")).alias("debit_total")
    )


def ledger_category_reconciliation(cleared: DataFrame, uncleared: DataFrame) -> DataFrame:
    """Cleared and pending entries and volume per month and category, and the pending part that never cleared.

    Every row of either ledger is an entry of its own month and category;
    repeats count. Volume is debit plus credit. A pending entry has cleared when
    any cleared entry has its id; one without an id never does.
    """
    def entries(side: DataFrame, never: Column) -> DataFrame:
        debit, credit = tagged_number_of(side, "debit"), tagged_number_of(side, "credit")
        return side.select(
            month_label(F.col("date")).alias("month"),
            classify(F.col("transaction_type"), debit, credit, F.lit(None).cast("string")).alias("category"),
            (F.coalesce(debit, F.lit(0.0)) + F.coalesce(credit, F.lit(0.0))).alias("volume"), never.alias("never"),
        )

    ids = cleared.where("transaction_id is not null").select(F.col("transaction_id").alias("_cleared_id")).distinct()
    keyed = uncleared.select(
        "date", "transaction_type", "debit", "credit",
        spread_null_key(F.col("transaction_id"), F.col("date"), F.col("sender_id"), F.col("transaction_type")).alias("_key"),
    )
    pending = keyed.join(ids, F.col("_key") == F.col("_cleared_id"), "left")
    both = entries(cleared, F.lit(None).cast("boolean")).unionByName(entries(pending, F.col("_cleared_id").isNull()))
    sides = {"cleared": F.col("never").isNull(), "pending": F.col("never").isNotNull(), "never_cleared": F.col("never")}
    measures = []
    for name, own in sides.items():
        measures += [F.count(F.when(own, 1)).alias(f"{name}_entries"), F.sum(F.when(own, F.col("volume")).otherwise(0.0)).alias(f"{name}_volume")]
    return both.groupBy("month", "category").agg(*measures)
