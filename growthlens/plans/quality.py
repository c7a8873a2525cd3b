"""Data tests. Each test counts offending rows; it passes at zero."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.plans.ledger import DEFAULT_RULES


def _report(spark, results: list[tuple[str, Column, DataFrame]]) -> DataFrame:
    """One row per test from ``(name, failures expression, input)``.

    Tests over the same input are computed in one aggregation, so each
    input is scanned once however many tests read it.
    """
    groups: dict[int, tuple[DataFrame, list[tuple[str, Column]]]] = {}
    for name, failures, df in results:
        groups.setdefault(id(df), (df, []))[1].append((name, failures))
    rows = None
    for df, tests in groups.values():
        agg = df.agg(*[F.coalesce(f, F.lit(0)).cast("bigint").alias(f"_t{i}") for i, (_, f) in enumerate(tests)])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("test"), F.col(f"_t{i}").alias("failures")) for i, (name, _) in enumerate(tests)
        ])).alias("r")).select("r.test", "r.failures")
        rows = stacked if rows is None else rows.unionByName(stacked)
    return rows.select("test", "failures", (F.col("failures") == 0).alias("passed"))


def not_null_check(df: DataFrame, column: str, test_name: str | None = None) -> DataFrame:
    """The not-null test of one column."""
    name = test_name or f"not_null_{column}"
    return _report(df.sparkSession, [(name, F.count_if(F.col(column).isNull()), df)])


def deposit_event_not_null_test(deposits: DataFrame) -> DataFrame:
    """The deposit model's event name is never NULL."""
    return not_null_check(deposits, "event_name", "not_null_deposit_events_event_name")


#: Ledger types the rules know about.
KNOWN_TRANSACTION_TYPES = tuple(dict.fromkeys(t for r in DEFAULT_RULES for t in r.types))


def _repeated_rows(df: DataFrame, key: Column) -> DataFrame:
    """Rows whose key occurs more than once (every copy counts); NULL keys compare equal only if asked."""
    per_key = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.where(F.col("_n") > 1).select(F.col("_n").alias("_rows"))


def ledger_quality_tests(cleared: DataFrame, cards: DataFrame) -> DataFrame:
    """Ids present and unique, known types, dated rows, and senders that hold a card."""
    dupes = _repeated_rows(cleared.where(F.col("transaction_id").isNotNull()), F.col("transaction_id"))
    card_ids = cards.select(F.col("customer_id").alias("_card")).where(F.col("_card").isNotNull()).distinct()
    orphans = cleared.where(F.col("sender_id").isNotNull()).join(
        card_ids, F.col("sender_id") == F.col("_card"), "left_anti"
    )
    ttype = F.col("transaction_type")
    return _report(
        cleared.sparkSession,
        [
            ("not_null_transaction_id", F.count_if(F.col("transaction_id").isNull()), cleared),
            ("unique_transaction_id", F.sum("_rows"), dupes),
            (
                "accepted_values_transaction_type",
                F.count_if(ttype.isNull() | ~ttype.isin(*KNOWN_TRANSACTION_TYPES)),
                cleared,
            ),
            ("not_null_date", F.count_if(F.col("date").isNull()), cleared),
            ("relationships_sender_id", F.count(F.lit(1)), orphans),
        ],
    )


def profile_quality_tests(customers: DataFrame, profile: DataFrame) -> DataFrame:
    """Tests on customer documents and the built profile."""
    dup_uid = _repeated_rows(customers, F.col("u_id"))
    dup_name = _repeated_rows(profile, F.col("full_name_source_customer_collection"))
    return _report(
        customers.sparkSession,
        [
            ("unique_u_id", F.sum("_rows"), dup_uid),
            ("not_null_created_at", F.count_if(F.col("created_at.date_time").isNull()), customers),
            (
                "not_null_full_name",
                F.count_if(F.col("first_name").isNull() | F.col("last_name").isNull()),
                customers,
            ),
            ("unique_profile_name", F.sum("_rows"), dup_name),
            ("not_null_profile_customer_id", F.count_if(F.col("customer_id").isNull()), profile),
        ],
    )
