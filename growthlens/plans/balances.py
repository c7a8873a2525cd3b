"""What customers hold and what they owe: account balances per day and the lending book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.dates import days_between, to_utc_day
from growthlens.functions.numbers import tagged_number_of

#: Ledger types that lend money, and the one that pays it back.
ADVANCE_TYPES = ("advance_transfer", "credit_transfer")
REPAYMENT_TYPE = "advance_payback"


def _cents(amount: Column) -> Column:
    return F.round(F.round(amount, 2) * 100).cast("long")


def cash_advance_book(cleared: DataFrame) -> DataFrame:
    """One row per cash advance: what of it was repaid, when it was settled, and how long it has been open.

    A repayment pays the sender's oldest debt first and never more than is
    owed at that moment. What is owed after each entry is the running balance
    of lending minus repayments, less its lowest point below zero so far; so
    the money repaid in total is known after each entry, and an advance is
    settled once that total passes everything lent up to and including it.
    Amounts are counted in cents. Exact copies of an entry count once;
    entries without a sender, a date or an amount above 0 are left out.
    """
    kind = F.col("transaction_type")
    lends = kind.isin(*ADVANCE_TYPES)
    amount = _cents(F.when(lends, tagged_number_of(cleared, "credit")).otherwise(tagged_number_of(cleared, "debit")))
    entries = (
        cleared.where(kind.isin(*ADVANCE_TYPES, REPAYMENT_TYPE) & F.col("sender_id").isNotNull() & F.col("date").isNotNull())
        .distinct().select("sender_id", "transaction_id", "date", lends.alias("lends"), amount.alias("amount")).where("amount > 0")
    )
    by_time = Window.partitionBy("sender_id").orderBy("date", F.desc("lends"), F.asc_nulls_first("transaction_id"), "amount").rowsBetween(Window.unboundedPreceding, 0)
    lent = F.when(F.col("lends"), F.col("amount")).otherwise(0)
    running = entries.select(
        "*", F.sum(lent).over(by_time).alias("lent_so_far"), F.sum(F.when(F.col("lends"), F.col("amount")).otherwise(-F.col("amount"))).over(by_time).alias("net")
    )
    owed = F.col("net") - F.least(F.lit(0), F.min("net").over(by_time))
    repaid = running.withColumn("repaid_so_far", F.col("lent_so_far") - owed)

    # Totals only grow, so the repayments that cover an advance are those at or after it in order of the totals.
    total = F.when(F.col("lends"), F.col("lent_so_far")).otherwise(F.col("repaid_so_far"))
    covering = Window.partitionBy("sender_id").orderBy("total").rangeBetween(0, Window.unboundedFollowing)
    settled = F.min(F.when(~F.col("lends"), F.col("date"))).over(covering)
    paid = F.max("repaid_so_far").over(Window.partitionBy("sender_id")) - (F.col("lent_so_far") - F.col("amount"))
    book = repaid.withColumn("total", total).select("*", settled.alias("settled_at"), F.greatest(F.lit(0), F.least("amount", paid)).alias("paid")).where("lends")
    latest = cleared.agg(F.max("date")).scalar()
    return book.select(
        "transaction_id", "sender_id", F.col("date").alias("lent_at"), (F.col("amount") / 100).alias("lent"), (F.col("paid") / 100).alias("repaid"),
        ((F.col("amount") - F.col("paid")) / 100).alias("outstanding"), "settled_at",
        days_between(F.col("date"), F.coalesce("settled_at", latest)).alias("days_open"),
    )


def funds_held_daily(cleared: DataFrame) -> DataFrame:
    """Money held in all accounts at the end of every UTC day, and what overdrawn accounts owe.

    An account keeps the balance of its latest entry until the next one.
    Entries are first reduced to the last one per account and day; each then
    changes the day's totals by its difference from the account's balance
    before, and running sums over the days give the totals. So accounts are
    never copied into days without entries. Sums are exact to nine decimals.
    """
    balance = tagged_number_of(cleared, "running_account_balance_after_payment").cast("decimal(38,9)")
    entries = cleared.select("sender_id", "date", "transaction_id", balance.alias("balance")).where("sender_id is not null and date is not null and balance is not null")
    last = entries.groupBy("sender_id", to_utc_day(F.col("date")).alias("day")).agg(F.max(F.struct("date", "transaction_id", "balance")).alias("last"))
    before = F.lag("last.balance").over(Window.partitionBy("sender_id").orderBy("day"))  # one row a day
    zero = F.lit(0).cast("decimal(38,9)")

    def state(balance: Column) -> dict[str, Column]:
        balance = F.coalesce(balance, zero)
        return {"funds_held": F.greatest(balance, zero), "overdrawn": F.greatest(-balance, zero), "overdrawn_accounts": (balance < 0).cast("long")}

    now, then = state(F.col("balance")), state(F.col("before"))
    changes = last.select("day", F.col("last.balance").alias("balance"), before.alias("before")).groupBy("day").agg(
        F.sum(F.col("before").isNull().cast("long")).alias("accounts"), *[F.sum(now[c] - then[c]).alias(c) for c in now]
    )
    days = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = {c: F.sum(c).over(Window.orderBy("day")) for c in ("accounts", *now)}  # one row a day
    return days.join(changes, "day", "left").select(
        "day", so_far["accounts"].alias("accounts"), so_far["funds_held"].cast("double").alias("funds_held"),
        so_far["overdrawn_accounts"].alias("overdrawn_accounts"), so_far["overdrawn"].cast("double").alias("overdrawn"),
    )
