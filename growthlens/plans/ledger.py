"""Revenue: the reconciled, classified and priced transaction ledger.

Cleared (settled) entries are merged with pending ones on the transaction
id, joined to the sender's profile by name, and labelled with one of 18
categories by an ordered rule list. Three revenue measures price each row.
Rules, fees and rates are data, so a corrected rule set is a different
argument rather than different code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.dates import days_between
from growthlens.functions.numbers import tagged_number, tagged_number_of
from growthlens.operators.relational import left_join_nullable, spread_null_key


@dataclass(frozen=True)
class CategoryRule:
    """Rows of one of ``types`` get ``category``, optionally only when a
    cleared amount is non-zero or the sender's plan is one of ``plans``
    (``None`` in ``plans`` matches a missing plan)."""

    category: str
    types: tuple[str, ...]
    credit_nonzero: bool = False
    debit_nonzero: bool = False
    plans: tuple[str | None, ...] | None = None


#: The in-network person-to-person transfer type.
PEER_TO_PEER = "peer_to_peer"

#: Category rules in priority order; the first match wins, otherwise ``Unknown``.
DEFAULT_RULES: tuple[CategoryRule, ...] = (
    CategoryRule("Deposit", ("flexpay",), credit_nonzero=True),
    CategoryRule("Card Transactions Volume", ("flexpay",), debit_nonzero=True),
    CategoryRule("Deposit", ("salary", "account_deposit", "one_voucher_redeem", "absa_atm_deposit")),
    CategoryRule("Deposit Volume", ("invoice",)),
    CategoryRule("Lending Repayment", ("advance_payback",)),
    CategoryRule("Lending Volume", ("advance_transfer", "credit_transfer")),
    CategoryRule("Total Credit Limit", ("advance_issued",)),
    CategoryRule("Lending Revenue", ("credit_payment",)),
    CategoryRule(
        "Once-off Revenue",
        (
            "card_replacement_at_branch",
            "card_order_fee",
            "card_replacement_with_pargo",
            "card_replacement",
            "card_replacement_fee",
        ),
    ),
    CategoryRule("Subscription Revenue", ("monthly_account_fee",)),
    CategoryRule("Transfers", ("bank_eft",), plans=(None, "PROFESSIONAL", "FREE")),
    CategoryRule("Transfers Revenue", ("bank_eft",), plans=("BASIC",)),
    CategoryRule("No Revenue (Transfers)", (PEER_TO_PEER,)),
    CategoryRule(
        "VAS", ("airtime_purchase", "one_voucher_purchase", "electricity_purchase", "water_meter_purchase", "takealot")
    ),
    CategoryRule("Other", ("pargo_card_order",)),
    CategoryRule("Volume Based Revenue", ("cash_express",)),
    CategoryRule("Investment", ("savings_deposit", "vault_deposit", "savings_auto_deposit")),
    CategoryRule("Investment Withdrawal", ("savings_cashout", "vault_cashout")),
)

UNKNOWN = "Unknown"
DEPOSIT = "Deposit"

#: Every category label the rules can give, including ``Unknown``.
CATEGORIES = tuple(dict.fromkeys([r.category for r in DEFAULT_RULES] + [UNKNOWN]))


@dataclass(frozen=True)
class RevenueRules:
    """How ledger rows are labelled and priced."""

    rules: tuple[CategoryRule, ...] = DEFAULT_RULES
    #: Flat fee of an outgoing bank transfer on the fee-paying plan.
    transfer_fee: float = 8.5
    transfer_fee_plan: str = "BASIC"
    #: Types whose debit is recurring revenue. The hyphenated spelling is
    #: what the ledger has always matched, so ``card_replacement_fee`` earns none.
    recurring_types: tuple[str, ...] = (
        "cash_express",
        "monthly_account_fee",
        "card_order_fee",
        "card_replacement_with_pargo",
        "card_replacement",
        "card_replacement-fee",
        "card_replacement_at_branch",
        "credit_payment",
    )
    #: Value-added services earning a share of the debit.
    vas_types: tuple[str, ...] = (
        "airtime_purchase",
        "one_voucher_purchase",
        "electricity_purchase",
        "water_meter_purchase",
        "takealot",
    )
    vas_rate: float = 0.025
    #: Voucher redemptions earning a share of the credit.
    redeem_types: tuple[str, ...] = ("one_voucher_redeem",)
    redeem_rate: float = 0.05
    #: Classify pending-only rows from their own type and amounts.
    classify_uncleared: bool = False
    #: Plan values read as another plan before the rules run.
    plan_aliases: dict[str, str] = field(default_factory=dict)


DEFAULT_REVENUE_RULES = RevenueRules()

#: The documented intent: the fee type spelled as stored, the subscriber plan
#: (the profile's name for ``Professional``) treated as ``PROFESSIONAL``, and
#: pending-only rows classified and priced from their own values.
CORRECTED_REVENUE_RULES = replace(
    DEFAULT_REVENUE_RULES,
    recurring_types=tuple(
        "card_replacement_fee" if t == "card_replacement-fee" else t for t in DEFAULT_REVENUE_RULES.recurring_types
    ),
    classify_uncleared=True,
    plan_aliases={"Subscriber": "PROFESSIONAL"},
)


def _plan_matches(plan: Column, plans: tuple[str | None, ...]) -> Column:
    named = [p for p in plans if p is not None]
    cond = plan.isin(*named) if named else F.lit(False)
    if None in plans:
        cond = cond | plan.isNull()
    return cond


def _rule_condition(rule: CategoryRule, ttype: Column, debit: Column, credit: Column, plan: Column) -> Column:
    cond = ttype.isin(*rule.types)
    if rule.credit_nonzero:
        cond = cond & (credit != F.lit(0.0))
    if rule.debit_nonzero:
        cond = cond & (debit != F.lit(0.0))
    if rule.plans is not None:
        cond = cond & _plan_matches(plan, rule.plans)
    return cond


def classify(ttype: Column, debit: Column, credit: Column, plan: Column, rules=DEFAULT_RULES) -> Column:
    """One ``CASE`` expression: the category of the first matching rule, else ``Unknown``.

    A comparison with a NULL amount is not true, so such rows fall through.
    """
    expr = None
    for rule in rules:
        cond = _rule_condition(rule, ttype, debit, credit, plan)
        expr = F.when(cond, F.lit(rule.category)) if expr is None else expr.when(cond, F.lit(rule.category))
    return expr.otherwise(F.lit(UNKNOWN))


def deposits(cleared: DataFrame) -> DataFrame:
    """Cleared entries whose category is ``Deposit``; its rules do not depend on the sender's plan."""
    ttype = F.col("transaction_type")
    types = {t for rule in DEFAULT_RULES if rule.category == DEPOSIT for t in rule.types}
    category = classify(ttype, tagged_number_of(cleared, "debit"), tagged_number_of(cleared, "credit"), F.lit(None).cast("string"))
    return cleared.where(ttype.isin(*sorted(types)) & (category == DEPOSIT))


def revenue_measures(ttype: Column, debit: Column, credit: Column, plan: Column, r: RevenueRules) -> dict[str, Column]:
    """``revenue_bank_eft``, ``mrr_amount`` and ``VAS_revenue`` for one row.

    A matched rule whose amount is NULL gives NULL, not 0. The transfer fee
    appears in two measures, so adding all three counts it twice.
    """
    fee_row = (ttype == F.lit("bank_eft")) & (plan == F.lit(r.transfer_fee_plan))
    fee = F.lit(r.transfer_fee).cast("double")
    zero = F.lit(0.0).cast("double")
    return {
        "revenue_bank_eft": F.when(fee_row, fee).otherwise(zero),
        "mrr_amount": F.when(ttype.isin(*r.recurring_types), debit).when(fee_row, fee).otherwise(zero),
        "VAS_revenue": F.when(ttype.isin(*r.vas_types), debit * F.lit(r.vas_rate))
        .when(ttype.isin(*r.redeem_types), credit * F.lit(r.redeem_rate))
        .otherwise(zero),
    }


#: Ledger output columns in order. ``t.`` names the cleared side, ``u.`` the
#: pending side, ``p.`` the profile; other entries are computed below.
LEDGER_COLUMNS = [
    "date", "download_date", "account_issued_date", "first_deposit_date", "sender_first_name", "sender_last_name",
    "sender_email", "sender_user_name", "status_from_cards", "sender_id", "sender_phone_number", "sender_amount",
    "sender_name", "Download_to_Account_Issued_in_days", "Account_Issued_to_1st_Deposit_in_days",
    "Download_to_1st_Deposit_in_days", "sender_reference", "fees", "cash_advance_amount", "cash_advance_amount_owing",
    "cash_advance_amount_paid", "cash_advance_available_after", "cash_advance_available_before", "cash_advance_fees",
    "cash_advance_owed_after", "cash_advance_fees_charged", "cash_advance_outstanding_amount",
    "cash_advance_owed_before", "cash_advance_total_owed", "cash_express_reference_id", "cash_express_voucher_number",
    "cash_express_voucher_status", "voucher_code", "refunded_by_id", "refunded_by_name", "refunded_by_phone_number",
    "meter_number", "reference", "one_voucher_account_number", "one_voucher_reference", "one_voucher_serial_number",
    "one_voucher_transaction_id", "one_voucher_voucher_number", "transaction_reference_id", "receiver_account_number",
    "receiver_amount", "receiver_bank_id", "receiver_bank_name", "receiver_first_name", "receiver_id",
    "receiver_is_in_network", "receiver_is_verified", "receiver_last_name", "receiver_name", "receiver_phone_number",
    "receiver_reference", "receiver_user_name", "electricity_voucher", "merchant_id", "franc_external_customer_id",
    "franc_id", "franc_reference", "business_email", "business_id", "business_name", "business_phone_number", "state",
    "invoice_number", "vault_id", "used_credit", "debit", "credit", "transaction_id", "transaction_type",
    "transaction_seen", "goal_identifier", "date_settled", "deposited_by", "deposited_by_id", "payment_reference",
    "savings_id", "savings_name", "franc_transaction_id", "transaction_redeemed",
    "running_account_balance_before_payment", "running_account_balance_after_payment", "billing_account_type",
    "transaction_category", "revenue_bank_eft", "mrr_amount", "VAS_revenue",
]

#: Columns that take the pending value when the cleared one is NULL.
MERGED_COLUMNS = ("date", "sender_id", "merchant_id", "state", "transaction_id", "transaction_type", "date_settled")

#: Tagged numbers and the order their members are read in.
TAGGED_ORDERS = {
    "sender_amount": ("integer", "float", "string"),
    "fees": ("integer", "float"),
    "receiver_amount": ("integer", "float"),
    "cash_advance_amount_owing": ("integer", "float"),
    "cash_advance_amount_paid": ("integer", "float"),
    "cash_advance_available_after": ("integer", "float"),
    "cash_advance_available_before": ("integer", "float"),
    "cash_advance_fees_charged": ("float", "integer"),
    "cash_advance_outstanding_amount": ("float", "integer"),
    "cash_advance_owed_before": ("float", "integer"),
    "cash_advance_total_owed": ("float", "integer"),
    "running_account_balance_before_payment": ("integer", "float"),
    "running_account_balance_after_payment": ("integer", "float"),
}

UNCLEARED_COLUMNS = (
    "transaction_id", "transaction_type", "sender_id", "merchant_id", "state", "date", "date_settled", "debit", "credit"
)


def reconcile_ledgers(
    cleared: DataFrame, uncleared: DataFrame, key: str = "transaction_id", left_key: str | None = None
) -> DataFrame:
    """Full outer join of the two ledgers on ``key``; pending columns get a ``u_`` prefix.

    A NULL key never matches; such rows keep their own side only. Repeated
    ids multiply, as in any join. ``left_key`` names a join key the cleared
    side already carries (its key with NULLs spread), so a cleared side
    already partitioned by it is not shuffled again.
    """
    u = uncleared.select(*[F.col(c).alias("u_" + c) for c in uncleared.columns])
    uk = "u_" + key
    # Hashes of whole rows spread rows without a key; they are computed only for those rows.
    u_spread = [F.col("u_" + c) for c in uncleared.columns]
    if left_key is None:
        left = cleared.withColumn("_ck", spread_null_key(F.col(key), *[F.col(c) for c in cleared.columns]))
    else:
        left = cleared.withColumnRenamed(left_key, "_ck") if left_key != "_ck" else cleared
    right = u.withColumn("_uk", spread_null_key(F.col(uk), *u_spread))
    cond = (F.col("_ck") == F.col("_uk")) & F.col(key).isNotNull() & F.col(uk).isNotNull()
    return left.join(right, cond, "full").drop("_ck", "_uk")


def merged_activity(cleared: DataFrame, uncleared: DataFrame) -> DataFrame:
    """The merged ledger's ``transaction_id``, ``sender_id`` and ``date`` only, one row per merged entry.

    The full ledger can repeat an entry once per matching profile (case
    variants of a name); reports that count distinct senders or take a
    sender's earliest date get the same answer from this narrower input,
    which skips the profile join altogether.
    """
    cols = ["transaction_id", "sender_id", "date"]
    merged = reconcile_ledgers(cleared.select(*cols), uncleared.select(*cols))
    return merged.select(*[F.coalesce(F.col(c), F.col("u_" + c)).alias(c) for c in cols])


def first_cleared_dates(cleared: DataFrame, deposit_types: tuple[str, ...] | None = None) -> DataFrame:
    """Earliest cleared date per cleared sender (NULL senders form one group).

    By default any cleared row counts as the first deposit, as the ledger
    has always reported it; ``deposit_types`` counts only those types.
    """
    date = F.col("date")
    if deposit_types is not None:
        date = F.when(F.col("transaction_type").isin(*deposit_types), date)
    return cleared.groupBy(F.col("sender_id").alias("_fd_sender")).agg(F.min(date).alias("first_deposit_date"))


def attach_group_value(df: DataFrame, key: str, per_group: DataFrame, group_key: str, value: str) -> DataFrame:
    """Left join a one-row-per-group result back on ``key``, NULL matching NULL.

    Non-NULL keys are joined; rows whose key is NULL take the NULL group's
    value from a scalar subquery, so they never meet in one partition.
    """
    groups = per_group.where(F.col(group_key).isNotNull())
    null_value = per_group.where(F.col(group_key).isNull()).select(value).scalar()
    spread = spread_null_key(F.col(key), *[F.col(c) for c in df.columns[:3]])
    joined = df.withColumn("_gk", spread).join(
        groups, (F.col("_gk") == F.col(group_key)) & F.col(key).isNotNull(), "left"
    )
    return joined.withColumn(
        value, F.when(F.col(key).isNull(), null_value).otherwise(F.col(value))
    ).drop("_gk", group_key)


def transaction_ledger(
    cleared: DataFrame,
    uncleared: DataFrame,
    profile: DataFrame,
    rules: RevenueRules = DEFAULT_REVENUE_RULES,
    calendar_days: bool = False,
    deposit_types: tuple[str, ...] | None = None,
) -> DataFrame:
    """The merged, classified and priced ledger (91 columns).

    * Cleared and pending entries are fully joined on ``transaction_id``;
      seven identifying columns and the debit and credit fall back to the
      pending side.
    * The sender's profile is matched on the lower-cased *cleared* sender
      name and supplies sign-up and card-issue dates, card status and plan.
    * ``first_deposit_date`` is the sender's earliest cleared date, computed
      by an aggregation joined back on the sender rather than a window, so a
      sender holding a large share of rows does not land in one task.
    * Categories and measures read the cleared type and amounts (pending-only
      rows are ``Unknown`` and earn 0) unless ``rules.classify_uncleared``.
    * Day lags are whole 24-hour days, or calendar days with ``calendar_days``.
    * ``deposit_types`` restricts which cleared types count as a first deposit.
    """
    prof = profile.select(
        F.lower(F.col("full_name_source_customer_collection")).alias("_p_name"),
        F.col("created_at_datetime").alias("download_date"),
        F.col("date_issued").alias("account_issued_date"),
        F.col("status_from_cards"),
        F.col("billing_account_type"),
    ).where(F.col("_p_name").isNotNull())
    # Rows without an id get a marker key hashed from a few narrow columns, so that
    # reports need not read the wide row to compute it.
    spread = [F.col(c) for c in ("date", "sender_id", "sender_name", "transaction_type") if c in cleared.columns]
    keyed = cleared.withColumn("_ck", spread_null_key(F.col("transaction_id"), *spread))
    firsts = first_cleared_dates(cleared, deposit_types)
    # Both lookups are joined to the ledger rows themselves: a report that shows none of
    # their columns reads none, and adaptive execution broadcasts the side that is small.
    enriched = attach_group_value(
        left_join_nullable(keyed, prof, F.lower(F.col("sender_name")), "_p_name"),
        "sender_id", firsts, "_fd_sender", "first_deposit_date",
    )
    merged = reconcile_ledgers(enriched.withColumn("_cleared", F.lit(True)), uncleared, left_key="_ck")
    # A pending-only row has no cleared sender, so it belongs to the group of rows without one.
    null_group_first = firsts.where(F.col("_fd_sender").isNull()).select("first_deposit_date").scalar()
    with_first = merged.withColumn(
        "first_deposit_date",
        F.when(F.col("_cleared").isNull(), null_group_first).otherwise(F.col("first_deposit_date")),
    )
    t_debit = tagged_number(F.col("debit"))
    t_credit = tagged_number(F.col("credit"))
    u_debit = tagged_number_of(merged, "u_debit")
    u_credit = tagged_number_of(merged, "u_credit")
    plan = F.col("billing_account_type")
    for alias, target in rules.plan_aliases.items():
        plan = F.when(plan == F.lit(alias), F.lit(target)).otherwise(plan)

    if rules.classify_uncleared:
        r_type = F.coalesce(F.col("transaction_type"), F.col("u_transaction_type"))
        r_debit = F.coalesce(t_debit, u_debit)
        r_credit = F.coalesce(t_credit, u_credit)
    else:
        r_type, r_debit, r_credit = F.col("transaction_type"), t_debit, t_credit

    diff = (lambda a, b: F.datediff(b, a).cast("bigint")) if calendar_days else days_between
    exprs: dict[str, Column] = {
        c: F.coalesce(F.col(c), F.col("u_" + c)) for c in MERGED_COLUMNS
    }
    exprs.update({c: tagged_number(F.col(c), order) for c, order in TAGGED_ORDERS.items()})
    exprs["debit"] = F.coalesce(t_debit, u_debit)
    exprs["credit"] = F.coalesce(t_credit, u_credit)
    exprs["Download_to_Account_Issued_in_days"] = diff(F.col("download_date"), F.col("account_issued_date"))
    exprs["Account_Issued_to_1st_Deposit_in_days"] = diff(F.col("account_issued_date"), F.col("first_deposit_date"))
    exprs["Download_to_1st_Deposit_in_days"] = diff(F.col("download_date"), F.col("first_deposit_date"))
    exprs["transaction_category"] = classify(r_type, r_debit, r_credit, plan, rules.rules)
    exprs.update(revenue_measures(r_type, r_debit, r_credit, plan, rules))
    return with_first.select(*[exprs.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])


def transaction_classification(ledger: DataFrame) -> DataFrame:
    """Each ledger row's id, merged type, plan and category."""
    return ledger.select("transaction_id", "transaction_type", "billing_account_type", "transaction_category")


def transaction_revenue_measures(ledger: DataFrame) -> DataFrame:
    """Each ledger row's id, merged type, category and three revenue measures."""
    return ledger.select(
        "transaction_id", "transaction_type", "transaction_category", "revenue_bank_eft", "mrr_amount", "VAS_revenue"
    )
