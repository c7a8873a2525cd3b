"""Risk and propensity scores learned with Spark ML.

Each model is a Spark ML pipeline (indexing, one-hot encoding, assembling,
a tree ensemble or logistic regression) trained on a deterministic 80% of
the labelled rows; the other 20% (chosen by a hash of the id, independently
of the label) is held out to measure it. Feature building is plain
DataFrame aggregation, so it scales with the tables; training runs on
the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.numbers import tagged_number_of
from growthlens.operators.relational import left_join_nullable
from growthlens.plans.events import DEPOSIT, onboarding_events

#: Fraud risk levels, in label-index order.
RISK_LEVELS = ("low", "medium", "high")

HOLDOUT_BUCKETS = 5
SEED = 7


def holdout_flag(key: Column) -> Column:
    """True for one fifth of ids, chosen by a hash of the id (independent of any label)."""
    return F.pmod(F.xxhash64(key), F.lit(HOLDOUT_BUCKETS)) == 0


def _norm(col: Column) -> Column:
    """A category value: trimmed and lower-cased; missing or empty becomes ``(none)``."""
    text = F.lower(F.trim(col.cast("string")))
    return F.when(text.isNull() | (text == F.lit("")), F.lit("(none)")).otherwise(text)


def _pipeline(categorical: list[str], numeric: list[str], classifier) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[c + "_i" for c in categorical], outputCols=[c + "_v" for c in categorical],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=[c + "_v" for c in categorical] + numeric, outputCol="features",
                          handleInvalid="keep")
    return Pipeline(stages=[*idx, enc, asm, classifier])


def ledger_activity(cleared: DataFrame, uncleared: DataFrame) -> DataFrame:
    """Per sender id: cleared and pending rows, debit and credit totals, distinct types."""
    def side(df: DataFrame, pending: bool) -> DataFrame:
        return df.where(F.col("sender_id").isNotNull()).select(
            "sender_id", "transaction_type", F.lit(pending).alias("pending"),
            tagged_number_of(df, "debit").alias("debit"), tagged_number_of(df, "credit").alias("credit"),
        )

    both = side(cleared, False).unionByName(side(uncleared, True))
    return both.groupBy(F.col("sender_id").alias("_holder")).agg(
        F.count(F.when(~F.col("pending"), 1)).alias("cleared_rows"),
        F.count(F.when(F.col("pending"), 1)).alias("pending_rows"),
        F.coalesce(F.sum("debit"), F.lit(0.0)).alias("debit_total"),
        F.coalesce(F.sum("credit"), F.lit(0.0)).alias("credit_total"),
        F.count_distinct("transaction_type").alias("types"),
    )


def fraud_features(customers: DataFrame, cleared: DataFrame, uncleared: DataFrame) -> DataFrame:
    """One row per customer document: label, holdout flag and features."""
    docs = customers.select(
        "u_id",
        F.col("fraud_risk.status_level").alias("label"),
        F.col("bank_account.card_holder_id").alias("holder"),
        F.coalesce(F.col("fraud_risk.incident_reports"), F.lit(-1)).cast("double").alias("incidents"),
        F.col("verification_decline_reason").isNotNull().cast("double").alias("decline_reason"),
        F.col("declined_by").isNotNull().cast("double").alias("declined"),
        F.coalesce(F.col("cash_advance.cash_advance_limit_cents"), F.lit(0)).cast("double").alias("limit_cents"),
        F.coalesce(F.col("cash_advance.monthly_missed_payments.d_2"), F.lit(0)).cast("double").alias("missed"),
        F.coalesce(F.col("subscription_payments.number_of_missed_subscription_payments"), F.lit(0))
        .cast("double").alias("missed_subscriptions"),
        _norm(F.col("account_status")).alias("account_status"),
        _norm(F.col("smile_identity_verification.smile_identity_status")).alias("verification"),
        _norm(F.col("cash_advance.status")).alias("advance_status"),
        _norm(F.col("job_category")).alias("job"),
    )
    act = ledger_activity(cleared, uncleared)
    joined = left_join_nullable(docs, act, F.col("holder"), "_holder")
    filled = joined.fillna(0.0, subset=["cleared_rows", "pending_rows", "debit_total", "credit_total", "types"])
    labelled = F.col("label").isin(*RISK_LEVELS)
    return filled.withColumn("in_holdout", labelled & holdout_flag(F.col("u_id"))).withColumn(
        "y", F.when(labelled, F.array_position(F.array(*[F.lit(x) for x in RISK_LEVELS]), F.col("label")) - 1)
        .cast("double")
    )


FRAUD_CATEGORICAL = ["account_status", "verification", "advance_status", "job"]
FRAUD_NUMERIC = ["incidents", "decline_reason", "declined", "limit_cents", "missed", "missed_subscriptions",
                 "cleared_rows", "pending_rows", "debit_total", "credit_total", "types"]


def fraud_risk_classifier(customers: DataFrame, cleared: DataFrame, uncleared: DataFrame) -> DataFrame:
    """Fraud risk level of every customer document, learned from the labelled ones.

    Returns (u_id, label, in_holdout, predicted_level, p_high).
    """
    feats = fraud_features(customers, cleared, uncleared)
    train = feats.where(F.col("y").isNotNull() & ~F.col("in_holdout"))
    forest = RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=60, maxDepth=6, seed=SEED)
    model = _pipeline(FRAUD_CATEGORICAL, FRAUD_NUMERIC, forest).fit(train)
    scored = model.transform(feats)
    levels = F.array(*[F.lit(x) for x in RISK_LEVELS])
    return scored.select(
        "u_id",
        "label",
        F.coalesce(F.col("in_holdout"), F.lit(False)).alias("in_holdout"),
        F.element_at(levels, F.col("prediction").cast("int") + 1).alias("predicted_level"),
        vector_to_array(F.col("probability"))[2].alias("p_high"),
    )


def first_deposit_propensity(product_events: DataFrame, customers: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Chance that a sign-up deposits within ``horizon_days`` of signing up, from onboarding attributes.

    The label is known for sign-ups at least ``horizon_days`` before the
    last event; it is whether the user (``distinct_id`` = ``u_id``) sent a
    deposit event in that window. Onboarding attributes are each user's
    earliest onboarding event; document attributes add person and channel.
    Nothing that is decided after sign-up (plan, card) is used. Free text is
    hashed into features, so no vocabulary is gathered.
    Returns (u_id, created_at, label, in_holdout, p_deposit).
    """
    onboard = onboarding_events(product_events).where(F.col("time").isNotNull())
    first_attrs = onboard.groupBy(F.col("distinct_id").alias("_uid")).agg(
        F.min(F.struct("time", "os", "brand", "app_version", "carrier", "has_telephone", "mp_country_code")).alias("a"),
        F.max("profession").alias("profession"),
    ).select(
        "_uid", "profession", F.col("a.os").alias("ev_os"), F.col("a.brand").alias("brand"),
        F.regexp_extract(F.col("a.app_version"), r"^(\d+\.\d+)", 1).alias("app_minor"),
        F.col("a.carrier").alias("carrier"), F.col("a.has_telephone").alias("has_telephone"),
        F.col("a.mp_country_code").alias("country"),
    )
    docs = customers.select(
        "u_id", F.col("created_at.date_time").alias("created_at"), _norm(F.col("gender")).alias("gender"),
        _norm(F.col("job_category")).alias("job"),
        _norm(F.col("deep_link_source")).alias("link_source"),
        F.col("referral_code_used").isNotNull().cast("double").alias("referred"),
    )
    deposits = product_events.where((F.col("event_name") == DEPOSIT) & F.col("time").isNotNull()).select(
        F.col("distinct_id").alias("_did"), F.col("time").alias("_dt")
    )
    last_seen = product_events.agg(F.max("time")).scalar()
    window_end = F.col("created_at") + F.make_dt_interval(F.lit(horizon_days))
    with_dep = docs.join(
        deposits, (docs["u_id"] == deposits["_did"]) & (deposits["_dt"] >= docs["created_at"])
        & (deposits["_dt"] < window_end), "left"
    ).groupBy(*docs.columns).agg(F.count("_did").alias("_deps"))
    feats = with_dep.join(first_attrs, with_dep["u_id"] == first_attrs["_uid"], "left").drop("_uid")
    cats = ["gender", "job", "link_source", "profession", "ev_os", "brand", "app_minor", "carrier",
            "has_telephone", "country"]
    feats = feats.select(*[_norm(F.col(c)).alias(c) if c in cats else F.col(c) for c in feats.columns])
    known = F.col("created_at").isNotNull() & (window_end <= F.lit(last_seen))
    feats = feats.withColumn("label", F.when(known, F.col("_deps") > 0)).withColumn(
        "in_holdout", known & holdout_flag(F.col("u_id"))
    ).withColumn("y", F.col("label").cast("double"))
    train = feats.where(F.col("y").isNotNull() & ~F.col("in_holdout"))
    lr = LogisticRegression(labelCol="y", featuresCol="features", regParam=0.01, maxIter=100)
    hasher = FeatureHasher(inputCols=[*cats, "referred"], outputCol="features", numFeatures=1 << 12)
    model = Pipeline(stages=[hasher, lr]).fit(train)
    return model.transform(feats).select(
        "u_id", "created_at", "label", F.coalesce(F.col("in_holdout"), F.lit(False)).alias("in_holdout"),
        vector_to_array(F.col("probability"))[1].alias("p_deposit"),
    )


def _activity_features(rows: DataFrame, as_of: Column) -> DataFrame:
    """Recency, frequency and value of each sender's activity up to ``as_of``."""
    before = rows.where(F.col("date") <= as_of)
    day = F.lit(86400.0)
    return before.groupBy("sender_id").agg(
        ((F.unix_seconds(as_of) - F.unix_seconds(F.max("date"))) / day).alias("recency_days"),
        F.count(F.lit(1)).alias("rows_all"),
        F.count(F.when(F.col("date") > as_of - F.expr("INTERVAL 30 DAYS"), 1)).alias("rows_30d"),
        F.count(F.when(F.col("date") > as_of - F.expr("INTERVAL 90 DAYS"), 1)).alias("rows_90d"),
        F.coalesce(F.sum("debit"), F.lit(0.0)).alias("debit_total"),
        F.coalesce(F.sum("credit"), F.lit(0.0)).alias("credit_total"),
        F.count_distinct("transaction_type").alias("types"),
        ((F.unix_seconds(as_of) - F.unix_seconds(F.min("date"))) / day).alias("tenure_days"),
    )


CHURN_NUMERIC = ["recency_days", "rows_all", "rows_30d", "rows_90d", "debit_total", "credit_total", "types",
                 "tenure_days"]


def churn_risk_scores(cleared: DataFrame, uncleared: DataFrame, customers: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Risk that a customer's card account has no ledger activity in the next ``horizon_days``.

    Training looks back from ``horizon_days`` before the ledger's last date:
    features of each sender's activity up to then, labelled by whether it was
    silent over the following ``horizon_days``. The model then scores every
    customer with a card from their activity up to the last date.
    Returns (u_id, sender_id, churn_risk, recency_days, rows_90d, label, in_holdout).
    """
    def side(df: DataFrame) -> DataFrame:
        return df.where(F.col("sender_id").isNotNull() & F.col("date").isNotNull()).select(
            "sender_id", "date", "transaction_type",
            tagged_number_of(df, "debit").alias("debit"), tagged_number_of(df, "credit").alias("credit"),
        )

    rows = side(cleared).unionByName(side(uncleared))
    last = rows.agg(F.max("date")).scalar()
    cut = last - F.make_dt_interval(F.lit(horizon_days))
    past = _activity_features(rows, cut)
    future = rows.where(F.col("date") > cut).select(F.col("sender_id").alias("_active")).distinct()
    train_all = past.join(future, past["sender_id"] == future["_active"], "left").withColumn(
        "y", F.col("_active").isNull().cast("double")
    ).withColumn("in_holdout", holdout_flag(F.col("sender_id")))
    forest = RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=40, maxDepth=5, seed=SEED)
    asm = VectorAssembler(inputCols=CHURN_NUMERIC, outputCol="features")
    model = Pipeline(stages=[asm, forest]).fit(train_all.where(~F.col("in_holdout")))

    now = _activity_features(rows, F.lit(last) if not isinstance(last, Column) else last)
    docs = customers.select("u_id", F.col("bank_account.card_holder_id").alias("holder")).where(
        F.col("holder").isNotNull()
    )
    current = docs.join(now, docs["holder"] == now["sender_id"], "left").fillna(
        {"recency_days": 10_000.0, "rows_all": 0, "rows_30d": 0, "rows_90d": 0, "debit_total": 0.0,
         "credit_total": 0.0, "types": 0, "tenure_days": 0.0}
    )
    labels = train_all.select(F.col("sender_id").alias("_s"), F.col("y").alias("label"), "in_holdout")
    scored = model.transform(current).join(labels, F.col("holder") == F.col("_s"), "left")
    return scored.select(
        "u_id", F.col("holder").alias("sender_id"),
        vector_to_array(F.col("probability"))[1].alias("churn_risk"),
        "recency_days", "rows_90d", "label", F.coalesce(F.col("in_holdout"), F.lit(False)).alias("in_holdout"),
    )


def _spending_features(rows: DataFrame, as_of: Column) -> DataFrame:
    """How much, how often and how recently each sender spent up to ``as_of``, on a logarithmic scale."""
    before = rows.where(F.col("date") <= as_of)
    spent = {days: F.when(F.col("date") > as_of - F.make_dt_interval(F.lit(days)), F.col("debit")) for days in (30, 90, 180, 365)}
    age = (F.unix_seconds(as_of) - F.unix_seconds("date")) / 86400.0
    totals = before.groupBy("sender_id").agg(
        *[F.coalesce(F.sum(v), F.lit(0.0)).alias(f"spent_{d}") for d, v in spent.items()], *[F.count(v).alias(f"entries_{d}") for d, v in spent.items()],
        F.sum("debit").alias("spent_all"), F.min(age).alias("recency"), F.max(age).alias("tenure"), F.max("debit").alias("largest"),
    )
    names = [c for c in totals.columns if c != "sender_id"]
    a_quarter = F.col("spent_all") * F.least(F.lit(1.0), 90 / F.greatest(F.lit(1.0), "tenure"))
    return totals.select("sender_id", a_quarter.alias("usual"), *[F.log1p(F.greatest(F.lit(0.0), c)).alias(c) for c in names]).withColumn("usual", F.log1p(F.greatest(F.lit(0.0), "usual")))


def spending_forecast(cleared: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Each sender's expected spending in the ``horizon_days`` after the ledger's last date.

    The model learns from the last ``horizon_days``: what senders spent then,
    given only what was known before. A fifth of them is held out, so that
    ``backtest_90d`` can be compared with ``actual_90d``. It predicts the
    logarithm of spending, whose middle is also the middle of spending, which
    keeps a few very large payers from setting everyone's forecast.
    """
    rows = cleared.where("sender_id is not null and date is not null").select(
        "sender_id", "date", F.coalesce(tagged_number_of(cleared, "debit"), F.lit(0.0)).alias("debit")
    )
    last = rows.agg(F.max("date")).scalar()
    cut = last - F.make_dt_interval(F.lit(horizon_days))
    actual = rows.groupBy("sender_id").agg(F.sum(F.when(F.col("date") > cut, F.col("debit")).otherwise(0.0)).alias("actual_90d"))
    past = _spending_features(rows, cut)
    names = [c for c in past.columns if c != "sender_id"]
    known = past.join(actual, "sender_id").withColumn("in_holdout", holdout_flag(F.col("sender_id"))).withColumn("y", F.log1p(F.greatest(F.lit(0.0), "actual_90d")))
    people = actual.withColumn("in_holdout", holdout_flag(F.col("sender_id")))
    now = _spending_features(rows, last)
    train = known.where("not in_holdout")
    if train.isEmpty():  # no history to learn from: the usual spending goes on
        def predict(features: DataFrame, name: str) -> DataFrame:
            return features.select("sender_id", F.expm1("usual").alias(name))
    else:
        trees = GBTRegressor(labelCol="y", featuresCol="features", lossType="absolute", maxIter=30, maxDepth=4, stepSize=0.2, seed=SEED)
        model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), trees]).fit(train)

        def predict(features: DataFrame, name: str) -> DataFrame:
            return model.transform(features).select("sender_id", F.greatest(F.lit(0.0), F.expm1("prediction")).alias(name))

    return people.join(predict(past, "backtest_90d"), "sender_id", "left").join(predict(now, "forecast_90d"), "sender_id").select(
        "sender_id", "in_holdout", "actual_90d", "backtest_90d", "forecast_90d"
    )
