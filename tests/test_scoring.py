"""Held-out quality of the learned scores."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from growthlens.plans import scoring


def _tables(spark, data_dir, *names):
    return [spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{n}.parquet")) for n in names]


def test_fraud_classifier_separates_high_risk_on_held_out_rows(spark, data_dir):
    docs, cleared, pending = _tables(spark, data_dir, "customer_docs", "cleared_transactions", "uncleared_transactions")
    out = scoring.fraud_risk_classifier(docs, cleared, pending).cache()
    assert out.count() == docs.count()
    assert out.where(~F.col("predicted_level").isin(*scoring.RISK_LEVELS)).count() == 0
    held = out.where("in_holdout").withColumn("y", (F.col("label") == "high").cast("double"))
    share = held.count() / out.where(F.col("label").isNotNull()).count()
    assert 0.1 < share < 0.3
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_high", labelCol="y").evaluate(held)
    assert auc >= 0.75


def test_churn_scores_cover_card_holders(spark, data_dir):
    docs, cleared, pending = _tables(spark, data_dir, "customer_docs", "cleared_transactions", "uncleared_transactions")
    out = scoring.churn_risk_scores(cleared, pending, docs)
    assert out.count() == docs.where(F.col("bank_account.card_holder_id").isNotNull()).count()
    assert out.where((F.col("churn_risk") < 0) | (F.col("churn_risk") > 1)).count() == 0


def test_deposit_propensity_scores_every_sign_up_near_the_held_out_rate(spark, data_dir):
    docs, events = _tables(spark, data_dir, "customer_docs", "product_events")
    out = scoring.first_deposit_propensity(events, docs).cache()
    assert out.where("p_deposit is null or p_deposit < 0 or p_deposit > 1").count() == 0
    assert out.select("u_id").distinct().count() == docs.select("u_id").distinct().count()
    held = out.where("in_holdout").agg(F.avg(F.col("label").cast("double")).alias("rate"), F.avg("p_deposit").alias("score")).first()
    assert abs(held["rate"] - held["score"]) < 0.1


def test_spending_forecast_beats_the_median(spark, data_dir):
    from growthlens import jobs

    rows = jobs.spending_forecast(spark, f"{data_dir}/sf0.1").collect()
    assert all(r.forecast_90d >= 0 and (r.backtest_90d is None or r.backtest_90d >= 0) for r in rows)
    assert len({r.sender_id for r in rows}) == len(rows)
    tested = [r for r in rows if r.in_holdout and r.backtest_90d is not None]
    usual = sorted(r.actual_90d for r in rows if not r.in_holdout)[sum(not r.in_holdout for r in rows) // 2]

    def ranks(values):
        """Ranks from 0; equal values share their mean rank."""
        order = sorted(values)
        return [order.index(v) + (order.count(v) - 1) / 2 for v in values]

    a, b = ranks([r.backtest_90d for r in tested]), ranks([r.actual_90d for r in tested])
    mean = (len(tested) - 1) / 2
    spread = (sum((x - mean) ** 2 for x in a) * sum((y - mean) ** 2 for y in b)) ** 0.5
    assert len(tested) >= 300
    assert sum((x - mean) * (y - mean) for x, y in zip(a, b)) / spread >= 0.45
    assert sum(abs(r.backtest_90d - r.actual_90d) for r in tested) < sum(abs(usual - r.actual_90d) for r in tested)


def test_spending_forecast_without_history(spark):
    import datetime as dt

    from growthlens.plans.scoring import spending_forecast

    schema = "sender_id string, date timestamp, debit struct<integer:bigint,float:double>"
    rows = [("a", dt.datetime(2024, 5, 1), (100, None)), ("a", dt.datetime(2024, 5, 2), None), (None, dt.datetime(2024, 5, 3), (1, None)), ("b", None, (1, None))]
    out = spending_forecast(spark.createDataFrame(rows, schema)).collect()
    assert [(r.sender_id, r.actual_90d, r.backtest_90d) for r in out] == [("a", 100.0, None)] and out[0].forecast_90d >= 0
