"""Runners: read the input tables under a folder and run one model.

Each runner takes ``(spark, root)`` where ``root`` holds one Parquet dataset
per input table (``customer_docs.parquet``, ``cards.parquet``, ...), and
returns the model's result as a DataFrame. Models that are published as
tables are written under the session's shared checkpoint folder and
returned as read back; views are registered under the model's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.plans import (
    acquisition,
    activation,
    attribution,
    audiences,
    balances,
    campaigns,
    customers,
    events,
    growth,
    identity,
    ledger,
    ledger_checks,
    networks,
    quality,
    retention,
    revenue_reports,
    scoring,
    sketches,
)
from growthlens.plans import document_history as history
from growthlens.plans.model_build import DataTestFailed
from growthlens.plans.model_build import build_models as build_all_models
from growthlens.session import output_dir, prepare, work_dir
from growthlens.sources import documents, exports
from growthlens.sources.sinks import materialize_table, materialize_view, write_csv, write_json_lines
from growthlens.sources.tables import Tables, list_tables, scan_shards, table_path
from growthlens.streaming import arrival
from growthlens.streaming import events as stream_events
from growthlens.streaming import ledger as stream_ledger
from growthlens.streaming import onboarding as stream_onboarding
from growthlens.streaming import sessions as stream_sessions
from growthlens.streaming.upsert import stream_table


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _table(df: DataFrame, name: str, order: list[str] | None = None) -> DataFrame:
    """Write a model as a table, replacing its earlier contents; read it back."""
    out = materialize_table(df, output_dir(df.sparkSession, "tables"), name)
    return out.orderBy(*order) if order else out


# Base models --------------------------------------------------------------

def profile_frame(t: Tables, ignore_case: bool = False) -> DataFrame:
    return identity.customer_profile(t.customers, t.cards, t.product_events, dedupe_ignore_case=ignore_case)


def ledger_frame(t: Tables, rules: ledger.RevenueRules = ledger.DEFAULT_REVENUE_RULES) -> DataFrame:
    return ledger.transaction_ledger(t.transactions, t.uncleared_transactions, profile_frame(t), rules)


def download_attribution(spark: SparkSession, root: str) -> DataFrame:
    """First opens with campaign fields, over every daily app-event shard (``app_events*``)."""
    shards = scan_shards(prepare(spark), table_path(root, "app_events").removesuffix(".parquet"))
    return materialize_view(acquisition.download_attribution(shards), "download_attribution")


def onboarding_events(spark: SparkSession, root: str) -> DataFrame:
    return materialize_view(events.onboarding_events(_t(spark, root).product_events), "onboarding_events")


def deposit_events(spark: SparkSession, root: str) -> DataFrame:
    """Deposit events, published as a view once their not-null test passes."""
    deposits = events.deposit_events(_t(spark, root).product_events)
    test = quality.deposit_event_not_null_test(deposits).first()
    if not test["passed"]:
        raise DataTestFailed(f"{test['test']}: {test['failures']} failing rows")
    return materialize_view(deposits, "deposit_events")


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile_frame(_t(spark, root))


def customer_profile_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    return profile_frame(_t(spark, root), ignore_case=True)


def card_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _table(identity.card_accounts(t.cards, profile_frame(t)), "card_accounts")


def transaction_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger_frame(_t(spark, root))


def transaction_ledger_corrected(spark: SparkSession, root: str) -> DataFrame:
    return ledger_frame(_t(spark, root), ledger.CORRECTED_REVENUE_RULES)


def transaction_classification(spark: SparkSession, root: str) -> DataFrame:
    return ledger.transaction_classification(ledger_frame(_t(spark, root)))


def transaction_revenue_measures(spark: SparkSession, root: str) -> DataFrame:
    return ledger.transaction_revenue_measures(ledger_frame(_t(spark, root)))


def onboarding_journey(spark: SparkSession, root: str) -> DataFrame:
    return materialize_view(activation.onboarding_journey(_t(spark, root).product_events), "onboarding_journey")


def onboarding_journey_first_only(spark: SparkSession, root: str) -> DataFrame:
    return activation.onboarding_journey_first_only(_t(spark, root).product_events)


def open_to_event_latency(spark: SparkSession, root: str) -> DataFrame:
    return materialize_view(activation.open_to_event_latency(_t(spark, root).product_events), "open_to_event_latency")


def open_to_first_deposit_latency(spark: SparkSession, root: str) -> DataFrame:
    return activation.open_to_first_deposit_latency(_t(spark, root).product_events)


def _shared_profile(t: Tables) -> DataFrame:
    """The profile written once as a table, for reports that read it twice (directly and through the ledger).

    Writing it to the shared folder, rather than caching it, keeps no
    executor memory across reports and survives the loss of an executor.
    """
    return _table(profile_frame(t), "customer_profile")


def activity_frame(t: Tables) -> DataFrame:
    """Merged ledger entries (id, sender, date) for reports on senders' dates."""
    return ledger.merged_activity(t.transactions, t.uncleared_transactions)


def time_to_first_deposit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _table(activation.time_to_first_deposit(activity_frame(t), profile_frame(t)), "time_to_first_deposit")


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return _table(
        retention.retention_cohorts(activity_frame(_t(spark, root))), "retention_cohorts", ["cohort_date"]
    )


def cost_per_install(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _table(acquisition.cost_per_install(t.ad_stats, t.installs), "cost_per_install", ["date_created"])


def cost_per_install_daily_sums(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return acquisition.cost_per_install(t.ad_stats, t.installs, fanout=False)


# Reports over the ledger -----------------------------------------------------

def revenue_by_month_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue_reports.revenue_by_month_category(ledger_frame(_t(spark, root)))


def monthly_recurring_revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    return revenue_reports.monthly_recurring_revenue_by_plan(ledger_frame(_t(spark, root)))


def vas_commission_by_type(spark: SparkSession, root: str) -> DataFrame:
    return revenue_reports.vas_commission_by_type(ledger_frame(_t(spark, root)))


def customer_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    return revenue_reports.customer_revenue_totals(ledger_frame(_t(spark, root)))


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    return retention.cohort_revenue(ledger_frame(_t(spark, root)))


def top_merchants_by_volume(spark: SparkSession, root: str) -> DataFrame:
    return revenue_reports.top_merchants_by_volume(ledger_frame(_t(spark, root)))


def lending_repayment_summary(spark: SparkSession, root: str) -> DataFrame:
    return revenue_reports.lending_repayment_summary(ledger_frame(_t(spark, root)))


def monthly_active_senders(spark: SparkSession, root: str) -> DataFrame:
    return retention.monthly_active_senders(activity_frame(_t(spark, root)))


def retention_rates(spark: SparkSession, root: str) -> DataFrame:
    return retention.retention_rates(retention.retention_cohorts(activity_frame(_t(spark, root))))


def first_deposit_by_category(spark: SparkSession, root: str) -> DataFrame:
    return activation.first_deposit_by_category(ledger_frame(_t(spark, root)))


def customer_360(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    profile = _shared_profile(t)
    priced = ledger.transaction_ledger(t.transactions, t.uncleared_transactions, profile)
    return revenue_reports.customer_360(profile, priced)


def dormant_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    profile = _shared_profile(t)
    priced = ledger.transaction_ledger(t.transactions, t.uncleared_transactions, profile)
    return revenue_reports.dormant_customers(profile, priced)


# Reports over the raw ledgers ------------------------------------------------

def balance_continuity_check(spark: SparkSession, root: str) -> DataFrame:
    return ledger_checks.balance_continuity_check(_t(spark, root).transactions)


def duplicate_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    return ledger_checks.duplicate_transaction_report(_t(spark, root).transactions)


def ledger_reconciliation_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger_checks.ledger_reconciliation_report(t.transactions, t.uncleared_transactions)


def settlement_lag_summary(spark: SparkSession, root: str) -> DataFrame:
    return ledger_checks.settlement_lag_summary(_t(spark, root).transactions)


def top_receiving_banks(spark: SparkSession, root: str) -> DataFrame:
    return ledger_checks.top_receiving_banks(_t(spark, root).transactions)


def transaction_velocity_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ledger_checks.transaction_velocity_alerts(_t(spark, root).transactions)


def deposit_events_vs_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger_checks.deposit_events_vs_ledger(events.deposit_events(t.product_events), t.transactions)


def transfer_network_rank(spark: SparkSession, root: str) -> DataFrame:
    return networks.transfer_network_rank(_t(spark, root).transactions)


# Reports over customers and cards ---------------------------------------------

def cash_advance_exposure(spark: SparkSession, root: str) -> DataFrame:
    return customers.cash_advance_exposure(_t(spark, root).customers)


def plan_mix_by_signup_month(spark: SparkSession, root: str) -> DataFrame:
    return customers.plan_mix_by_signup_month(_t(spark, root).customers)


def card_status_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return customers.card_status_summary(identity.card_accounts(t.cards, profile_frame(t)))


def kyc_verification_funnel(spark: SparkSession, root: str) -> DataFrame:
    return customers.kyc_verification_funnel(_t(spark, root).customers)


def signups_by_city(spark: SparkSession, root: str) -> DataFrame:
    return customers.signups_by_city(_t(spark, root).customers)


def missed_subscription_payments_monthly(spark: SparkSession, root: str) -> DataFrame:
    return customers.missed_subscription_payments_monthly(_t(spark, root).customers)


def fraud_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return customers.fraud_risk_summary(t.customers, t.transactions)


def referral_performance(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return customers.referral_performance(t.customers, t.transactions)


def plan_change_history(spark: SparkSession, root: str) -> DataFrame:
    return customers.plan_change_history(_t(spark, root).customers)


def referral_chains(spark: SparkSession, root: str) -> DataFrame:
    return networks.referral_chains(_t(spark, root).customers)


def shared_identifier_clusters(spark: SparkSession, root: str) -> DataFrame:
    return networks.shared_identifier_clusters(_t(spark, root).customers)


# Reports over analytics events --------------------------------------------------

def deposit_amounts_by_type_daily(spark: SparkSession, root: str) -> DataFrame:
    return events.deposit_amounts_by_type_daily(events.deposit_events(_t(spark, root).product_events))


def device_breakdown_onboarding(spark: SparkSession, root: str) -> DataFrame:
    return events.device_breakdown_onboarding(events.onboarding_events(_t(spark, root).product_events))


def event_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return events.event_volume_daily(_t(spark, root).product_events)


def onboarding_funnel_weekly(spark: SparkSession, root: str) -> DataFrame:
    return activation.onboarding_funnel_weekly(_t(spark, root).product_events)


def event_dedup(spark: SparkSession, root: str) -> DataFrame:
    deduped = events.event_dedup(_t(spark, root).product_events)
    return _table(deduped, "product_events_deduplicated")


def malformed_event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    clean, bad = events.split_malformed_events(_t(spark, root).product_events)
    folder = output_dir(spark, "tables")
    materialize_table(clean, folder, "product_events_clean")
    return materialize_table(bad, folder, "product_events_quarantine")


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_daily_active_users(_t(spark, root).product_events)


def approx_deposit_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_deposit_quantiles(events.deposit_events(_t(spark, root).product_events))


def approx_distinct_devices_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_devices_by_campaign(_t(spark, root).app_events)


def first_opens_by_campaign_daily(spark: SparkSession, root: str) -> DataFrame:
    return acquisition.first_opens_by_campaign_daily(_t(spark, root).app_events)


def cost_per_install_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return acquisition.cost_per_install_monthly(t.ad_stats, t.installs)


# Attribution service logs -------------------------------------------------------

def attribution_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    return attribution.attribution_counts_daily(_t(spark, root).attribution_log)


def link_clicks_daily(spark: SparkSession, root: str) -> DataFrame:
    return attribution.link_clicks_daily(_t(spark, root).link_clicks)


def link_click_extract(
    spark: SparkSession, root: str, link_id: str = "lnk_refer", start_date: str = "2023-01-01",
    end_date: str = "2023-12-31",
) -> DataFrame:
    clicks = attribution.link_click_extract(_t(spark, root).link_clicks, link_id, start_date, end_date)
    return write_json_lines(clicks, work_dir(spark, "link_clicks") + "/extract")


def attribution_log_export(
    spark: SparkSession, root: str, report_type: str = "eo_commerce_event", name: str = "PURCHASE",
    time_zone: str = "America/Los_Angeles", limit: int = 100, start: str = "2024-02-01T00:00:00Z",
    end: str = "2024-02-23T00:00:00Z",
) -> DataFrame:
    rows = attribution.attribution_log_export(
        _t(spark, root).attribution_log, report_type, name, start, end, time_zone, limit
    )
    return write_csv(rows, work_dir(spark, "attribution_log") + "/export").orderBy("log_id")


# Data tests ---------------------------------------------------------------------

def deposit_event_not_null_test(spark: SparkSession, root: str) -> DataFrame:
    return quality.deposit_event_not_null_test(events.deposit_events(_t(spark, root).product_events))


def ledger_quality_tests(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.ledger_quality_tests(t.transactions, t.cards)


def profile_quality_tests(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.profile_quality_tests(t.customers, _shared_profile(t))


# Pipeline, exports and loading ---------------------------------------------------

def build_models(spark: SparkSession, root: str) -> DataFrame:
    return build_all_models(_t(spark, root), output_dir(spark, "warehouse"))


def route_export_files(spark: SparkSession, root: str) -> DataFrame:
    return exports.route_export_files(_t(spark, root).export_files)


def export_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_completeness_report(_t(spark, root).export_files)


def snapshot_export(spark: SparkSession, root: str, day: str = "2024-12-31") -> DataFrame:
    """Export every table in the folder that is a collection of the document store."""
    t = _t(spark, root)
    collections = {name: getattr(t, name) for name in list_tables(spark, root) if name in exports.LOAD_COLLECTIONS}
    return exports.snapshot_export(collections, output_dir(spark, "snapshots"), day)


def load_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    state = output_dir(spark, "arrival")
    files = stream_table(spark, table_path(root, "export_files"))
    return arrival.load_on_arrival(files, state, state + "/checkpoint")


def load_contents_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    state = output_dir(prepare(spark), "contents")
    landed = stream_table(spark, table_path(root, "exported_documents"))
    return arrival.load_contents_on_arrival(landed, state, state + "/checkpoint")


def load_documents(spark: SparkSession, root: str) -> DataFrame:
    """All exported documents as one nested table, with every member that any of them has."""
    return documents.load_documents(documents.usable_documents(_t(spark, root).exported_documents), ("collection", "snapshot_day", "doc_id"))


def snapshot_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return documents.schema_drift(documents.usable_documents(_t(spark, root).exported_documents))


def document_history(spark: SparkSession, root: str) -> DataFrame:
    """History of all exported documents as a table; unusable documents go to a quarantine table."""
    exported = _t(spark, root).exported_documents
    _table(history.unusable_documents(exported), "document_quarantine")
    return _table(history.document_versions(exported), "document_history")


def identity_map(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _table(identity.identity_map(t.customers, t.cards, t.product_events), "identity_map")


# Streaming ------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = output_dir(spark, name)
    return base + "/output", base + "/checkpoint"


def streaming_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "event_dedup_stream")
    return stream_events.streaming_event_dedup(stream_table(spark, table_path(root, "product_events")), out, ckpt)


def streaming_first_open_counts(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "first_open_stream")
    return stream_events.streaming_first_open_counts(stream_table(spark, table_path(root, "app_events")), out, ckpt)


def streaming_deposit_totals_hourly(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "deposit_hourly_stream")
    return stream_events.streaming_deposit_totals_hourly(
        stream_table(spark, table_path(root, "product_events")), out, ckpt
    )


def streaming_sessions(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "sessions_stream")
    return stream_sessions.streaming_sessions(stream_table(spark, table_path(root, "product_events")), out, ckpt)


def streaming_ledger_latest_state(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "ledger_state_stream")
    return stream_ledger.streaming_ledger_latest_state(
        stream_table(spark, table_path(root, "transactions")),
        stream_table(spark, table_path(root, "uncleared_transactions")),
        out,
        ckpt,
    )


def incremental_ledger_upsert(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "ledger_upsert_stream")
    cleared = stream_table(spark, table_path(root, "transactions"))
    pending = stream_table(spark, table_path(root, "uncleared_transactions"))
    return stream_ledger.incremental_ledger_upsert(cleared, out, ckpt, pending)


# Scores --------------------------------------------------------------------------

def fraud_risk_classifier(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return scoring.fraud_risk_classifier(t.customers, t.transactions, t.uncleared_transactions)


def first_deposit_propensity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return scoring.first_deposit_propensity(t.product_events, t.customers)


def churn_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return scoring.churn_risk_scores(t.transactions, t.uncleared_transactions, t.customers)


# Further reports -------------------------------------------------------------------

def campaign_cost_per_first_open(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return acquisition.campaign_cost_per_first_open(t.ad_stats, t.app_events)


def pending_entry_aging(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger_checks.pending_entry_aging(t.transactions, t.uncleared_transactions)


# Campaigns and growth -------------------------------------------------------------

def campaign_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return campaigns.campaign_cohort_retention(activity_frame(t), t.app_events, t.device_links)


def campaign_payback(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return campaigns.campaign_payback(ledger_frame(t), t.ad_stats, t.app_events, t.device_links)


def growth_metrics_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    metrics = growth.growth_metrics_daily(t.ad_stats, t.installs, t.product_events, t.customers, t.transactions)
    return _table(metrics, "growth_metrics_daily", ["day"])


def ledger_category_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger_checks.ledger_category_reconciliation(t.transactions, t.uncleared_transactions)


def spending_forecast(spark: SparkSession, root: str) -> DataFrame:
    return scoring.spending_forecast(_t(spark, root).transactions)


def multi_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return campaigns.multi_touch_attribution(t.app_events, t.device_links, t.transactions)


def ad_audiences(spark: SparkSession, root: str) -> DataFrame:
    """Hashed contacts by audience; each audience is also written as a CSV list of its own, for upload."""
    t = _t(spark, root)
    contacts = _table(audiences.ad_audiences(t.customers, t.exported_documents, t.transactions), "ad_audiences")
    folder = work_dir(spark, "ad_audiences")
    for audience in audiences.AUDIENCES:
        write_csv(contacts.where(F.col("audience") == audience).drop("audience"), f"{folder}/{audience}")
    return contacts


def stalled_onboarding(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stalled_onboarding_stream")
    return stream_onboarding.stalled_onboarding(stream_table(spark, table_path(root, "product_events")), out, ckpt)


# Money held, lent and followed ------------------------------------------------------

def cash_advance_book(spark: SparkSession, root: str) -> DataFrame:
    return balances.cash_advance_book(_t(spark, root).transactions)


def funds_held_daily(spark: SparkSession, root: str) -> DataFrame:
    return balances.funds_held_daily(_t(spark, root).transactions)


def fraud_money_trail(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return networks.money_trail(t.customers, t.transactions)
