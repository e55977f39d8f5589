"""Batch entry points: one function per published table.

Each takes a Spark session and the folder of landed extracts (one Parquet
table per source) and returns the table as a lazy DataFrame.  They configure
the session (UTC, adaptive execution), conform the sources and build the
model with the default reporting date.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import Settings, configure_session, ts_lit
from revlens.operators import approx, audits
from revlens.operators import conform as cf
from revlens.operators import dedupe as dd
from revlens.operators.dedupe import dedupe_by_id
from revlens.plans import daily, history, jobs, journey, lifecycle, marketing, predictive, product_use, retention
from revlens.plans import scores as sc
from revlens.plans.core import CoreTables
from revlens.plans.models import RevOpsModels
from revlens.sources import catalog
from revlens.sources.raw import read_raw, read_raw_tables
from revlens.sources.schemas import LANDED_TABLE_NAMES, RAW_TABLE_NAMES
from revlens.sources.seeds import lookup_seed
from revlens.sources.sinks import read_table, write_table
from revlens.streaming import activity, ingest, silence


def models(spark: SparkSession, source_dir: str, settings: Settings | None = None,
           shared: frozenset[str] = frozenset()) -> RevOpsModels:
    configure_session(spark)
    return RevOpsModels(CoreTables.from_raw(spark, source_dir), settings, shared)


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    configure_session(spark)
    return read_raw(spark, source_dir, name)


# ---------------------------------------------------------------- conformed tables


def conform_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_accounts(_raw(spark, source_dir, "accounts"))


def conform_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_contacts(_raw(spark, source_dir, "contacts"))


def conform_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_leads(_raw(spark, source_dir, "leads"))


def conform_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_opportunities(_raw(spark, source_dir, "opportunities"))


def conform_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_subscriptions(_raw(spark, source_dir, "subscriptions"))


def conform_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_plans(_raw(spark, source_dir, "plans"))


def conform_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_billing(_raw(spark, source_dir, "billing_events"))


def conform_churn_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_churn_events(_raw(spark, source_dir, "churn_events"))


def conform_usage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_usage_events(_raw(spark, source_dir, "usage_events"))


def conform_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_logins(_raw(spark, source_dir, "login_events"))


def conform_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_tickets(_raw(spark, source_dir, "support_tickets"))


def conform_nps(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_nps(_raw(spark, source_dir, "nps_responses"))


def conform_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension over the span of billing dates."""
    billing = cf.conform_billing(_raw(spark, source_dir, "billing_events"))
    return cf.conform_dates(cf.calendar(billing, "billing_date"))


def conform_feature_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_feature_adoption(_raw(spark, source_dir, "feature_adoption"))


def conform_marketing_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_marketing_touches(_raw(spark, source_dir, "marketing_touches"))


def _lookup(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return cf.conform(lookup_seed(_raw(spark, source_dir, "crm_lookups"), name), name)


def conform_geos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country and region per geo id, from the CRM's lookup export."""
    return _lookup(spark, source_dir, "geos")


def conform_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return cf.conform_products(_raw(spark, source_dir, "products"))


def conform_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, success, support and finance staff from the CRM's lookup export."""
    return _lookup(spark, source_dir, "users")


def conform_opportunity_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deal stages (open ones, won and lost) from the CRM's lookup export."""
    return _lookup(spark, source_dir, "opportunity_stages")


# ---------------------------------------------------------------- scores


def account_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).account_score


def contact_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).contact_score


def lead_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead scores from source, medium and the marketing touches of the last 30 days."""
    m = models(spark, source_dir)
    return sc.lead_score(m.core.leads, conform_marketing_touches(spark, source_dir), m.settings)


def account_nps(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).account_nps


def opportunity_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).opportunity_health


def subscription_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).subscription_health


# ---------------------------------------------------------------- marts


def activation_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).activation_cohort


def churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).churn_labels


def expansion_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).expansion_cohort


def monthly_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).monthly_funnel


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).customer_360


def customer_360_single_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).customer_360_single_grain


# ---------------------------------------------------------------- activation feeds


def account_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).account_signals


def churn_risk_push(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).churn_risk_push


def contact_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).contact_engagement


def lead_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).lead_activation


def opportunity_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).opportunity_alerts


# ---------------------------------------------------------------- dashboards


def activation_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir, shared=frozenset({"activation_cohort"})).activation_conversion_funnel


def engagement_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).engagement_usage


def executive_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir, shared=frozenset({"churn_labels"})).executive_metrics


def executive_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    shared = frozenset({"account_score", "subscription_health", "expansion_cohort"})
    return models(spark, source_dir, shared=shared).executive_dashboard


def revenue_expansion(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).revenue_expansion


def owner_pipeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).owner_pipeline


def renewal_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).renewal_calendar


# ---------------------------------------------------------------- derived and audited tables


def product_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    products = conform_products(spark, source_dir)
    return sc.product_adoption(products, conform_feature_adoption(spark, source_dir), m.core.accounts, m.settings)


def account_score_as_of(spark: SparkSession, source_dir: str, as_of: datetime = datetime(2023, 11, 15)) -> DataFrame:
    """Scores of the accounts that existed at ``as_of``, from the activity before it only."""
    c = models(spark, source_dir).core
    existing = c.current_accounts.where(F.col("created_at") < ts_lit(as_of))
    settings = Settings(as_of=as_of, window_end_exclusive=True)
    return sc.account_score(existing, c.usage, c.logins, c.tickets, c.nps, c.subscriptions, c.plans, settings)


def account_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return retention.account_retention(m.core.current_accounts, m.core.usage, m.core.logins, m.settings)


def revenue_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.revenue_movements(conform_billing(spark, source_dir))


def marketing_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    c = models(spark, source_dir).core
    touches, stages = conform_marketing_touches(spark, source_dir), conform_opportunity_stages(spark, source_dir)
    return marketing.marketing_attribution(touches, c.leads, c.opportunities, stages)


def lead_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    geos = _lookup(spark, source_dir, "geos")
    return marketing.lead_routing(conform_leads(spark, source_dir), geos, conform_users(spark, source_dir))


def usage_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_use.usage_sessions(conform_usage_events(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str, as_of: datetime = datetime(2023, 12, 1)) -> DataFrame:
    """Three further products for each account, learnt from the feature uses before ``as_of``."""
    products = conform_products(spark, source_dir)
    uses = conform_feature_adoption(spark, source_dir)
    return product_use.product_recommendations(conform_accounts(spark, source_dir), uses, products, as_of)


def usage_by_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the version history of the accounts, then usage by the stage each account had at the time."""
    root = jobs.shared_root(spark)
    write_table(lifecycle.account_versions(conform_accounts(spark, source_dir)), root, "history", "account_versions")
    return lifecycle.usage_by_stage(read_table(spark, root, "history", "account_versions"), conform_usage_events(spark, source_dir))


def account_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return lifecycle.account_survival(m.core.current_accounts, m.activation_cohort, m.core.churn_events, m.settings)


def activation_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return lifecycle.activation_drivers(m.core.current_accounts, m.core.usage, m.core.logins, m.settings)


def customer_journey_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish which customer each record belongs to, then count how far the customers of each month came."""
    m, root = models(spark, source_dir), jobs.shared_root(spark)
    write_table(journey.customers(m.core.leads, m.core.contacts, m.core.accounts), root, "marts", "customers")
    people = read_table(spark, root, "marts", "customers")
    return journey.customer_journey_funnel(people, m.activation_cohort, m.expansion_cohort)


def support_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return lifecycle.support_backlog(m.core.tickets, m.settings)


def signal_changes(spark: SparkSession, source_dir: str, first: date = date(2023, 12, 2), last: date = date(2024, 1, 1)) -> DataFrame:
    """Each day's new and changed account signals, as handed to the CRM and success tools."""
    return daily.hand_over_signal_changes(spark, models(spark, source_dir).core, jobs.shared_root(spark), first, last)


def account_score_history(spark: SparkSession, source_dir: str) -> DataFrame:
    c = models(spark, source_dir).core
    return history.account_score_history(
        c.accounts, c.usage, c.logins, c.tickets, c.nps, c.subscriptions, c.plans
    )


def approx_active_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return approx.approx_active_contacts(m.core.accounts, m.core.usage, m.settings)


def approx_monthly_active(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_monthly_active(models(spark, source_dir).core.usage)


def dedupe_usage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The usage fact with one row per event id."""
    return dedupe_by_id(conform_usage_events(spark, source_dir), "event_id")


def merge_account_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current-state account table: newest version of every account."""
    return dd.merge_account_versions(None, conform_accounts(spark, source_dir))


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    configure_session(spark)
    return read_raw_tables(spark, source_dir)


def key_uniqueness_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.key_uniqueness_audit(_raw_tables(spark, source_dir))


def orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_key_audit(_raw_tables(spark, source_dir))


def data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every landed table as ``raw.<table>`` in the catalog, with a profile of all columns."""
    configure_session(spark)
    root, profiles = jobs.shared_root(spark), []
    for name in LANDED_TABLE_NAMES:
        catalog.publish(read_raw(spark, source_dir, name), f"raw.{name}", root)
        profiles.append(catalog.column_profile(spark, f"raw.{name}"))
    return reduce(DataFrame.union, profiles)


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return audits.source_freshness(m.core.by_source_name(), m.settings)


def validate_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.validate_raw_sources(_raw_tables(spark, source_dir))


# ---------------------------------------------------------------- learned models


def churn_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    feats = predictive.churn_features(m.account_score, m.account_nps, m.subscription_health)
    return predictive.churn_propensity(feats, m.churn_labels)


def lead_conversion_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return predictive.lead_conversion_propensity(models(spark, source_dir).core.leads)


def expansion_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    c = m.core
    train, current = predictive.expansion_training_frame(
        c.current_accounts, c.usage, c.logins, c.billing, c.subscriptions, c.plans, m.settings
    )
    return predictive.expansion_propensity(train, current)


def account_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    c = m.core
    feats = predictive.segmentation_features(
        c.current_accounts, c.usage, c.logins, c.tickets, c.subscriptions, c.plans, m.settings
    )
    return predictive.account_segmentation(feats)


def revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return predictive.revenue_forecast(m.core.billing, m.core.subscriptions, m.core.plans, m.settings)


# ---------------------------------------------------------------- scheduled jobs
# Each writes below a fresh folder of the session's shared checkpoint
# directory and returns what it published.


def raw_to_core(spark: SparkSession, source_dir: str) -> DataFrame:
    root = jobs.shared_root(spark)
    jobs.raw_to_core(spark, source_dir, root)
    return jobs.published_summary(spark, root, {jobs.STAGING: RAW_TABLE_NAMES})


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.full_refresh(spark, source_dir, jobs.shared_root(spark))


def activation_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.activation_export(spark, source_dir, jobs.shared_root(spark))


def churn_risk_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.sync(spark, source_dir, jobs.shared_root(spark), ["account_score"], "churn_risk_push")


def account_signals_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.sync(spark, source_dir, jobs.shared_root(spark), ["account_score", "subscription_health"],
                     "account_signals")


def contact_engagement_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.sync(spark, source_dir, jobs.shared_root(spark), ["contact_score"], "contact_engagement",
                     sources=["contacts", "login_events", "usage_events"])


def lead_activation_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.sync(spark, source_dir, jobs.shared_root(spark), ["lead_score"], "lead_activation",
                     sources=["leads"])


def opportunity_alerts_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.sync(spark, source_dir, jobs.shared_root(spark), ["account_score", "opportunity_health"],
                     "opportunity_alerts")


def executive_metrics_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.executive_metrics_refresh(spark, source_dir, jobs.shared_root(spark))


def unified_dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.unified_dashboard_refresh(spark, source_dir, jobs.shared_root(spark))


# ---------------------------------------------------------------- streams
# Run over every file landed so far (availableNow trigger), then return the
# published table.


def stream_usage_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    configure_session(spark)
    return ingest.ingest_until_caught_up(spark, source_dir, "usage_events", jobs.shared_root(spark),
                                         file_glob="usage_events*.parquet")


def stream_login_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    configure_session(spark)
    return ingest.ingest_until_caught_up(spark, source_dir, "login_events", jobs.shared_root(spark),
                                         file_glob="login_events*.parquet")


def stream_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    configure_session(spark)
    root = jobs.shared_root(spark)
    activity.start_daily_activity(spark, source_dir, root, usage_glob="usage_events*.parquet",
                                  login_glob="login_events*.parquet").awaitTermination()
    return activity.read_daily_activity(spark, root)


def total_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast billed revenue per month summed over all accounts."""
    return predictive.total_revenue_forecast(revenue_forecast(spark, source_dir))


def stream_silence_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    configure_session(spark)
    root = jobs.shared_root(spark)
    usage = ingest.read_landing(spark, source_dir, "usage_events", "usage_events*.parquet")
    logins = ingest.read_landing(spark, source_dir, "login_events", "login_events*.parquet")
    silence.start_silence_alerts(usage, logins, root).awaitTermination()
    return silence.read_silence_alerts(spark, root)
