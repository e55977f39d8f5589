"""All models of one reporting run, built lazily and shared.

:class:`RevOpsModels` wires the model functions together.  Each model is
built once per instance and reused by every consumer, so a query that reads
the account score through several paths (the unified dashboard reaches it
four ways) holds one plan for it, and Spark can reuse its exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.config import Settings, materialise
from revlens.plans import activation as act
from revlens.plans import dashboards as dash
from revlens.plans import marts
from revlens.plans import scores as sc
from revlens.plans.core import CoreTables

OPPORTUNITY_HEALTH_COLUMNS = [
    "oppt_id", "account_id", "stage_id", "owner_user_id", "amount", "time_in_stage_risk",
    "engagement_risk", "account_health_risk", "health_score", "updated_at",
]


class RevOpsModels:
    """Lazily built models of one run.

    ``shared`` names models that several consumers of one query read.  Each
    consumer prunes a model to the columns it needs, so the copies are not
    identical plans and Spark would compute the model once per consumer,
    re-scanning its facts.  A shared model is instead written once to the
    session's checkpoint folder (a reliable checkpoint, which also cuts the
    lineage) and every consumer reads that.
    """

    def __init__(self, core: CoreTables, settings: Settings | None = None,
                 shared: frozenset[str] | set[str] = frozenset()):
        self.core = core
        self.settings = settings or Settings()
        self.shared = frozenset(shared)

    def __getattribute__(self, name: str):
        value = object.__getattribute__(self, name)
        if name in object.__getattribute__(self, "shared") and isinstance(value, DataFrame):
            done = object.__getattribute__(self, "__dict__").setdefault("_materialised", {})
            if name not in done:
                done[name] = materialise(value)
            return done[name]
        return value

    # ------------------------------------------------------------ scores
    @cached_property
    def account_score(self) -> DataFrame:
        c = self.core
        return sc.account_score(
            c.accounts, c.usage, c.logins, c.tickets, c.nps, c.subscriptions, c.plans, self.settings
        )

    @cached_property
    def contact_score(self) -> DataFrame:
        c = self.core
        return sc.contact_score(c.contacts, c.logins, c.usage, self.settings)

    @cached_property
    def lead_score(self) -> DataFrame:
        return sc.lead_score(self.core.leads, self.core.touches, self.settings)

    @cached_property
    def account_nps(self) -> DataFrame:
        return sc.account_nps(self.core.accounts, self.core.nps, self.settings)

    @cached_property
    def _deal_rows(self) -> DataFrame:
        c = self.core
        return sc.opportunity_health(
            c.opportunities, c.usage, self.account_score, self.settings,
            extra_columns=("created_at", "closed_at"),
        )

    @cached_property
    def opportunity_health(self) -> DataFrame:
        return self._deal_rows.select(*OPPORTUNITY_HEALTH_COLUMNS)

    @cached_property
    def product_adoption(self) -> DataFrame | None:
        c = self.core
        if c.products is None or c.feature_adoption is None:
            return None
        return sc.product_adoption(c.products, c.feature_adoption, c.accounts, self.settings)

    @cached_property
    def subscription_health(self) -> DataFrame:
        c = self.core
        return sc.subscription_health(c.subscriptions, c.plans, c.billing, c.churn_events, self.settings)

    # ------------------------------------------------------------ marts
    @cached_property
    def activation_cohort(self) -> DataFrame:
        return marts.activation_cohort(self.core.current_accounts, self.core.usage, self.settings)

    @cached_property
    def churn_labels(self) -> DataFrame:
        c = self.core
        return marts.churn_labels(
            c.accounts, c.usage, c.logins, c.subscriptions, c.churn_events, self.account_score,
            self.settings,
        )

    @cached_property
    def expansion_cohort(self) -> DataFrame:
        c = self.core
        return marts.expansion_cohort(c.billing, c.subscriptions, c.plans, self.settings)

    @cached_property
    def monthly_funnel(self) -> DataFrame:
        c = self.core
        return marts.monthly_funnel(
            c.leads, c.contacts, c.current_accounts, self.activation_cohort, self.expansion_cohort,
            self.churn_labels, self.settings,
        )

    def _profile(self, per_subscription: bool) -> DataFrame:
        c = self.core
        activity = [
            sc.usage_signals(c.usage, self.settings), sc.login_signals(c.logins, self.settings),
            sc.ticket_signals(c.tickets, self.settings),
        ]
        return marts.customer_360(
            c.current_accounts, c.contacts, c.billing, c.opportunities, activity, self.account_score,
            self.subscription_health, self.settings, per_subscription,
        )

    @cached_property
    def customer_360(self) -> DataFrame:
        return self._profile(per_subscription=True)

    @cached_property
    def customer_360_single_grain(self) -> DataFrame:
        return self._profile(per_subscription=False)

    # ------------------------------------------------------------ activation feeds
    @cached_property
    def account_signals(self) -> DataFrame:
        return act.account_signals(
            self.account_score, self.subscription_health, self.settings.contiguous_bands
        )

    @cached_property
    def churn_risk_push(self) -> DataFrame:
        return act.churn_risk_push(self.account_score, self.core.churn_events, self.settings)

    @cached_property
    def contact_engagement(self) -> DataFrame:
        c = self.core
        return act.contact_engagement(
            self.contact_score, c.contacts, c.logins, c.feature_adoption, self.settings
        )

    @cached_property
    def lead_activation(self) -> DataFrame:
        return act.lead_activation(self.lead_score, self.settings.contiguous_bands)

    @cached_property
    def opportunity_alerts(self) -> DataFrame:
        return act.opportunity_alerts(self.core.opportunities, self._deal_rows, self.settings)

    # ------------------------------------------------------------ dashboards
    @cached_property
    def activation_conversion_funnel(self) -> DataFrame:
        return dash.activation_conversion_funnel(self.monthly_funnel, self.activation_cohort)

    @cached_property
    def engagement_usage(self) -> DataFrame:
        c = self.core
        return dash.engagement_usage(c.logins, c.usage, c.feature_adoption, c.contacts, self.contact_score)

    @cached_property
    def executive_metrics(self) -> DataFrame:
        return dash.executive_metrics(
            self.monthly_funnel, self.account_nps, self.product_adoption, self.churn_labels
        )

    @cached_property
    def executive_dashboard(self) -> DataFrame:
        if self.settings.single_grain:
            profile = self.customer_360_single_grain
            signals = dash.one_signal_row(self.account_signals)
        else:
            profile, signals = self.customer_360, self.account_signals
        return dash.executive_dashboard(
            profile, self.account_score, signals, self.expansion_cohort, self.monthly_funnel
        )

    @cached_property
    def revenue_expansion(self) -> DataFrame:
        health = self.subscription_health
        if self.settings.single_grain:
            health = dash.one_health_row(health)
        return dash.revenue_expansion(self.core.billing, self.expansion_cohort, health, self.account_score)

    @cached_property
    def owner_pipeline(self) -> DataFrame:
        deals = self._deal_rows.withColumn(
            "alert_type",
            act.alert_type(F.col("created_at"), F.col("closed_at"), F.col("amount"), F.col("health_score"),
                           self.settings),
        )
        return dash.owner_pipeline(deals)

    @cached_property
    def renewal_calendar(self) -> DataFrame:
        return dash.renewal_calendar(self.core.subscriptions, self.subscription_health, self.settings)

    # ------------------------------------------------------------ publishing order
    SCORE_TABLES = [
        "account_score", "contact_score", "lead_score", "account_nps", "opportunity_health",
        "product_adoption", "subscription_health",
    ]
    MART_TABLES = [
        "activation_cohort", "churn_labels", "expansion_cohort", "monthly_funnel", "customer_360",
        "customer_360_single_grain",
    ]
    ACTIVATION_TABLES = [
        "account_signals", "churn_risk_push", "contact_engagement", "lead_activation",
        "opportunity_alerts",
    ]
    DASHBOARD_TABLES = [
        "activation_conversion_funnel", "engagement_usage", "executive_metrics",
        "executive_dashboard", "revenue_expansion", "owner_pipeline", "renewal_calendar",
    ]
