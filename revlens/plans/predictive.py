"""Learned models: churn, lead conversion and expansion propensity, account
segments and a revenue forecast.

Training and scoring run on Spark ML.  Categorical inputs are hashed
(``FeatureHasher``) rather than indexed, so no vocabulary is collected to
the Spark driver however many campaigns or geographies exist.  Hold-out
membership is a hash of the entity id and the seed, so it does not depend on
partitioning and the same seed and data give the same split and output.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.config import Settings, materialise
from revlens.functions.columns import month_start
from revlens.plans import scores as sc

HOLDOUT_SHARE = 0.2
DEFAULT_SEED = 42
NULL_CATEGORY = "(null)"
# Each optimizer iteration is one pass over the training rows.
MAX_ITER = 40
TOLERANCE = 1e-5


def in_holdout(key: Column, seed: int, share: float = HOLDOUT_SHARE) -> Column:
    """Deterministic hold-out flag from a hash of the id and the seed."""
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(10000))
    return bucket < F.lit(int(share * 10000))


def _probability(model_output: DataFrame, name: str) -> Column:
    return vector_to_array(F.col("probability"))[1].alias(name)


def _fit_and_score(
    data: DataFrame, features: list[str], label: str, key: str, seed: int, name: str,
    categorical: list[str] | None = None, reg: float = 0.01,
) -> DataFrame:
    """Fit a logistic regression on labelled non-hold-out rows; score every row."""
    stages = []
    feature_cols = list(features)
    if categorical:
        stages.append(FeatureHasher(inputCols=categorical, outputCol="_cat", numFeatures=1 << 18,
                                    categoricalCols=categorical))
        feature_cols.append("_cat")
    stages.append(VectorAssembler(inputCols=feature_cols, outputCol="_raw", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True))
    stages.append(LogisticRegression(featuresCol="features", labelCol="_label", regParam=reg,
                                     maxIter=MAX_ITER, tol=TOLERANCE, standardization=False))
    # Fitting and scoring pass over the features several times; checkpoint
    # them once (reliably, to the shared checkpoint folder) so the upstream
    # plan runs once and survives the loss of an executor.
    prepared = materialise(data.withColumn("in_holdout", in_holdout(F.col(key), seed)))
    train = prepared.where(~F.col("in_holdout") & F.col(label).isNotNull()).withColumn(
        "_label", F.col(label).cast("double")
    )
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(prepared.withColumn("_label", F.lit(0.0)))
    return scored.select(key, _probability(scored, name), "in_holdout")


# ---------------------------------------------------------------- churn


def churn_features(scores: DataFrame, nps_summary: DataFrame, sub_health: DataFrame) -> DataFrame:
    """Account-level features from the account score, NPS summary and
    subscription health (aggregated per account)."""
    subs = sub_health.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.col("is_active") == F.lit(False)).alias("inactive_subscriptions"),
        F.count_if(F.col("is_active")).alias("active_subscriptions"),
        F.avg("sub_health_score").alias("avg_sub_health"),
        F.min("sub_health_score").alias("min_sub_health"),
        F.max("churn_events_last_90d").alias("churn_events_90d"),
        F.sum("billed_amount_90d").alias("billed_90d"),
        F.min("days_to_renewal").alias("min_days_to_renewal"),
    )
    nps = nps_summary.select(
        "account_id", "latest_nps_score", "nps_90d_avg", "promoter_count", "detractor_count", "passive_count"
    )
    j = scores.select(
        "account_id", "mrr", "usage_score", "cs_interaction_score", "product_adoption_score",
        "nps_normalized", "churn_risk_score", "health_score",
    ).join(nps, "account_id", "left").join(subs, "account_id", "left")
    numeric = [c for c in j.columns if c != "account_id"]
    # One projection: missing values become 0 plus a missing-indicator feature.
    return j.select(
        "account_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in numeric],
    )


CHURN_FEATURES = [
    "mrr", "usage_score", "cs_interaction_score", "product_adoption_score", "nps_normalized",
    "churn_risk_score", "health_score", "latest_nps_score", "nps_90d_avg", "promoter_count",
    "detractor_count", "passive_count", "subscriptions", "inactive_subscriptions",
    "active_subscriptions", "avg_sub_health", "min_sub_health", "churn_events_90d", "billed_90d",
    "min_days_to_renewal",
]


def churn_propensity(
    features: DataFrame, labels: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Churn probability per account, trained on the churn labels."""
    feats = CHURN_FEATURES + [f"{c}_missing" for c in CHURN_FEATURES]
    data = features.join(labels.select("account_id", "churn_label"), "account_id", "left")
    return _fit_and_score(data, feats, "churn_label", "account_id", seed, "churn_probability")


# ---------------------------------------------------------------- lead conversion


def lead_conversion_propensity(leads: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Conversion probability per lead from source, medium, campaign, geography
    and creation month; leads without a known outcome are scored only."""
    one = leads.dropDuplicates(["lead_id"])
    cats = ["source", "utm_medium", "utm_campaign", "geo_id", "created_month"]
    data = one.select(
        "lead_id",
        "is_converted",
        *[F.coalesce(F.col(c), F.lit(NULL_CATEGORY)).alias(c) for c in cats[:4]],
        F.coalesce(F.date_format(month_start(F.col("created_at")), "yyyy-MM"), F.lit(NULL_CATEGORY)).alias(
            "created_month"
        ),
    )
    holdout_key = "lead_id"
    scored = _fit_and_score(
        data, [], "is_converted", holdout_key, seed, "conversion_probability", categorical=cats, reg=0.05
    )
    # Hold-out membership applies to labelled leads only.
    return scored.join(one.select("lead_id", "is_converted"), "lead_id").select(
        "lead_id",
        "conversion_probability",
        (F.col("in_holdout") & F.col("is_converted").isNotNull()).alias("in_holdout"),
    )


# ---------------------------------------------------------------- expansion


EXPANSION_HORIZON_DAYS = 90


def expansion_training_frame(
    accounts: DataFrame, usage: DataFrame, logins: DataFrame, billing: DataFrame,
    subscriptions: DataFrame, plans: DataFrame, settings: Settings, horizon_days: int = EXPANSION_HORIZON_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """(training rows with features as of ``as_of - horizon`` and the label
    "billing expanded in the following horizon", scoring rows with features
    as of ``as_of``)."""

    def features_at(s: Settings, upper: bool) -> DataFrame:
        bounded = Settings(as_of=s.as_of, now=s.now, window_end_exclusive=upper)
        u = sc.usage_signals(usage, bounded)
        lg = sc.login_signals(logins, bounded)
        b90 = billing.where(bounded.in_window(F.col("billing_date"), 90)).groupBy("account_id").agg(
            F.sum("amount").alias("billed_90d"), F.count(F.lit(1)).alias("bills_90d")
        )
        b30 = billing.where(bounded.in_window(F.col("billing_date"), 30)).groupBy("account_id").agg(
            F.sum("amount").alias("billed_30d")
        )
        base = accounts.select("account_id").distinct()
        j = (
            base.join(u, "account_id", "left").join(lg, "account_id", "left")
            .join(b90, "account_id", "left").join(b30, "account_id", "left")
            .join(sc.active_mrr(subscriptions, plans), "account_id", "left")
        )
        return j.fillna(0)

    past = settings.with_as_of(settings.as_of - timedelta(days=horizon_days))
    train_x = features_at(past, upper=True)
    start = past.as_of_col()
    end = settings.as_of_col()
    bills = billing.where(F.col("billing_date").isNotNull())
    before = bills.where((F.col("billing_date") >= F.lit(start) - F.expr(f"INTERVAL {horizon_days} DAYS")) & (F.col("billing_date") < start))
    after = bills.where((F.col("billing_date") >= start) & (F.col("billing_date") < end))
    prev = before.groupBy("account_id").agg(F.sum("amount").alias("prev_amt"))
    nxt = after.groupBy("account_id").agg(F.sum("amount").alias("next_amt"))
    label = prev.join(nxt, "account_id", "full_outer").select(
        "account_id",
        (F.coalesce(F.col("next_amt"), F.lit(0.0)) > F.coalesce(F.col("prev_amt"), F.lit(0.0)) * 1.10 + 50)
        .cast("int").alias("expanded"),
    )
    train = train_x.join(label, "account_id", "left").fillna({"expanded": 0})
    return train, features_at(settings, upper=False)


EXPANSION_FEATURES = ["E", "C", "D", "L", "billed_90d", "bills_90d", "billed_30d", "mrr"]


def expansion_propensity(train: DataFrame, current: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Probability that an account's billing grows over the next horizon."""
    stages = [
        VectorAssembler(inputCols=EXPANSION_FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="_label", regParam=0.01, maxIter=MAX_ITER,
                           tol=TOLERANCE),
    ]
    t = materialise(train.withColumn("in_holdout", in_holdout(F.col("account_id"), seed)))
    model = Pipeline(stages=stages).fit(
        t.where(~F.col("in_holdout")).withColumn("_label", F.col("expanded").cast("double"))
    )
    scored = model.transform(current.withColumn("in_holdout", in_holdout(F.col("account_id"), seed)))
    return scored.select("account_id", _probability(scored, "expansion_probability"), "in_holdout")


# ---------------------------------------------------------------- segmentation


SIZE_ORDER = {"1-10": 1.0, "11-50": 2.0, "51-200": 3.0, "201-500": 4.0, "501-1000": 5.0, "1000+": 6.0}
SEGMENT_FEATURES = ["E", "D", "L", "T", "HP", "mrr", "size_rank"]


def segmentation_features(
    current_accounts: DataFrame, usage: DataFrame, logins: DataFrame, tickets: DataFrame,
    subscriptions: DataFrame, plans: DataFrame, settings: Settings,
) -> DataFrame:
    size = F.trim(F.col("company_size"))
    rank = F.lit(0.0)
    for text, value in reversed(list(SIZE_ORDER.items())):
        rank = F.when(size == text, F.lit(value)).otherwise(rank)
    base = current_accounts.select("account_id", rank.alias("size_rank"))
    j = (
        base.join(sc.usage_signals(usage, settings), "account_id", "left")
        .join(sc.login_signals(logins, settings), "account_id", "left")
        .join(sc.ticket_signals(tickets, settings), "account_id", "left")
        .join(sc.active_mrr(subscriptions, plans), "account_id", "left")
    )
    return j.select("account_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SEGMENT_FEATURES])


def account_segmentation(features: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """k-means segments over standardised usage, support, revenue and size."""
    logged = features.select(
        "account_id", *[F.log1p(F.col(c)).alias(c) for c in SEGMENT_FEATURES]
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ])
    logged = materialise(logged)
    model = pipeline.fit(logged)
    out = model.transform(logged).select("account_id", F.col("segment").cast("bigint"))
    return out.join(features, "account_id")


# ---------------------------------------------------------------- revenue forecast


FORECAST_MONTHS = 3
HISTORY_MONTHS = 12


def revenue_forecast(
    billing: DataFrame, subscriptions: DataFrame, plans: DataFrame, settings: Settings,
    horizon: int = FORECAST_MONTHS, history: int = HISTORY_MONTHS,
) -> DataFrame:
    """Monthly billed revenue per account for the next ``horizon`` months.

    A least-squares trend per account over its last ``history`` billed months
    (``regr_slope`` / ``regr_intercept`` aggregates, so one grouped pass),
    floored at the account's active recurring revenue as renewals keep
    billing at least the plan price.  The trend is fitted over billed
    months; an account with a single billed month uses its mean over the
    history window, and one billed only before it is forecast at its floor.
    """
    first_month = F.add_months(F.trunc(F.to_date(settings.as_of_col()), "month"), -history)
    as_of_month = F.trunc(F.to_date(settings.as_of_col()), "month")
    monthly = (
        billing.where(F.col("account_id").isNotNull() & F.col("billing_date").isNotNull())
        .withColumn("month", month_start(F.col("billing_date")))
        .where(F.col("month") < as_of_month)
        .groupBy("account_id", "month")
        .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount"))
        .withColumn("x", F.months_between(F.col("month"), first_month).cast("double"))
    )
    recent = F.when(F.col("x") >= 0, F.col("amount"))
    fit = monthly.groupBy("account_id").agg(
        F.regr_slope(recent, "x").alias("slope"),
        F.regr_intercept(recent, "x").alias("intercept"),
        (F.sum(recent) / F.lit(float(history))).alias("mean_amount"),
    )
    floor = sc.active_mrr(subscriptions, plans)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    j = fit.join(floor, "account_id", "full_outer").select(
        "account_id", "slope", "intercept", "mean_amount", F.coalesce(F.col("mrr"), F.lit(0.0)).alias("mrr"), steps
    )
    x = F.lit(float(history - 1)) + F.col("step")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * x, F.col("mean_amount"), F.lit(0.0))
    return j.select(
        "account_id",
        F.add_months(as_of_month, F.col("step") - 1).alias("forecast_month"),
        F.greatest(trend, F.col("mrr")).alias("forecast_amount"),
        F.col("mrr").alias("recurring_floor"),
    )


def total_revenue_forecast(per_account: DataFrame) -> DataFrame:
    return per_account.groupBy("forecast_month").agg(F.sum("forecast_amount").alias("forecast_amount"))
