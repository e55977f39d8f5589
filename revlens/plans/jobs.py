"""Scheduled jobs that publish tables to a warehouse folder.

Layout: ``<root>/<layer>/<table>`` with layers ``staging`` (typed sources;
the core layer reads the same files, so facts are not written twice),
``audits``, ``scores``, ``marts``, ``activation``, ``dashboards``,
``quarantine`` and ``exports``.  Every write replaces its table whole, so rerunning a job after
a failure gives the same tables and never appends twice.  Tables are written
in dependency order and downstream models read the written tables back,
which also cuts the lineage of long plans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.config import Settings, configure_session, shared_folder
from revlens.operators import audits
from revlens.operators.conform import conform
from revlens.operators.dedupe import dedupe_by_id, merge_account_versions
from revlens.plans.core import CoreTables, empty_table
from revlens.plans.models import RevOpsModels
from revlens.sources.raw import read_raw, read_raw_tables
from revlens.sources.schemas import FACT_DATE_COLUMN, RAW_TABLE_NAMES
from revlens.sources.sinks import export_table, layer_path, read_if_exists, read_table, write_table

STAGING = "staging"
CORE = "core"


def shared_root(spark: SparkSession, name: str = "revlens") -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The session must name ``spark.checkpoint.dir`` (a folder every executor
    can reach); a job run without an explicit warehouse writes below it.
    """
    return shared_folder(spark, name)


def raw_to_core(spark: SparkSession, source_dir: str, root: str) -> CoreTables:
    """Conform the twelve landed extracts into typed staging tables.

    Facts are laid out by event date.  The core layer is the staging files
    under the ``core`` name: :func:`read_core` reads them, and they are
    registered as ``core_<table>`` views for SQL users.
    """
    configure_session(spark)
    for name in RAW_TABLE_NAMES:
        typed = conform(read_raw(spark, source_dir, name), name)
        write_table(typed, root, STAGING, name, FACT_DATE_COLUMN.get(name))
    core = read_core(spark, root)
    for name, df in core.by_source_name().items():
        df.createOrReplaceTempView(f"core_{name}")
    return core


def read_core(spark: SparkSession, root: str) -> CoreTables:
    return CoreTables.from_warehouse(spark, root, STAGING)


def publish(models: RevOpsModels, root: str, layer: str, names: list[str]) -> dict[str, DataFrame]:
    """Write each named model, then return the written tables read back."""
    spark = models.core.accounts.sparkSession
    out = {}
    for name in names:
        df = getattr(models, name)
        if df is None:
            continue
        write_table(df, root, layer, name)
        out[name] = read_table(spark, root, layer, name)
    return out


class PublishedModels(RevOpsModels):
    """Models whose upstream tables are read from what the job already wrote."""

    def __init__(self, core: CoreTables, settings: Settings, written: dict[str, DataFrame]):
        super().__init__(core, settings)
        for name, df in written.items():
            self.__dict__[name] = df


def _publish_layers(spark: SparkSession, core: CoreTables, settings: Settings, root: str,
                    layers: list[tuple[str, list[str]]]) -> dict[str, DataFrame]:
    written: dict[str, DataFrame] = {}
    for layer, names in layers:
        models = PublishedModels(core, settings, written)
        written.update(publish(models, root, layer, names))
    return written


def full_refresh(spark: SparkSession, source_dir: str, root: str, settings: Settings | None = None) -> DataFrame:
    """Raw sources to core, scores, activation feeds, marts and dashboards.

    Returns one row per published table: layer, table, rows and path.
    """
    settings = settings or Settings()
    core = raw_to_core(spark, source_dir, root)
    audit_names = publish_audits(spark, source_dir, root, core, settings)
    m = RevOpsModels
    written = _publish_layers(spark, core, settings, root, [
        ("scores", m.SCORE_TABLES),
        ("marts", m.MART_TABLES),
        ("activation", m.ACTIVATION_TABLES),
        ("dashboards", m.DASHBOARD_TABLES),
    ])
    return published_summary(
        spark, root, {STAGING: RAW_TABLE_NAMES, AUDITS: audit_names, **_layers_of(written)}
    )


AUDITS = "audits"


def publish_audits(spark: SparkSession, source_dir: str, root: str, core: CoreTables,
                   settings: Settings) -> list[str]:
    """Write the data-quality reports of the landed extracts to the audits layer."""
    raw = read_raw_tables(spark, source_dir)
    reports = {
        "key_uniqueness_audit": audits.key_uniqueness_audit(raw),
        "orphan_key_audit": audits.orphan_key_audit(raw),
        "source_freshness": audits.source_freshness(core.by_source_name(), settings),
        "validate_raw_sources": audits.validate_raw_sources(raw),
    }
    for name, df in reports.items():
        write_table(df, root, AUDITS, name)
    return list(reports)


def _layers_of(written: dict[str, DataFrame]) -> dict[str, list[str]]:
    m = RevOpsModels
    layers = {"scores": m.SCORE_TABLES, "marts": m.MART_TABLES, "activation": m.ACTIVATION_TABLES,
              "dashboards": m.DASHBOARD_TABLES}
    return {layer: [n for n in names if n in written] for layer, names in layers.items()}


def published_summary(spark: SparkSession, root: str, layers: dict[str, list[str]]) -> DataFrame:
    """Row counts of published tables (Parquet footers make these cheap)."""
    parts = []
    for layer, names in layers.items():
        for name in names:
            df = read_table(spark, root, layer, name)
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                F.col("rows").cast("bigint"), F.lit(layer_path(root, layer, name)).alias("path"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ACTIVATION_EXPORTS = ["account_signals", "churn_risk_push", "contact_engagement", "lead_activation",
                      "opportunity_alerts"]


def activation_export(spark: SparkSession, source_dir: str, root: str, fmt: str = "csv",
                      settings: Settings | None = None) -> DataFrame:
    """Export the five activation feeds as CSV, JSON or Parquet files."""
    settings = settings or Settings()
    core = raw_to_core(spark, source_dir, root)
    written = _publish_layers(spark, core, settings, root, [
        ("scores", ["account_score", "contact_score", "lead_score", "opportunity_health", "subscription_health"]),
        ("activation", ACTIVATION_EXPORTS),
    ])
    rows = []
    for name in ACTIVATION_EXPORTS:
        path = export_table(written[name], layer_path(root, "exports", f"{name}.{fmt}"), fmt)
        back = spark.read.format(fmt).options(**({"header": True, "inferSchema": False} if fmt == "csv" else {})).load(path)
        rows.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(fmt).alias("format"),
            F.col("rows").cast("bigint"), F.lit(path).alias("path"),
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def sync(spark: SparkSession, source_dir: str, root: str, scores: list[str], feed: str,
         sources: list[str] | None = None, fmt: str = "csv", settings: Settings | None = None) -> DataFrame:
    """Daily feed job: conform, write the score tables it reads, write and
    export the feed, and return the feed as written."""
    settings = settings or Settings()
    configure_session(spark)
    names = sources or RAW_TABLE_NAMES
    for name in names:
        write_table(conform(read_raw(spark, source_dir, name), name), root, STAGING, name, FACT_DATE_COLUMN.get(name))
    core = read_core(spark, root) if sources is None else _partial_core(spark, root, names)
    written = _publish_layers(spark, core, settings, root, [("scores", scores), ("activation", [feed])])
    export_table(written[feed], layer_path(root, "exports", f"{feed}.{fmt}"), fmt)
    return written[feed]


def _partial_core(spark: SparkSession, root: str, names: list[str]) -> CoreTables:
    tables = {}
    for name in RAW_TABLE_NAMES:
        if name in names:
            tables[name] = read_table(spark, root, STAGING, name, with_month=True)
        else:
            tables[name] = empty_table(spark, name)
    return CoreTables.from_tables(tables)


def executive_metrics_refresh(spark: SparkSession, source_dir: str, root: str,
                              settings: Settings | None = None) -> DataFrame:
    settings = settings or Settings()
    core = raw_to_core(spark, source_dir, root)
    written = _publish_layers(spark, core, settings, root, [
        ("scores", ["account_score", "account_nps", "product_adoption"]),
        ("marts", ["activation_cohort", "expansion_cohort", "churn_labels", "monthly_funnel"]),
        ("dashboards", ["executive_metrics"]),
    ])
    return written["executive_metrics"]


def unified_dashboard_refresh(spark: SparkSession, source_dir: str, root: str,
                              settings: Settings | None = None) -> DataFrame:
    settings = settings or Settings()
    core = raw_to_core(spark, source_dir, root)
    written = _publish_layers(spark, core, settings, root, [
        ("scores", ["account_score", "account_nps", "subscription_health"]),
        ("marts", ["activation_cohort", "expansion_cohort", "churn_labels", "monthly_funnel", "customer_360"]),
        ("activation", ["account_signals"]),
        ("dashboards", ["executive_dashboard"]),
    ])
    return written["executive_dashboard"]


def quarantine_run(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Write rows passing every rule to the typed tables and offending rows
    whole to quarantine; return the findings.  Bad rows never fail the run."""
    configure_session(spark)
    tables = read_raw_tables(spark, source_dir)
    for name, df in tables.items():
        good, bad = audits.split_valid(name, df)
        write_table(conform(good, name), root, STAGING, name, FACT_DATE_COLUMN.get(name))
        write_table(bad, root, "quarantine", name)
    return audits.validate_raw_sources(tables)


def dedupe_usage_run(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Write the usage fact with one row per event id, laid out by event date."""
    configure_session(spark)
    typed = dedupe_by_id(conform(read_raw(spark, source_dir, "usage_events"), "usage_events"), "event_id")
    write_table(typed, root, CORE, "usage_events", "event_timestamp")
    return read_table(spark, root, CORE, "usage_events")


def merge_accounts_run(spark: SparkSession, extract: DataFrame, root: str) -> DataFrame:
    """Upsert an account extract into ``<root>/core/current_accounts``.

    Every merge writes a new version in a folder of its own and only then
    enters it in the list of versions.  A merge that stops half-way leaves the
    version before it in force, and a rerun merges into that one again.
    """
    path = layer_path(root, CORE, "current_accounts")
    listed = read_if_exists(spark, f"{path}/versions")
    newest = listed.agg(F.max(F.struct("version", "folder")).alias("v")).first().v if listed is not None else None
    current = spark.read.parquet(f"{path}/{newest.folder}") if newest else None
    folder = f"data-{uuid.uuid4().hex}"
    merge_account_versions(current, extract).write.parquet(f"{path}/{folder}")
    entry = spark.range(1).select(F.lit(newest.version + 1 if newest else 1).alias("version"), F.lit(folder).alias("folder"))
    entry.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.parquet(f"{path}/{folder}").select(*extract.columns)
