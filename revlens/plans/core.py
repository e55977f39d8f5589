"""The typed core tables every model reads.

:class:`CoreTables` holds one DataFrame per conformed source.  Built from a
folder of landed extracts it conforms them lazily; built from a warehouse it
reads the published typed tables.  Models receive these DataFrames
explicitly, so each model is testable on small hand-made tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revlens.config import PARTITION_COLUMN
from revlens.operators.conform import conform
from revlens.operators.dedupe import dedupe_by_id, latest_versions
from revlens.sources.raw import read_raw
from revlens.sources.schemas import RAW_TABLE_NAMES, typed_schema
from revlens.sources.sinks import read_table


_FIELDS = {
    "accounts": "accounts",
    "contacts": "contacts",
    "leads": "leads",
    "opportunities": "opportunities",
    "subscriptions": "subscriptions",
    "plans": "plans",
    "billing": "billing_events",
    "churn_events": "churn_events",
    "usage": "usage_events",
    "logins": "login_events",
    "tickets": "support_tickets",
    "nps": "nps_responses",
}


class CoreTables:
    """Typed core tables, each built on first use.

    ``loader(name)`` returns the typed table of a source; only the tables a
    model reads are ever planned.  ``feature_adoption``, ``touches`` and
    ``products`` are sources that not every installation lands; ``None``
    means none.
    """

    def __init__(self, loader, feature_adoption: DataFrame | None = None,
                 touches: DataFrame | None = None, products: DataFrame | None = None):
        self._loader = loader
        self._tables: dict[str, DataFrame] = {}
        self.feature_adoption = feature_adoption
        self.touches = touches
        self.products = products

    def table(self, source: str) -> DataFrame:
        if source not in self._tables:
            self._tables[source] = self._loader(source)
        return self._tables[source]

    def __getattr__(self, field: str) -> DataFrame:
        if field.startswith("_") or field not in _FIELDS:
            raise AttributeError(field)
        return self.table(_FIELDS[field])

    @classmethod
    def from_raw(cls, spark: SparkSession, folder: str, **optional: DataFrame) -> "CoreTables":
        """Conform the landed extracts in ``folder``."""
        return cls(lambda name: conform(read_raw(spark, folder, name), name), **optional)

    @classmethod
    def from_warehouse(cls, spark: SparkSession, root: str, layer: str = "core") -> "CoreTables":
        """Read typed tables published by the conform run, facts with their month so that windows open few files."""
        return cls(lambda name: read_table(spark, root, layer, name, with_month=True))

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], **optional: DataFrame) -> "CoreTables":
        """Wrap typed tables keyed by source name."""
        return cls(lambda name: tables[name], **optional)

    def by_source_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name).drop(PARTITION_COLUMN) for name in RAW_TABLE_NAMES}

    @cached_property
    def current_accounts(self) -> DataFrame:
        """One row per account: its newest version."""
        return latest_versions(self.accounts, "account_id", "updated_at")

    @cached_property
    def unique_contacts(self) -> DataFrame:
        """One row per contact id (repeated contact rows are copies)."""
        return dedupe_by_id(self.contacts, "contact_id")

    @cached_property
    def unique_leads(self) -> DataFrame:
        return dedupe_by_id(self.leads, "lead_id")


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """A typed table with no rows, for a source that is not landed."""
    return spark.createDataFrame([], typed_schema(table))
