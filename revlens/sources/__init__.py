"""Reading landed extracts and seed files, and publishing results."""

from revlens.sources.schemas import CONFORMED, FACT_DATE_COLUMN, RAW_TABLE_NAMES, raw_schema
from revlens.sources.raw import read_raw, read_raw_tables
from revlens.sources.seeds import read_seed_csv, write_seed_csv
from revlens.sources.sinks import export_table, read_table, write_table

__all__ = [
    "CONFORMED",
    "FACT_DATE_COLUMN",
    "RAW_TABLE_NAMES",
    "export_table",
    "raw_schema",
    "read_raw",
    "read_raw_tables",
    "read_seed_csv",
    "read_table",
    "write_seed_csv",
    "write_table",
]
