"""Command line: run a scheduled job or publish one table.

    python -m revlens refresh  --source DIR --warehouse DIR
    python -m revlens conform  --source DIR --warehouse DIR
    python -m revlens export   --source DIR --warehouse DIR [--format csv|json|parquet]
    python -m revlens table NAME --source DIR --out PATH

``refresh`` and ``export`` take the reporting date and the clock as
``--as-of 2024-03-01`` and ``--now 2024-03-01T08:00`` (UTC); both have the
defaults of :class:`revlens.config.Settings`.

``table`` writes any entry point of :mod:`revlens.batch` (for example
``account_score`` or ``customer_360``) as Parquet, replacing ``PATH``.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from revlens import batch
from revlens.config import Settings
from revlens.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="revlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "conform", "export"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True)
        p.add_argument("--warehouse", required=True)
        if name != "conform":
            p.add_argument("--as-of", type=datetime.fromisoformat, default=Settings.as_of)
            p.add_argument("--now", type=datetime.fromisoformat)
        if name == "export":
            p.add_argument("--format", default="csv", choices=["csv", "json", "parquet"])
    t = sub.add_parser("table")
    t.add_argument("name")
    t.add_argument("--source", required=True)
    t.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"revlens-{args.command}").getOrCreate()
    if args.command == "refresh":
        jobs.full_refresh(spark, args.source, args.warehouse, Settings(args.as_of, args.now)).show(100, truncate=False)
    elif args.command == "conform":
        jobs.raw_to_core(spark, args.source, args.warehouse)
    elif args.command == "export":
        settings = Settings(args.as_of, args.now)
        jobs.activation_export(spark, args.source, args.warehouse, args.format, settings).show(truncate=False)
    else:
        build = getattr(batch, args.name, None)
        if build is None or args.name.startswith("_"):
            parser.error(f"unknown table {args.name}")
        build(spark, args.source).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
