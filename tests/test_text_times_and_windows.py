"""Text times with short fields, and windows that open only the months they need."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from revlens.config import Settings, configure_session
from revlens.operators.conform import conform
from revlens.plans.core import CoreTables
from revlens.plans.scores import usage_signals
from revlens.sources.schemas import CONFORMED
from revlens.sources.sinks import write_table
from revlens.streaming.activity import narrow_logins, narrow_usage
from revlens.streaming.ingest import STREAM_TIME, split_stream
from tests.tables import files_read, raw, typed

TIMES = [(table, source, kind) for table, spec in CONFORMED.items() for _, source, kind in dict.fromkeys(spec) if kind in ("min", "sec")]


@pytest.mark.parametrize("table, column, kind", sorted(set(TIMES)))
def test_fields_have_one_or_two_digits(spark, table, column, kind):
    configure_session(spark)
    tail = ":3" if kind == "sec" else ""
    good = raw(spark, table, [{column: f"2023-12-5 {t}{tail}"} for t in ("9:7", "9:07", "09:07")])
    out = next(name for name, source, _ in CONFORMED[table] if source == column)
    expected = datetime(2023, 12, 5, 9, 7, 3 if tail else 0)
    assert [r[0] for r in conform(good, table).selectExpr(f"cast({out} as timestamp_ntz)").collect()] == [expected] * 3
    for text in ("009:07", "9:007", "9"):
        with pytest.raises(PySparkException):
            conform(raw(spark, table, [{column: f"2023-12-5 {text}{tail}"}]), table).collect()


@pytest.mark.parametrize("table", STREAM_TIME)
def test_streams_keep_the_same_times(spark, table):
    times = ["2023-12-5 9:7", "2023-12-5 9:07", "2023-12-5 009:07", None]
    rows = raw(spark, table, [{CONFORMED[table][0][1]: str(i), "account_id": "a", STREAM_TIME[table][0]: t} for i, t in enumerate(times)])
    good, bad = split_stream(rows, table)
    assert (good.count(), bad.count()) == (3, 1)
    narrow = narrow_usage if table == "usage_events" else narrow_logins
    assert narrow(rows).where("ts is not null").count() == 2


def test_a_window_opens_only_its_months(spark, scratch_dir):
    configure_session(spark)
    events = [{"event_id": f"{m}-{d}", "account_id": "a", "event_timestamp": f"2023-{m:02}-{d:02} 12:00:00"} for m in range(1, 13) for d in (1, 28)]
    write_table(typed(spark, "usage_events", [*events, {"event_id": "undated", "account_id": "a"}]).coalesce(1), scratch_dir, "core", "usage_events", "event_timestamp")
    usage = CoreTables.from_warehouse(spark, scratch_dir).usage
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert files_read(usage) == 13
        recent = usage_signals(usage, Settings())  # from 2 December
        assert files_read(recent) == 1 and recent.first().E == 1
    finally:
        configure_session(spark)
