"""Core tables built from extracts equal those built from all rows at once."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from revlens.operators.conform import conform
from revlens.operators.dedupe import latest_versions
from revlens.plans import incremental
from revlens.sources.raw import read_raw
from revlens.testing import normalise
from tests.tables import files_read, raw

TABLES = ["accounts", "usage_events", "support_tickets", "marketing_touches", "crm_lookups"]


def stored(spark, root, table):
    return normalise(incremental.read_stored(spark, root, table).collect())


@pytest.mark.parametrize("table", TABLES)
def test_any_order_and_division(spark, data_root, scratch_dir, table):
    rows = read_raw(spark, os.path.join(data_root, "odd"), table)
    key = conform(rows, table).columns[0]
    if table == "accounts":
        expected = latest_versions(conform(rows, table), key)
    else:
        expected = conform(rows, table).dropDuplicates([key])
    parts = [rows.where(F.monotonically_increasing_id() % 3 == i) for i in range(2)] + [rows]
    for i, order in enumerate([(0, 1, 2), (2, 1, 0)]):
        root = f"{scratch_dir}/{i}"
        for part in order:
            assert incremental.load_extract(spark, root, table, parts[part], f"part {part}")
            assert not incremental.load_extract(spark, root, table, parts[part], f"part {part}")
        assert stored(spark, root, table) == normalise(expected.collect())


def test_a_stopped_load_leaves_no_trace(spark, scratch_dir, monkeypatch):
    first = raw(spark, "login_events", [{"login_event_id": "a", "login_time": "2023-12-5 9:07"}, {"login_event_id": "b"}])
    second = raw(spark, "login_events", [{"login_event_id": i, "login_time": t} for i, t in [("a", "2023-12-05 09:07"), ("c", "2023-11-30 23:59"), ("b", None)]])
    incremental.load_extract(spark, scratch_dir, "login_events", first, "monday")
    before = stored(spark, scratch_dir, "login_events")
    with monkeypatch.context() as broken:
        broken.setattr(type(second), "count", lambda df: 1 / 0)  # fails after the rows are written, before the log is
        with pytest.raises(ZeroDivisionError):
            incremental.load_extract(spark, scratch_dir, "login_events", second, "tuesday")
    assert stored(spark, scratch_dir, "login_events") == before
    summary = incremental.load_extracts(spark, scratch_dir, {"login_events": second}, "tuesday").collect()
    assert [tuple(r) for r in summary] == [("login_events", 5, 3)]
    assert sum(stored(spark, scratch_dir, "login_events").values()) == 3


def test_the_newest_version_stays(spark, scratch_dir):
    deals = [[{"oppt_id": "x", "closed_at": None, "amount": 5}, {"oppt_id": "y"}], [{"oppt_id": "x", "closed_at": "2023-12-01 00:00:00", "amount": 7}]]
    for order in ((0, 1), (1, 0)):
        root = f"{scratch_dir}/{order[0]}"
        for i in order:
            incremental.load_extract(spark, root, "opportunities", raw(spark, "opportunities", deals[i]), str(i))
        assert {(r.oppt_id, r.amount) for r in incremental.read_stored(spark, root, "opportunities").collect()} == {("x", 7.0), ("y", None)}


def test_a_load_reads_only_the_months_of_its_events(spark, scratch_dir):
    for month in range(1, 7):
        rows = [{"event_id": f"{month}-{i}", "event_timestamp": f"2023-{month}-{i + 1} 5:5"} for i in range(9)]
        incremental.load_extract(spark, scratch_dir, "usage_events", raw(spark, "usage_events", rows), str(month))
    march = incremental.read_stored(spark, scratch_dir, "usage_events", [date(2023, 3, 1)])
    assert march.count() == 9 and files_read(march) == 1


def test_a_load_reads_its_events_twice(spark, scratch_dir):
    rows = [{"event_id": f"{i}", "account_id": "a", "event_timestamp": f"2023-{i % 3 + 1}-1 5:5" if i else None} for i in range(9)]
    reads = spark.sparkContext.accumulator(0)

    def counted(part):
        for batch in part:
            reads.add(len(batch))
            yield batch

    landed = raw(spark, "usage_events", rows)
    for name, source_rows in (("monday", 9), ("tuesday", 18)):
        reads.value = 0
        extract = landed.mapInPandas(counted, landed.schema)
        summary = incremental.load_extracts(spark, scratch_dir, {"usage_events": extract}, name)
        assert [tuple(r) for r in summary.collect()] == [("usage_events", source_rows, 9)]
        assert reads.value == 2 * len(rows)  # once for their months and number, once to store them
