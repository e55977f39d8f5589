"""Alerts for silent accounts, as events arrive late, repeatedly and after restarts.

All events are made up for the test.
"""

import os
from types import SimpleNamespace

import pandas as pd

from revlens.streaming import ingest, silence
from tests.tables import raw


def test_late_events_correct_alerts_across_restarts(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "wh")

    def after(part, usage, logins=()):
        """Alerts and number of logged changes once further files have arrived; every call restarts the stream."""
        events = [{"event_id": f"{part}-{i}", "account_id": a, "event_timestamp": t} for i, (a, t) in enumerate(usage)]
        entries = [{"login_event_id": f"{part}-{i}", "account_id": a, "login_time": t} for i, (a, t) in enumerate(logins)]
        raw(spark, "usage_events", events).coalesce(1).write.parquet(f"{landing}/usage-{part}")
        raw(spark, "login_events", entries).coalesce(1).write.parquet(f"{landing}/logins-{part}")
        streams = (ingest.read_landing(spark, f"{landing}/usage-*", "usage_events"),
                   ingest.read_landing(spark, f"{landing}/logins-*", "login_events"))
        silence.start_silence_alerts(*streams, root).awaitTermination()
        alerts = {(r.account_id, f"{r.silent_since:%m-%d}"): r.resumed_at and f"{r.resumed_at:%m-%d}"
                  for r in silence.read_silence_alerts(spark, root).collect()}
        return alerts, spark.read.parquet(f"{root}/silence_changes").count() if alerts else 0

    # Thirteen days and 23:59 hours are no silence yet.
    assert after(1, [("a", "2023-01-01 00:00"), (None, "2023-03-01 00:00"), ("a", None), ("a", "soon")],
                 [("b", "2023-01-14 23:59")]) == ({}, 0)
    # Exactly fourteen days are one.
    assert after(2, [("b", "2023-1-15 0:00")]) == ({("a", "01-01"): None}, 1)
    # The same events again raise nothing.
    assert after(3, [("b", "2023-01-15 00:00"), ("a", "2023-01-01 00:00")]) == ({("a", "01-01"): None}, 1)
    # The account comes back, and the other one falls silent.
    assert after(4, [("a", "2023-03-01 00:00")]) == ({("a", "01-01"): "03-01", ("b", "01-15"): None}, 3)
    # A late login splits the silence; a late first event of a third account is overdue at once.
    assert after(5, [("c", "2022-06-01 00:00")], [("a", "2023-02-01 00:00")]) == (
        {("a", "01-01"): "02-01", ("a", "02-01"): "03-01", ("b", "01-15"): None, ("c", "06-01"): None}, 6)
    # Two more disprove its first half.
    assert after(6, [("a", "2023-01-12 00:00"), ("a", "2023-01-22 00:00")]) == (
        {("a", "02-01"): "03-01", ("b", "01-15"): None, ("c", "06-01"): None}, 7)


def test_spans_join_below_two_weeks():
    day = silence.SILENCE // 14
    assert silence.join_spans([[30 * day, 31 * day], [0, 5 * day], [1 * day, 2 * day], [18 * day, 18 * day]]) == [
        [0, 31 * day]]
    assert silence.join_spans([[19 * day, 19 * day], [0, 5 * day]]) == [[0, 5 * day], [19 * day, 19 * day]]


def test_changes_of_an_account_are_exact_and_of_one_type():
    start, kept = 1_700_000_000_000_001, []
    state = SimpleNamespace(getOption=None, hasTimedOut=False, update=kept.append, getCurrentWatermarkMs=lambda: start // 1000 + 10**8 * 60)
    times = [start, start + silence.SILENCE]
    (changes,) = silence.follow_account(("a",), [pd.DataFrame({"first_at": times, "last_at": times})], state)
    assert changes.values.tolist() == [["a", times[0], times[1], False, 1], ["a", times[1], None, False, 1]]
    assert list(changes.columns) == silence.CHANGE_COLUMNS and len(set(changes.dtypes)) == 1
    assert kept == [([[t, t] for t in times], True, 1)]
