"""Survival estimates and daily signals, against plain recomputation."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from revlens import batch
from revlens.config import Settings
from revlens.plans import daily
from revlens.plans.lifecycle import account_survival, account_versions
from revlens.plans.marts import activation_cohort
from revlens.testing import normalise
from tests.tables import typed


def test_survival_counts_accounts_under_observation(spark):
    # Five accounts of one size: two churn (days 10 and 20), one after the other has left observation on day 15.
    rows = [("a", "2023-12-01"), ("b", "2023-12-17"), ("c", "2023-12-01"), ("d", "2023-11-01"), ("e", "2024-01-01"), ("f", None)]
    accounts = typed(spark, "accounts", [{"account_id": a, "created_at": t and f"{t} 10:00:00", "company_size": "1-10"} for a, t in rows])
    events = [("a", "2023-12-11 00:00:00"), ("a", "2023-12-05 00:00:00"), ("a", "2023-11-01 00:00:00"), ("c", "2023-12-21 09:00:00"), ("d", "2024-01-01 00:00:00"), ("b", None)]
    churn = typed(spark, "churn_events", [{"churn_event_id": str(i), "account_id": a, "event_date": t} for i, (a, t) in enumerate(events) if i != 1])
    activation = activation_cohort(accounts, typed(spark, "usage_events", []), Settings())
    found = [tuple(r) for r in account_survival(accounts, activation, churn, Settings()).orderBy("days").collect()]
    assert found == [("churn", "1-10", 10, 4, 1, 0.75), ("churn", "1-10", 20, 2, 1, 0.375)]


def test_survival_equals_a_plain_estimate(spark, data_root):
    folder = os.path.join(data_root, "odd")
    m, end = batch.models(spark, folder), date(2024, 1, 1)
    churn, lives = defaultdict(list), defaultdict(list)
    for r in m.core.churn_events.where("event_date is not null").collect():
        churn[r.account_id].append(r.event_date)
    activated = {r.account_id: r.activation_date for r in m.activation_cohort.collect()}
    for a in m.core.current_accounts.where("created_at < '2024-01-01'").collect():
        left = min((t.date() for t in churn[a.account_id] if t >= a.created_at), default=None)
        for outcome, day in (("activation", activated[a.account_id]), ("churn", left)):
            happened = day is not None and day < end
            lives[outcome, a.company_size].append((((day if happened else end) - a.created_at.date()).days, happened))
    expected = []
    for group, ends in lives.items():
        share = 1.0
        for day in sorted({d for d, happened in ends if happened}):
            events, at_risk = ends.count((day, True)), sum(d >= day for d, _ in ends)
            share *= 1 - events / at_risk
            expected.append((*group, day, at_risk, events, share))
    assert normalise(batch.account_survival(spark, folder).collect()) == normalise(expected) and expected


def test_versions_are_valid_one_after_the_other(spark):
    times = ["2023-03-01 00:00:00", None, "2023-01-01 00:00:00", "2023-03-01 00:00:00"]
    accounts = typed(spark, "accounts", [{"account_id": "a", "updated_at": t, "lifecycle_stage": str(t)} for t in times])
    rows = account_versions(accounts).orderBy(F.col("valid_from").asc_nulls_first()).selectExpr("cast(valid_from as string)", "cast(valid_to as string)").collect()
    assert [tuple(r) for r in rows] == [(None, times[2]), (times[2], times[0]), (times[0], None)]


def test_daily_scores_equal_the_full_computation(spark, data_root):
    folder = os.path.join(data_root, "odd")
    core = batch.models(spark, folder).core
    first, last = date(2023, 12, 30), date(2024, 1, 1)
    summaries, contacts = daily.summarise(core, first - timedelta(days=90), last - timedelta(days=1))
    found = daily.scores_from_summaries(summaries, contacts, core, first, last)
    for day in (first, last):
        expected = batch.account_score_as_of(spark, folder, datetime.combine(day, datetime.min.time())).drop("updated_at")
        assert normalise(found.where(F.col("day") == F.lit(day)).drop("day").collect()) == normalise(expected.collect())


def test_changes_lead_from_day_to_day(spark, data_root, scratch_dir):
    core = batch.models(spark, os.path.join(data_root, "odd")).core
    first, days = date(2023, 12, 5), 3
    at_once = normalise(daily.hand_over_signal_changes(spark, core, f"{scratch_dir}/once", first, first + timedelta(days=days - 1)).collect())
    one_by_one = normalise([])
    for i in [*range(days), days - 1]:  # the last day runs twice
        day = first + timedelta(days=i)
        found = normalise(daily.hand_over_signal_changes(spark, core, f"{scratch_dir}/daily", day, day).collect())
        one_by_one |= found
    assert one_by_one == at_once and at_once
    assert spark.read.json(f"{scratch_dir}/daily/exports/signal_changes").count() == sum(at_once.values())
    signals = spark.read.parquet(f"{scratch_dir}/once/daily/signals").collect()
    state = {r.account_id: tuple(r)[1:4] for r in signals if r.day == first - timedelta(days=1)}
    for change in sorted(at_once):
        assert (change[1] in state) == (change[2] == "changed")
        state[change[1]] = change[3:]
    assert state == {r.account_id: tuple(r)[1:4] for r in signals if r.day == first + timedelta(days=days - 1)}
