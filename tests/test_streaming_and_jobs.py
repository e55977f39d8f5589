"""Streams survive restarts without loss or repeats; jobs replace outputs whole.

Landing files are written by the test in two deliveries: the second repeats
rows of the first (redelivery), adds late rows for old days and one row whose
time does not read.  The rows are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from revlens import batch
from revlens.operators import audits
from revlens.plans import jobs
from revlens.streaming import activity, ingest
from revlens.sources.sinks import by_month, read_table, write_table
from tests.tables import raw, typed

USAGE_1 = [
    {"event_id": "e1", "account_id": "a1", "contact_id": "c1", "event_timestamp": "2023-12-5 9:07"},
    {"event_id": "e2", "account_id": "a1", "contact_id": "c2", "event_timestamp": "2023-12-05 10:00"},
    {"event_id": "e3", "account_id": None, "contact_id": "c3", "event_timestamp": "2023-12-06 10:00"},
    {"event_id": "e4", "account_id": "a2", "contact_id": None, "event_timestamp": None},
]
USAGE_2 = [
    USAGE_1[0], USAGE_1[1],
    {"event_id": "e5", "account_id": "a1", "contact_id": "c1", "event_timestamp": "2022-01-01 00:00"},
    {"event_id": "e6", "account_id": "a1", "contact_id": "c9", "event_timestamp": "2023-12-05 23:59"},
    {"event_id": "e7", "account_id": "a1", "contact_id": "c1", "event_timestamp": "yesterday noon"},
]
LOGINS_1 = [{"login_event_id": "l1", "account_id": "a1", "contact_id": "c1", "login_time": "2023-12-05 08:00"}]
LOGINS_2 = LOGINS_1 + [{"login_event_id": "l2", "account_id": "a1", "contact_id": "c7", "login_time": "2023-12-05 09:00"}]


def land(spark, folder, table, rows, part):
    raw(spark, table, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{table}-{part}"))


@pytest.mark.parametrize(("query", "rows"), [
    ("stream_usage_ingest", 6), ("stream_login_ingest", 2), ("stream_daily_activity", 2), ("stream_silence_alerts", 1),
])
def test_streams_read_tables_that_are_folders_of_files(spark, scratch_dir, query, rows):
    for table, landed in (("usage_events", USAGE_2 + USAGE_1), ("login_events", LOGINS_2)):
        raw(spark, table, landed).repartition(2).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    assert getattr(batch, query)(spark, scratch_dir).count() == rows


def test_usage_ingest_restart_dedupes_and_quarantines(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "wh")
    paths = ingest.ingest_paths(root, "usage_events")
    land(spark, landing, "usage_events", USAGE_1, 1)
    src = os.path.join(landing, "usage_events-*")
    for q in ingest.start_ingest(ingest.read_landing(spark, src, "usage_events"), "usage_events", paths):
        q.awaitTermination()
    assert ingest.read_fact(spark, paths, "usage_events").count() == 4
    land(spark, landing, "usage_events", USAGE_2, 2)
    for q in ingest.start_ingest(ingest.read_landing(spark, src, "usage_events"), "usage_events", paths):
        q.awaitTermination()
    fact = ingest.read_fact(spark, paths, "usage_events")
    ids = sorted(r.event_id for r in fact.collect())
    assert ids == ["e1", "e2", "e3", "e4", "e5", "e6"]
    parsed = {r.event_id: r.event_timestamp for r in fact.collect()}
    assert str(parsed["e1"]) == "2023-12-05 09:07:00" and parsed["e4"] is None
    bad = spark.read.parquet(paths.quarantine).collect()
    assert [r.event_id for r in bad] == ["e7"]


def test_daily_activity_restart_and_late_rows(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "wh")
    land(spark, landing, "usage_events", USAGE_1, 1)
    land(spark, landing, "login_events", LOGINS_1, 1)

    def run():
        usage = ingest.read_landing(spark, os.path.join(landing, "usage_events-*"), "usage_events")
        logins = ingest.read_landing(spark, os.path.join(landing, "login_events-*"), "login_events")
        events = activity.narrow_usage(usage).unionByName(activity.narrow_logins(logins))
        activity.run_fold(activity.unique_events(events), root).awaitTermination()
        return {(r.account_id, str(r.activity_date)): (r.usage_events, r.logins, r.active_contacts)
                for r in activity.read_daily_activity(spark, root).collect()}

    assert run() == {("a1", "2023-12-05"): (2, 1, 2)}
    land(spark, landing, "usage_events", USAGE_2, 2)
    land(spark, landing, "login_events", LOGINS_2, 2)
    assert run() == {("a1", "2023-12-05"): (3, 2, 4), ("a1", "2022-01-01"): (1, 0, 1)}
    # Replaying the second micro-batch (its new events e5, e6 and l2) rewrites
    # that batch's partitions: the figures stay.
    fold = activity.DailyActivityFold(root)
    replay = activity.unique_events(
        activity.narrow_usage(raw(spark, "usage_events", USAGE_2[2:4])).unionByName(
            activity.narrow_logins(raw(spark, "login_events", LOGINS_2[1:]))))
    fold(replay, 1)
    assert run() == {("a1", "2023-12-05"): (3, 2, 4), ("a1", "2022-01-01"): (1, 0, 1)}
    # Compaction folds the deltas into a base version; the figures stay, and
    # a batch after it is added on top.
    assert activity.compact_daily_activity(spark, root) == 1
    assert activity.compact_daily_activity(spark, root) == 1
    fold(activity.unique_events(activity.narrow_logins(raw(spark, "login_events", [
        {"login_event_id": "l9", "account_id": "a1", "contact_id": "c1", "login_time": "2022-01-01 10:00"}]))), 2)
    assert {(r.account_id, str(r.activity_date)): (r.usage_events, r.logins, r.active_contacts)
            for r in activity.read_daily_activity(spark, root).collect()} == {
        ("a1", "2023-12-05"): (3, 2, 4), ("a1", "2022-01-01"): (1, 1, 1)}


def test_daily_activity_removes_duplicates_once_per_batch(spark, scratch_dir):
    landing, root = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "wh")
    nobody = {"event_id": "e8", "account_id": "a1", "contact_id": None, "event_timestamp": "2023-12-05 11:00"}
    seen = []
    for part, rows in enumerate(([*USAGE_1, nobody], [*USAGE_2, {**nobody, "event_id": "e9"}])):
        land(spark, landing, "usage_events", rows, part)
        land(spark, landing, "login_events", LOGINS_2 if part else LOGINS_1, part)
        query = activity.start_daily_activity(spark, landing, root, "usage_events-*", "login_events-*")
        query.awaitTermination()
        seen.append(sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress))
    assert seen == [4, 4]  # the new ids of each delivery that have an account and a time
    assert sorted((r[0], str(r[1]), *r[2:]) for r in activity.read_daily_activity(spark, root).collect()) == [
        ("a1", "2022-01-01", 1, 0, 1), ("a1", "2023-12-05", 5, 2, 4)]
    triples = spark.read.parquet(os.path.join(root, "contact_days"))
    assert triples.count() == triples.select("account_id", "activity_date", "contact_id").distinct().count() == 5


def test_sync_rerun_replaces_outputs(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "odd")
    first = sorted(r.lead_id for r in jobs.sync(
        spark, folder, scratch_dir, ["lead_score"], "lead_activation", sources=["leads"]).collect())
    n = len(first)
    again = jobs.sync(spark, folder, scratch_dir, ["lead_score"], "lead_activation", sources=["leads"])
    assert again.count() == n == batch.lead_activation(spark, folder).count()
    exported = spark.read.option("header", True).csv(os.path.join(scratch_dir, "exports", "lead_activation.csv"))
    assert exported.count() == n
    assert sorted(r.lead_id for r in exported.collect()) == first


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_accounts_is_idempotent_and_order_free(spark, data_root, scratch_dir):
    accounts = batch.conform_accounts(spark, os.path.join(data_root, "odd"))
    older = accounts.where(F.col("updated_at") < "2023-06-01")
    newer = accounts.where(~(F.col("updated_at") < "2023-06-01") | F.col("updated_at").isNull())
    a = jobs.merge_accounts_run(spark, older, os.path.join(scratch_dir, "a"))
    a = jobs.merge_accounts_run(spark, newer, os.path.join(scratch_dir, "a"))
    b = jobs.merge_accounts_run(spark, newer, os.path.join(scratch_dir, "b"))
    b = jobs.merge_accounts_run(spark, older, os.path.join(scratch_dir, "b"))
    b = jobs.merge_accounts_run(spark, older, os.path.join(scratch_dir, "b"))
    whole = batch.merge_account_versions(spark, os.path.join(data_root, "odd"))
    assert rows(a) == rows(b) == rows(whole)
    assert whole.count() == accounts.select("account_id").distinct().count()


def test_validation_findings_and_quarantine(spark, scratch_dir):
    # Deliberately broken rows, made up for the test.
    usage = raw(spark, "usage_events", [
        {"event_id": None, "event_timestamp": "2023-12-01 10:00"},
        {"event_id": "e2", "event_timestamp": "2023-13-01 10:00"},
        {"event_id": "e3", "event_timestamp": " 2023-12-01 10:00"},
        {"event_id": "e4", "event_timestamp": "2023-12-1 1:5"},
        {"event_id": "e5", "event_timestamp": None},
    ])
    nps = raw(spark, "nps_responses", [
        {"nps_id": "n1", "score": 11, "response_timestamp": "2023-12-01 10:00:00"},
        {"nps_id": "n2", "score": -1, "response_timestamp": "2023-12-01"},
        {"nps_id": "n3", "score": 10, "response_timestamp": "2023-12-01 10:00"},
    ])
    found = audits.validate_raw_sources({"usage_events": usage, "nps_responses": nps})
    got = sorted(((r.source_table, r.record_id, r.column_name, r.problem) for r in found.collect()), key=str)
    assert got == sorted([
        ("usage_events", None, "event_id", "null_id"),
        ("usage_events", "e2", "event_timestamp", "bad_time"),
        ("usage_events", "e3", "event_timestamp", "bad_time"),
        ("nps_responses", "n1", "score", "score_range"),
        ("nps_responses", "n2", "score", "score_range"),
        ("nps_responses", "n2", "response_timestamp", "bad_time"),
    ], key=str)
    good, bad = audits.split_valid("usage_events", usage)
    assert sorted(r.event_id for r in good.collect()) == ["e4", "e5"]
    assert bad.count() == 3 and "problems" in bad.columns


def test_full_refresh_publishes_every_layer(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    summary = {(r.layer, r.table_name): r.rows for r in jobs.full_refresh(spark, folder, scratch_dir).collect()}
    layers = {layer for layer, _ in summary}
    assert layers == {"staging", "audits", "scores", "marts", "activation", "dashboards"}
    assert summary[("audits", "key_uniqueness_audit")] == 12
    assert summary[("scores", "account_score")] == batch.account_score(spark, folder).count()
    assert summary[("dashboards", "executive_dashboard")] == batch.executive_dashboard(spark, folder).count()


def test_a_merge_that_stops_half_way_loses_no_account(spark, scratch_dir, monkeypatch):
    stored = typed(spark, "accounts", [{"account_id": f"a{i}", "updated_at": "2023-01-01 00:00:00"} for i in range(5)])
    jobs.merge_accounts_run(spark, stored, scratch_dir)
    new = typed(spark, "accounts", [{"account_id": "b", "updated_at": "2023-02-01 00:00:00"}])
    broken = new.withColumn("account_id", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        jobs.merge_accounts_run(spark, broken, scratch_dir)
    assert jobs.merge_accounts_run(spark, new, scratch_dir).count() == 6


def test_a_fact_without_rows_is_read_back(spark, scratch_dir):
    write_table(typed(spark, "usage_events", []), scratch_dir, "staging", "usage_events", "event_timestamp")
    assert read_table(spark, scratch_dir, "staging", "usage_events").columns == typed(spark, "usage_events", []).columns


def test_a_fact_is_laid_out_without_a_shuffle(spark):
    events = typed(spark, "usage_events", [{"event_id": "e1"}])
    laid_out = by_month(events, "event_timestamp")._df
    assert "Exchange" not in laid_out._jdf.queryExecution().executedPlan().toString()


def test_uniqueness_audit_shuffles_no_whole_rows(spark):
    rows = [("a", "x", None), ("a", None, "x"), ("b", "x", "y"), ("b", "x", "y"), (None, "x", "y"), (None, "x", "y"), ("", None, None)]
    audit = audits.key_uniqueness(spark.createDataFrame(rows, "id string, first string, second string"), "t", "id")
    assert tuple(audit.first()) == ("t", 7, 3, 2, 2)
    shuffles = [line for line in audit._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("first" in line for line in shuffles)
