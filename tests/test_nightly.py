"""Tests for snapshots, data quality checks, alerts and the end-to-end pipeline."""

import json
from unittest import mock

import pytest

from stakeline.functions.times import RunSchedule
from stakeline.operators import alerts, quality
from stakeline.plans import full_run, nightly
from stakeline.queries.backfill import restore_backfill
from stakeline.queries.dataset import location, create_working_copy
from stakeline.queries.nightly import INGEST_TO_ALERT_RUN_SQL
from stakeline.schemas import BETS, QUALITY_LOG
from stakeline.sources.tables import Table, read_table, write_table
from tests.builders import NOW, ago, bet, make_df, collect_records, values
from tests.comparing import assert_matches_sql
from tests.stops import stopping

WARNING = "*DQ WARNING*: status=WARN, findings=['no_recent_data', 'null_keys']"


def entry(status, findings=("no_recent_data", "null_keys"), **age):
    return {"ts": ago(**age), "status": status, "findings": findings}


@pytest.mark.parametrize(
    ("rows", "findings"),
    [
        ([], ["no_recent_data"]),
        ([bet(event_ts=ago(hours=2), bet_id="")], []),
        ([bet(user_id=None)], ["null_keys"]),
        (
            [bet(event_ts=ago(hours=2, microseconds=1), bet_id=None)],
            ["no_recent_data", "null_keys"],
        ),
    ],
)
def test_quality_checks_flag_stale_data_and_null_keys(spark, rows, findings):
    (result,) = collect_records(quality.run_checks(make_df(BETS, rows), NOW))
    assert (result["status"], result["findings"]) == (
        "WARN" if findings else "OK",
        findings,
    )


def test_custom_check_runs_alongside_nightly_checks(spark):
    clock_skew_check = quality.Check("fast_clock", "early", "event_ts > checked_at")
    bets = make_df(BETS, [bet(event_ts=ago(hours=-1))])
    (result,) = collect_records(
        quality.run_checks(bets, NOW, [*quality.NIGHTLY_CHECKS, clock_skew_check])
    )
    assert (result["findings"], result["early"]) == (["fast_clock"], 1)


@pytest.mark.parametrize(
    ("log", "messages"),
    [
        ([], []),
        ([entry("WARN", days=1)], [WARNING]),
        ([entry("WARN", days=1, microseconds=1)], []),
        ([entry("WARN", hours=2), entry("OK", hours=1)], []),
        ([entry("OK"), entry("WARN")], [WARNING]),
        ([entry(None, [None])], ["*DQ WARNING*: status=None, findings=[None]"]),
        ([entry("ok", None)], ["*DQ WARNING*: status=ok, findings=[]"]),
    ],
)
def test_alerts_when_latest_log_entry_is_recent_and_not_ok(spark, log, messages):
    assert (
        values(alerts.get_current_alert(make_df(QUALITY_LOG, log), NOW), "message")
        == messages
    )


def test_outbox_failure_is_isolated_and_retry_is_idempotent(spark, tmp_path):
    log_path = write_table(
        make_df(QUALITY_LOG, [entry("WARN")]), tmp_path / "log", QUALITY_LOG
    ).path
    chat_path = tmp_path / "chat"
    card_path = tmp_path / "cards"

    def read_bodies(outbox):
        return list(
            map(json.loads, values(read_table(spark, outbox, nightly.OUTBOX), "body"))
        )

    nightly.raise_alert(
        spark, log_path, NOW, chat_outbox="nowhere://outbox", card_outbox=card_path
    )
    assert [(card["title"], card["text"]) for card in read_bodies(card_path)] == [
        ("DQ Alert", WARNING)
    ]
    nightly.raise_alert(spark, log_path, NOW, chat_path, card_path)
    assert read_bodies(chat_path) == [{"text": WARNING}]
    assert len(read_bodies(card_path)) == 1


def test_checks_run_after_snapshot_and_log_once_on_retry(spark, tmp_path):
    landing = write_table(make_df(BETS, [bet()]), tmp_path / "landing", BETS)
    log = write_table(
        make_df(QUALITY_LOG, [entry("WARN", days=1)]), tmp_path / "log", QUALITY_LOG
    )

    def run():
        return nightly.snapshot_and_check(
            spark, landing.path, tmp_path / "copies", log.path, NOW
        )

    with stopping():
        run()
    assert values(log.read(), "status") == ["WARN"]
    assert values(run(), "snapshot_rows") == values(run(), "snapshot_rows") == [1]
    assert values(log.read(), "status") == ["OK", "WARN"]


def test_snapshot_rebuild_overwrites_only_partitions_in_range(spark, tmp_path):
    def rebuild(bet_id, start_days_ago, end_days_ago):
        rows = [bet(bet_id=bet_id, event_ts=ago(days=days, hours=1)) for days in (0, 2)]
        schedule = RunSchedule(ago(days=start_days_ago), ago(days=end_days_ago))
        return nightly.rebuild_snapshots(
            make_df(BETS, rows), tmp_path / "snapshots", schedule
        )

    rebuild("old", 2, 0)
    nightly.take_snapshot(
        make_df(BETS, [bet(bet_id="gone")]), tmp_path / "snapshots", ago(days=1)
    )
    rebuilt = collect_records(rebuild("new", 1, 0).read(), "snapshot_ts")
    assert [row["snapshot_ts"] for row in rebuilt] == [ago(days=2), NOW]
    assert [row["bet_id"] for row in rebuilt] == ["old", "new"]


def test_full_run_resumes_from_interrupted_stage(spark, awkward, tmp_path):
    paths = full_run.Locations.under(tmp_path)
    backfill_dir = tmp_path / "files"
    create_working_copy(spark, awkward, "live_bets", paths.landing)
    create_working_copy(spark, awkward, "dq_log", paths.quality_log)
    patterns = restore_backfill(spark, awkward, backfill_dir)

    def run():
        return full_run.run_all(
            spark, location(awkward, "bet_messages"), backfill_dir, paths, NOW, patterns
        )

    # Inject a failure after each commit in turn: accepted bets, rejects, backfill, snapshot and
    # log entry. The log entry is its run's second commit because the snapshot is retried first.
    for commit in (1, 1, 1, 1, 2):
        with stopping(commit, after=True):
            run()
    assert_matches_sql(run(), INGEST_TO_ALERT_RUN_SQL, awkward)
    with mock.patch.object(
        Table, "_staged", side_effect=AssertionError("a stage ran again")
    ):
        assert_matches_sql(run(), INGEST_TO_ALERT_RUN_SQL, awkward)
