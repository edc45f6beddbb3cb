"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import time
from collections.abc import Callable
from datetime import timedelta

import pytest

from stakeline.operators.ingest import REJECTS
from stakeline.plans import derived, maintenance
from stakeline.plans.full_run import Locations
from stakeline.queries import ingest as ingest_queries
from stakeline.queries import operations, streams
from stakeline.queries.backfill import restore_backfill
from stakeline.queries.dataset import LAYOUTS, location, table, create_working_copy
from stakeline.schemas import BETS, DELIVERIES, QUALITY_LOG
from stakeline.sources.sample_feed import sample_delivery_stream
from stakeline.sources.streams import read_message_lines, read_stream
from stakeline.sources.tables import Table, read_table
from stakeline.streaming import closed_minutes, monitoring, serving
from stakeline.streaming.closed_minutes import ClosedMinutes, watermarked_minutes
from stakeline.streaming.dedupe import start_dedupe
from stakeline.streaming.ingest import start_current_bets, start_ingest
from tests.builders import (
    NOW,
    ago,
    make_arrow_table,
    bet,
    add_stream_file,
    make_df,
    message,
    collect_records,
    values,
)
from tests.comparing import assert_matches_sql, connect
from tests.stops import stopping


@pytest.fixture
def replay(spark, awkward, tmp_path):
    """Stream a table in three micro-batches, injecting a failure in the second and restarting."""

    def run(
        name: str,
        start_query: Callable,
        commit: int,
        after: bool,
        order: str = "hash(t)",
    ) -> None:
        with connect(awkward) as connection:
            rows = connection.sql(f"FROM {name} t ORDER BY {order}").to_arrow_table()
        input_dir = tmp_path / "inbox"
        batch_size = len(rows) // 3 + 1

        def process_available() -> None:
            stream = read_stream(spark, input_dir, LAYOUTS[name], batch_bytes=1)
            start_query(
                stream, tmp_path / "target", tmp_path / "state"
            ).awaitTermination()

        add_stream_file(input_dir, rows[:batch_size])
        process_available()
        add_stream_file(input_dir, rows[batch_size : 2 * batch_size])
        add_stream_file(input_dir, rows[2 * batch_size :])
        with stopping(commit, after):
            process_available()
        process_available()

    return run


@pytest.fixture
def served(spark, tmp_path):
    def read_output(spec, name="target"):
        return (
            read_table(spark, tmp_path / name, spec)
            .select(*spec.columns)
            .drop("odds_sum")
        )

    return read_output


@pytest.mark.parametrize(("commit", "after"), [(1, False), (2, False), (3, True)])
def test_ingest(spark, replay, served, awkward, tmp_path, commit, after):
    def start_query(stream, target, checkpoint):
        return start_ingest(
            stream, target, tmp_path / "errors", checkpoint, tmp_path / "letters"
        )

    Table.create(spark, tmp_path / "target", BETS)
    replay("bet_messages", start_query, commit, after)
    errors_df = served(REJECTS, "errors")
    assert_matches_sql(served(BETS), ingest_queries.STREAM_INGEST_BETS_SQL, awkward)
    assert_matches_sql(
        errors_df, ingest_queries.STREAM_INGEST_DEAD_LETTERS_SQL, awkward
    )
    assert values(served(DELIVERIES, "letters"), "payload") == values(
        errors_df, "payload"
    )


def test_ingest_requires_landing_table_with_bets_schema(spark, tmp_path):
    paths = tmp_path / "target", tmp_path / "errors", tmp_path / "state"
    with pytest.raises(FileNotFoundError):
        start_ingest(sample_delivery_stream(spark), *paths)
    Table.create(spark, tmp_path / "target", QUALITY_LOG)
    with pytest.raises(ValueError, match="schema"):
        start_ingest(sample_delivery_stream(spark), *paths)


def test_json_lines_ingest_preserves_raw_bytes_of_rejects(spark, served, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.json").write_bytes(
        message().encode() + b'\n{"bet_id": "\xff"}' * 2
    )
    target = Table.create(spark, tmp_path / "target", BETS).path
    stream = read_message_lines(spark, tmp_path / "lines")
    start_ingest(
        stream, target, tmp_path / "errors", tmp_path / "state"
    ).awaitTermination()
    assert values(served(BETS), "bet_id") == ["b"]
    assert values(served(REJECTS, "errors"), "payload") == [b'{"bet_id": "\xff"}'] * 2
    assert len(set(values(served(REJECTS, "errors"), "delivery_id"))) == 2


def test_ingests_sample_bets_with_processing_time_trigger(spark, served, tmp_path):
    target = Table.create(spark, tmp_path / "target", BETS).path
    stream = sample_delivery_stream(spark, rate=50)
    query = start_ingest(
        stream, target, tmp_path / "errors", tmp_path / "state", every="1 second"
    )
    try:
        deadline = time.monotonic() + 120
        while served(BETS).count() < 50 and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert served(BETS).count() >= 50
    assert served(REJECTS, "errors").isEmpty()


def test_current_bets(spark, replay, served, awkward, tmp_path):
    def start_query(stream, target, checkpoint):
        return start_current_bets(stream, target, tmp_path / "errors", checkpoint)

    derived.write_current_bets(table(spark, awkward, "live_bets"), tmp_path / "target")
    replay("bet_messages", start_query, commit=2, after=False)
    assert_matches_sql(served(BETS), streams.STREAM_UPSERT_CURRENT_BETS_SQL, awkward)


@pytest.mark.parametrize("after", [False, True])
def test_hot_window(replay, served, awkward, after):
    replay("live_bets", serving.start_hot_window, 1, after)
    assert_matches_sql(
        served(serving.GAME_MINUTES), streams.STREAM_HOT_WINDOW_SQL, awkward
    )


@pytest.mark.parametrize("order", ["hash(t)", "event_ts"])
def test_top_games(replay, served, awkward, tmp_path, order):
    def start_query(stream, target, checkpoint):
        return serving.start_top_games(stream, target, tmp_path / "hourly", checkpoint)

    replay("live_bets", start_query, commit=2, after=False, order=order)
    assert_matches_sql(
        served(serving.GAME_RANKINGS), streams.STREAM_TOP_GAMES_SQL, awkward
    )


@pytest.mark.parametrize("after", [False, True])
def test_country_totals(spark, replay, served, awkward, tmp_path, after):
    def start_query(_, target, checkpoint):
        return serving.start_country_totals(
            spark, tmp_path / "inbox", target, checkpoint
        )

    replay("bet_messages", start_query, 1, after, "received_ts, delivery_id")
    totals_df = served(serving.COUNTRY_HOURS).drop("avg_odds")
    assert_matches_sql(
        totals_df, streams.STREAM_MESSAGES_TO_COUNTRY_TOTALS_SQL, awkward
    )


def test_feed_health(replay, served, awkward):
    replay("bet_messages", monitoring.start_feed_health, commit=1, after=True)
    assert_matches_sql(
        served(monitoring.FEED_HEALTH), streams.STREAM_INGEST_HEALTH_SQL, awkward
    )


def test_quality_monitor(replay, served, awkward):
    def start_query(stream, target, checkpoint):
        return monitoring.start_quality_monitor(
            stream, target, checkpoint, streams.HOURLY_CHECKS
        )

    replay("live_bets", start_query, commit=2, after=True)
    assert_matches_sql(
        served(monitoring.CHECK_LOG), streams.STREAM_DQ_MONITOR_SQL, awkward
    )


@pytest.mark.parametrize(
    ("within", "after"), [(None, False), (None, True), ("1 hour", True)]
)
def test_dedupe(spark, replay, served, awkward, within, after):
    def start_query(stream, target, checkpoint):
        return start_dedupe(stream, target, checkpoint, within)

    replay("live_bets", start_query, 1, after)
    expected_keys_sql = """SELECT DISTINCT ingest_id FROM live_bets WHERE ingest_id IS NOT NULL
        UNION ALL SELECT ingest_id FROM live_bets WHERE ingest_id IS NULL"""
    assert_matches_sql(served(BETS).select("ingest_id"), expected_keys_sql, awkward)
    assert served(BETS).exceptAll(table(spark, awkward, "live_bets")).isEmpty()


def test_stateful_stream_writes_single_file_and_preserves_session_conf(spark, tmp_path):
    add_stream_file(
        tmp_path / "inbox",
        make_arrow_table(BETS, (bet(ingest_id=str(n)) for n in range(100))),
    )
    stream = read_stream(spark, tmp_path / "inbox", BETS)
    original_conf = spark.conf.getAll
    start_dedupe(stream, tmp_path / "target", tmp_path / "state").awaitTermination()
    assert len(read_table(spark, tmp_path / "target", BETS).inputFiles()) == 1
    assert spark.conf.getAll == original_conf
    assert "RocksDB" in (tmp_path / "state" / "offsets" / "0").read_text()


@pytest.mark.parametrize("commit", [2, 3, 4])
def test_closed_minutes(spark, replay, served, awkward, tmp_path, commit):
    job = ClosedMinutes.under(spark, tmp_path)

    def start_query(stream, _, checkpoint):
        return job.start(tmp_path / "inbox", checkpoint, NOW)

    replay(
        "live_bets",
        start_query,
        commit,
        after=False,
        order="coalesce(load_ts, event_ts)",
    )
    assert not job.published.read().isEmpty()
    job.close(NOW)
    published_df = served(serving.GAME_MINUTES, "published")
    assert_matches_sql(published_df, streams.STREAM_CLOSED_MINUTES_SQL, awkward)
    late_sql = "FROM live_bets WHERE load_ts >= date_trunc('minute', event_ts) + INTERVAL 11 MINUTE"
    assert_matches_sql(job.late.read(), late_sql, awkward)
    assert min(values(job.pending.read(), "minute")) > ago(minutes=11)


def test_out_of_order_row_does_not_update_published_window(spark, tmp_path):
    job = ClosedMinutes.under(spark, tmp_path)
    for bet_id in ("first", "straggler"):
        row = bet(bet_id=bet_id, event_ts=ago(hours=1), load_ts=ago(hours=1))
        add_stream_file(tmp_path / "inbox", make_arrow_table(BETS, [row]))
        job.start(tmp_path / "inbox", tmp_path / "state", NOW).awaitTermination()
        job.close(NOW)
    assert values(job.published.read(), "bets") == [1]
    assert values(job.late.read(), "bet_id") == ["straggler"]


def test_minute_windows_close_when_watermark_passes(spark, tmp_path):
    start_ts = ago(minutes=30)
    for offsets in ([0, 59, 60], [61, 20 * 60], [21 * 60], [1]):
        rows = [
            bet(event_ts=start_ts + timedelta(seconds=offset)) for offset in offsets
        ]
        add_stream_file(tmp_path / "inbox", make_arrow_table(BETS, rows))
    windows_df = watermarked_minutes(
        read_stream(spark, tmp_path / "inbox", BETS, batch_bytes=1)
    )
    writer = windows_df.writeStream.trigger(availableNow=True)
    query = writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "state")
    )
    query.awaitTermination()
    closed = collect_records(spark.read.parquet(str(tmp_path / "out")), "minute")
    assert [(row["minute"], row["bets"]) for row in closed] == [
        (start_ts, 2),
        (ago(minutes=29), 2),
    ]


@pytest.fixture
def unsorted(spark, awkward, tmp_path, set_conf):
    """Import a table without preserving arrival order; check that at least three batches ran."""
    set_conf("spark.sql.shuffle.partitions", 3)
    yield lambda name: create_working_copy(spark, awkward, name)
    assert (tmp_path / "state" / "commits" / "2").exists()


def test_closed_minutes_with_unsorted_backlog(
    spark, unsorted, served, awkward, tmp_path
):
    job = ClosedMinutes.under(spark, tmp_path)
    landing_path = unsorted("live_bets").path
    job.start(landing_path, tmp_path / "state", NOW, batch_bytes=1).awaitTermination()
    job.close(NOW)
    published_df = served(serving.GAME_MINUTES, "published")
    assert_matches_sql(published_df, streams.STREAM_CLOSED_MINUTES_SQL, awkward)


def test_country_totals_with_unsorted_backlog(
    spark, unsorted, served, awkward, tmp_path
):
    paths = unsorted("bet_messages").path, tmp_path / "target", tmp_path / "state"
    serving.start_country_totals(spark, *paths, batch_bytes=1).awaitTermination()
    totals_df = served(serving.COUNTRY_HOURS).drop("avg_odds")
    assert_matches_sql(
        totals_df, streams.STREAM_MESSAGES_TO_COUNTRY_TOTALS_SQL, awkward
    )


def test_watermark_ignores_future_events_and_drops_no_rows(
    spark, unsorted, served, awkward, tmp_path
):
    landing = unsorted("live_bets")

    def process_available():
        paths = (
            landing.path,
            tmp_path / "target",
            tmp_path / "aside",
            tmp_path / "state",
        )
        closed_minutes.start_watermarked_minutes(
            spark, *paths, NOW, None, 1
        ).awaitTermination()

    landing.append(
        make_df(BETS, [bet(bet_id="added", event_ts=ago(days=-1), load_ts=ago(days=9))])
    )
    process_available()
    landing.append(
        make_df(BETS, [bet(bet_id="added", event_ts=ago(days=9), load_ts=ago(days=9))])
    )
    process_available()
    published_df = served(serving.GAME_MINUTES)
    quarantined_df = served(closed_minutes.QUARANTINED_BETS, "aside")
    assert_matches_sql(published_df, streams.STREAM_WATERMARKED_MINUTES_SQL, awkward)
    assert values(quarantined_df.where("bet_id = 'added'"), "reason") == [
        "early",
        "late",
    ]
    accepted_df = (
        landing.read().drop("event_date").exceptAll(quarantined_df.drop("reason"))
    )
    pending_df = accepted_df.where(
        accepted_df.event_ts
        >= values(published_df, "minute")[-1] + timedelta(minutes=1)
    )
    assert sum(values(published_df, "bets")) + pending_df.count() == accepted_df.count()


def test_concurrent_jobs_resume_after_failure(spark, awkward, tmp_path):
    locations = Locations.under(tmp_path)
    backfill_dir = tmp_path / "files"
    create_working_copy(spark, awkward, "live_bets", locations.landing)
    feed = location(awkward, "bet_messages")
    patterns = restore_backfill(spark, awkward, backfill_dir)
    with stopping(commit=3):
        maintenance.run_jobs_concurrently(
            spark, feed, backfill_dir, locations, "august", patterns
        )
    totals_df = maintenance.run_jobs_concurrently(
        spark, feed, backfill_dir, locations, "august", patterns
    ).read()
    actual_df = totals_df.select("event_hour", "country", "bets", "stake", "payout")
    assert_matches_sql(actual_df, operations.INGEST_DURING_MAINTENANCE_SQL, awkward)
