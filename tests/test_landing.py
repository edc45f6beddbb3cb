"""Tests that table-to-table jobs neither lose nor duplicate rows when interrupted at any point."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from stakeline.operators import dedupe, ingest
from stakeline.operators.ingest import REJECTS
from stakeline.operators.relational import split_duplicate_candidates
from stakeline.plans import derived, erasure, landing, nightly
from stakeline.queries.landing import landing_table_rewrite
from stakeline.schemas import BETS, DELIVERIES
from stakeline.sources.tables import Table, IdempotencyKey
from tests.builders import (
    ago,
    bet,
    make_delivery,
    make_df,
    message,
    collect_records,
    values,
)
from tests.comparing import assert_matches_sql, assert_same_rows, shuffled_bytes
from tests.stops import stopping


@pytest.fixture
def bets(spark, tmp_path):
    return Table.create(spark, tmp_path / "landing", BETS)


@pytest.mark.parametrize("dataset", ["exported", "awkward"])
def test_table_rewrite_preserves_daily_aggregates(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    daily_stats = landing_table_rewrite(spark, data_dir)
    expected_sql = """SELECT event_ts::DATE AS event_date, count(*) AS bets, sum(stake_amount) AS stake,
            count(DISTINCT game_id) AS games, min(event_ts) AS first_event_ts,
            max(event_ts) AS last_event_ts
        FROM live_bets GROUP BY ALL"""
    assert_matches_sql(
        daily_stats.where("files >= 1").drop("files"), expected_sql, data_dir
    )


def test_compaction_merges_small_files_and_preserves_duplicates(spark, bets):
    for _ in range(3):
        bets.append(make_df(BETS, [bet(bet_id=None)]))
    with stopping():
        landing.compact(spark, bets.path)
    assert values(landing.describe_days(bets.read()), "files") == [3]
    (day,) = collect_records(
        landing.describe_days(landing.compact(spark, bets.path).read())
    )
    assert (day["bets"], day["files"]) == (3, 1)


@pytest.mark.parametrize("commit", [1, 2])
def test_quarantine_moves_null_key_rows_exactly_once(spark, bets, tmp_path, commit):
    def quarantine():
        return landing.quarantine_null_keys(spark, bets.path, tmp_path / "quarantine")

    bets.append(make_df(BETS, [bet(bet_id="", event_ts=ago(days=2))]))
    clean_files = set(bets.read().inputFiles())
    bets.append(make_df(BETS, [bet(), bet(bet_id=None), bet(bet_id=None)]))
    with stopping(commit):
        quarantine()
    assert bets.read().count() == 4

    bets.append(make_df(BETS, [bet(user_id=None)]))
    for _ in range(2):
        assert values(quarantine(), "reason") == [
            "null_bet_id",
            "null_bet_id",
            "null_user_id",
        ]
    assert values(bets.read(), "bet_id") == ["", "b"]
    assert clean_files < set(bets.read().inputFiles())

    bets.append(make_df(BETS, [bet(bet_id=None)]))
    assert quarantine().count() == 4


def test_quarantine_handles_imported_rows_with_null_event_date(spark, bets, tmp_path):
    bets.append(make_df(BETS, [bet(event_ts=None, bet_id=None), bet(event_ts=None)]))
    assert (
        landing.quarantine_null_keys(spark, bets.path, tmp_path / "quarantine").count()
        == 1
    )
    assert values(bets.read(), "bet_id") == ["b"]


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_dead_letter_replay(spark, bets, tmp_path, commit):
    errors = Table.create(spark, tmp_path / "errors", REJECTS)

    def append_rejects(*deliveries):
        errors.append(
            ingest.rejected(ingest.validate_and_enrich(make_df(DELIVERIES, deliveries)))
        )

    def replay():
        return landing.replay_dead_letters(
            spark, errors.path, bets.path, tmp_path / "journal"
        )

    # Synthetic invalid messages.
    append_rejects(
        make_delivery(1, message(bet_id="a", Sport="darts")),
        make_delivery(2, message(promo=1, odds="evens")),
        make_delivery(3, "{"),
    )
    with stopping(commit):
        replay()
    append_rejects(make_delivery(4, message(bet_id="rejected meanwhile", promo=1)))
    replay()
    replay()
    assert replay().isEmpty()
    assert values(bets.read(), "bet_id") == ["a", "rejected meanwhile"]
    assert values(bets.read(), "sport") == ["football"] * 2
    assert values(errors.read(), "reason") == ["bad_value", "malformed"]


def test_incremental_update_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    history = [
        bet(event_ts=ago(days=9), country=None),
        bet(event_ts=ago(days=5), country=None),
    ]
    late_bets = make_df(BETS, [bet(event_ts=ago(days=5), country=None, odds=3.5)])
    totals = derived.update_daily_totals(
        make_df(BETS, history), tmp_path / "totals", IdempotencyKey("old")
    )
    unaffected_files = totals.read([ago(days=9).date()]).inputFiles()
    with stopping():
        derived.update_daily_totals(late_bets, totals.path, IdempotencyKey("late"))
    for name in ("late", "late", "old"):
        derived.update_daily_totals(late_bets, totals.path, IdempotencyKey(name))
    days = collect_records(totals.read(), "event_date")
    assert [(day["bets"], day["avg_odds"]) for day in days] == [(1, 2.5), (2, 3.0)]
    assert totals.read([ago(days=9).date()]).inputFiles() == unaffected_files


def test_daily_totals_include_backfilled_rows_regardless_of_load_time(
    spark, bets, tmp_path
):
    def update_totals():
        return derived.catch_up_daily_totals(
            spark, bets.path, tmp_path / "totals", tmp_path / "state"
        )

    bets.append(make_df(BETS, [bet(load_ts=ago())]))
    update_totals()
    bets.append(make_df(BETS, [bet(load_ts=None), bet(load_ts=ago(days=30))]))
    landing.compact(spark, bets.path)
    assert values(update_totals().read(), "bets") == [3]


def test_erasure_resumes_after_failure_and_preserves_similar_user_ids(
    spark, bets, tmp_path
):
    users = "ann", "é.b"
    bets.append(
        make_df(BETS, (bet(user_id=user) for user in (*users, "Ann", "anna", None)))
    )
    bets.append(make_df(BETS, [bet(event_ts=ago(days=3))]))
    unaffected_files = bets.read([ago(days=3).date()]).inputFiles()
    snapshots = nightly.take_snapshot(bets.read(), tmp_path / "snapshots", ago())
    # Synthetic payloads, some deliberately malformed.
    to_erase = [b"ann", b'\xff"ann"', b"\xc3\xa9ann", '{"u": "é.b"'.encode()]
    to_retain = [b"ann1", b"jo_ann", "é-b é.bc".encode()]
    errors = Table.create(spark, tmp_path / "errors", REJECTS)
    errors.append(
        make_df(
            REJECTS, ({"payload": p, "load_ts": ago()} for p in to_erase + to_retain)
        )
    )

    def erase():
        return erasure.erase_users(spark, users, bets.path, snapshots.path, errors.path)

    with stopping(commit=2):
        erase()
    assert [
        tuple(row.values())[2:] for row in collect_records(erase(), "table_name", "day")
    ] == [
        (7, 4, 3),
        (1, 0, 1),
        (3, 0, 3),
        (5, 2, 3),
    ]
    assert set(values(erase(), "erased_rows")) == {0}
    assert values(errors.read(), "payload") == to_retain
    assert bets.read([ago(days=3).date()]).inputFiles() == unaffected_files
    files = [pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet")]
    assert sum(map(len, files)) == 3 + 4 + 3


def test_restore_deduplicates_across_snapshots_but_not_within_one(spark, tmp_path):
    for days, copies in ((1, 10_001), (0, 3)):
        nightly.take_snapshot(
            make_df(BETS, [bet(bet_id=None)] * copies), tmp_path / "s", ago(days=days)
        )
    for _ in range(2):
        restored = nightly.restore_landing(spark, tmp_path / "s", tmp_path / "restored")
    assert restored.read().count() == 10_001


def test_deduplication_by_custom_keys_removes_redelivery_with_new_ingest_id(spark):
    duplicates = [
        bet(ingest_id="b:2", load_ts=ago(seconds=1)),
        bet(ingest_id="b:1", load_ts=ago(seconds=2)),
    ]
    df = make_df(BETS, duplicates)
    assert dedupe.deduplicate_by_key(df).count() == 2
    assert values(
        dedupe.deduplicate_by_key(df, ["bet_id", "event_ts"]), "ingest_id"
    ) == ["b:1"]
    assert values(dedupe.deduplicate_events(df), "ingest_id") == ["b:1"]


def test_drop_redeliveries_avoids_full_table_shuffle(spark, bets):
    keys = [
        None,
        None,
        *(sha256(b"%d" % (n % 9900)).hexdigest() for n in range(10_000)),
    ]
    df = make_df(
        BETS, (bet(ingest_id=key, stake_amount=-n) for n, key in enumerate(keys))
    )
    with shuffled_bytes(spark) as full_shuffle_sizes:
        bets.append(df)
    with shuffled_bytes(spark) as shuffle_sizes:
        landing.drop_redeliveries(spark, bets.path)
    assert_same_rows(bets.read().select(*BETS.columns), dedupe.deduplicate_by_key(df))
    assert 0 < sum(shuffle_sizes) < sum(full_shuffle_sizes) / 2


def test_saturated_duplicate_filter_preserves_all_rows(spark):
    keys = [None, None, *(f"k{n % 600}" for n in range(1000))]
    df = make_df(BETS, (bet(ingest_id=key) for key in keys))
    candidates, non_candidates = split_duplicate_candidates(df, "ingest_id", words=1)
    assert values(candidates, "ingest_id") == sorted(keys[2:])
    assert values(non_candidates, "ingest_id") == [None, None]
