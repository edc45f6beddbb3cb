"""Tests for table storage: plain Parquet compatibility, idempotent writes and file layout."""

import fcntl
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stakeline.functions.times import filter_recent
from stakeline.schemas import BETS, QUALITY_LOG
from stakeline.sources import folder
from stakeline.sources.streams import read_stream
from stakeline.sources.swaps import SwapFolder
from stakeline.sources.tables import (
    Table,
    IdempotencyKey,
    import_table,
    publish,
    read_table,
)
from stakeline.streaming.batches import start_batches
from stakeline.streaming.ingest import upsert_bets
from tests.builders import NOW, ago, bet, make_df, values
from tests.comparing import get_physical_plan
from tests.stops import stopping

TODAY, YESTERDAY = NOW.date(), ago(days=1).date()


def bets(**days_old: int):
    rows = (
        bet(bet_id=bet_id, event_ts=ago(days=days)) for bet_id, days in days_old.items()
    )
    return make_df(BETS, rows)


def list_data_files(table: Table) -> list[str]:
    return [urlparse(uri).path for uri in table.read().inputFiles()]


@pytest.fixture
def table(spark, tmp_path):
    bets_table = Table.create(spark, tmp_path / "bets", BETS)
    bets_table.append(bets(a=0, b=1))
    return bets_table


def test_missing_table_or_schema_mismatch_raises(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table.open(spark, tmp_path / "missing", BETS)
    with pytest.raises(ValueError, match="has the schema"):
        Table.create(spark, table.path, QUALITY_LOG)


def test_create_rejects_existing_parquet_and_import_is_idempotent(spark, tmp_path):
    parquet_path = str(tmp_path / "plain")
    bets(a=0).write.parquet(parquet_path)
    with pytest.raises(FileExistsError):
        Table.create(spark, parquet_path, BETS)
    for _ in range(2):
        import_table(spark, parquet_path, tmp_path / "copy", BETS)
    assert values(read_table(spark, tmp_path / "copy", BETS), "bet_id") == ["a"]


@pytest.mark.parametrize("after", [False, True])
def test_idempotent_append_applies_exactly_once_after_failure(table, after):
    with stopping(after=after):
        table.append(bets(c=0), IdempotencyKey("job", 3))
    assert table.read().count() == 2 + after
    table.append(bets(c=0), IdempotencyKey("job", 3))
    table.append(bets(older=0), IdempotencyKey("job", 2))
    assert values(table.read(), "bet_id") == ["a", "b", "c"]
    assert values(table.read_appended_by("job"), "bet_id") == ["c"]


def test_replace_overwrites_only_target_partition_and_removes_stale_files(table):
    yesterday_files = table.read([YESTERDAY]).inputFiles()
    table.replace(bets(c=0), [TODAY])
    assert values(table.read(), "bet_id") == ["b", "c"]
    assert table.read([YESTERDAY]).inputFiles() == yesterday_files

    table.replace(bets(), [YESTERDAY])
    assert values(table.read(), "bet_id") == ["c"]
    assert list(map(str, Path(table.path).rglob("*.parquet"))) == list_data_files(table)


def test_parquet_and_catalog_readers_see_current_rows_after_each_write(spark, tmp_path):
    table = Table.create(spark, tmp_path / "my bets", BETS)
    publish(spark, "plain_bets", table.path)
    operations = {
        "": lambda: None,
        "ab": lambda: table.append(bets(a=0, b=1)),
        "abc": lambda: (table.append(bets(c=2)), table.cluster()),
        "ac": lambda: table.delete(F.col("bet_id") == "b"),
    }
    for expected, operation in operations.items():
        operation()
        for df in (
            spark.newSession().read.parquet(table.path),
            spark.table("plain_bets"),
        ):
            assert values(df, "bet_id") == list(expected)
            assert df.drop("event_date").dtypes == bets().dtypes


def test_replaced_files_from_another_run_are_archived(spark, table, monkeypatch):
    monkeypatch.setattr(folder, "RUN_MARK", "a-later-run")
    table.replace(bets(c=0), [TODAY])
    assert values(spark.read.parquet(table.path), "bet_id") == ["b", "c"]
    (archive_path,) = table.outside_copies()
    assert values(
        spark.read.parquet(f"{archive_path}/event_date={TODAY}"), "bet_id"
    ) == ["a"]


@pytest.mark.parametrize("moves", [0, 1])
def test_interrupted_swap_is_completed_by_next_job(spark, table, moves):
    original_move = folder.Folder.move
    allowed_moves = iter(range(moves))

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise RuntimeError("stopped on purpose")
        original_move(*args)

    with mock.patch.object(folder.Folder, "move", move_or_fail), pytest.raises(
        RuntimeError
    ):
        table.rewrite(lambda df: df.union(df), key=IdempotencyKey("job"))
    reopened = Table.open(spark, table.path, BETS)
    reopened.rewrite(lambda df: df.union(df), key=IdempotencyKey("job"))
    assert values(spark.read.parquet(table.path), "bet_id") == ["a", "a", "b", "b"]


def test_interrupted_rewrite_leaves_table_unchanged(table):
    with stopping():
        table.rewrite(lambda df: df.where("false"))
    assert values(table.read(), "bet_id") == ["a", "b"]


def test_rewrite_preserves_concurrent_appends(spark, table):
    def append_and_filter(df):
        Table.open(spark, table.path, BETS).append(bets(c=0))
        return df.where("bet_id != 'a'")

    table.rewrite(append_and_filter)
    assert values(table.read(), "bet_id") == ["b", "c"]


def test_lock_prevents_lost_metadata_updates_across_threads(spark, table):
    def record_write(writer_id: int) -> None:
        swap_folder = SwapFolder(spark, table.path)
        with swap_folder.settled() as metadata:
            metadata.applied[f"writer-{writer_id}"] = 0
            swap_folder.swap(metadata, "_nothing", [])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(record_write, range(120)))
    assert len(SwapFolder(spark, table.path).notes().applied) == 120


def test_lock_is_exclusive_when_lock_file_is_created_concurrently(spark, tmp_path):
    shared_folder = folder.Folder(spark, tmp_path)
    lock_path = tmp_path / "_rewrite.lock"

    def inject_race(module, name: str):
        original_check = getattr(module, name)

        def check_then_create(*args) -> bool:
            result = original_check(*args)
            lock_path.touch()
            return result

        return mock.patch.object(module, name, check_then_create)

    with inject_race(os, "access"), inject_race(
        os.path, "exists"
    ), shared_folder.locked(lock_path.name):
        with lock_path.open() as other_handle, pytest.raises(BlockingIOError):
            fcntl.flock(other_handle, fcntl.LOCK_SH | fcntl.LOCK_NB)


def test_concurrent_appends_and_rewrites_do_not_lose_or_duplicate_rows(spark, table):
    def open_table() -> Table:
        return Table.open(spark, table.path, BETS)

    def duplicate_bet_a(df):
        return df.union(df.where("bet_id = 'a'"))

    jobs = [lambda: open_table().append(bets(c=0)), lambda: open_table().cluster()] * 3
    jobs += [
        lambda: open_table().rewrite(duplicate_bet_a, key=IdempotencyKey("once"))
    ] * 2
    jobs += [lambda: open_table().append(bets(d=1), IdempotencyKey("once more"))] * 2
    with ThreadPoolExecutor(len(jobs)) as pool:
        list(pool.map(lambda job: job(), jobs))
    assert values(spark.read.parquet(table.path), "bet_id") == list("aabcccd")


def test_upsert_rewrites_only_files_with_matching_bets(table):
    table.append(bets(c=0))
    original_files = set(list_data_files(table))
    upsert_bets(table, bets(new=0), IdempotencyKey("feed", 0))
    assert original_files < set(list_data_files(table))
    upsert_bets(table, bets(b=0), IdempotencyKey("feed", 1))
    assert len(original_files - set(list_data_files(table))) == 1
    assert values(table.read([TODAY]), "bet_id") == ["a", "b", "c", "new"]
    assert table.read().count() == 4


def test_lookback_prunes_partitions_and_pushes_down_time_filter(table):
    plan = get_physical_plan(filter_recent(table.read(), timedelta(hours=1), NOW))
    assert (
        f">= {TODAY})]" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    )
    assert "GreaterThanOrEqual(event_ts" in plan


def test_clustering_sorts_within_files_and_splits_skewed_key(table, set_conf):
    # Prevent AQE from coalescing these small range partitions.
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    other_bets = [bet(game_id=f"g{n % 7}", user_id=f"u{-n % 11}") for n in range(200)]
    table.append(make_df(BETS, [bet(game_id="hot")] * 600 + other_bets))
    table.cluster(rows_per_file=1000)
    files = [
        pq.ParquetFile(path).read(["game_id", "user_id"])
        for path in list_data_files(table)
    ]
    assert sum(map(len, files)) == 802
    assert max(map(len, files)) < 200
    assert all(
        rows == rows.sort_by([(name, "ascending") for name in BETS.order])
        for rows in files
    )

    table.cluster([TODAY], rows_per_file=50)
    assert max(pq.read_metadata(path).num_rows for path in list_data_files(table)) == 50


def test_stream_reads_initial_snapshot_then_each_append_exactly_once(
    spark, table, tmp_path
):
    sink = Table.create(spark, tmp_path / "seen", BETS)

    def process_available():
        stream = read_stream(spark, table.path, BETS, tmp_path / "state")
        start_batches(stream, tmp_path / "state", sink.append).awaitTermination()

    table.append(bets(removed=0))
    table.delete(F.col("bet_id") == "removed")
    table.cluster()
    process_available()
    with stopping():
        table.append(bets(c=2), IdempotencyKey("job"))
    table.append(bets(c=2), IdempotencyKey("job"))
    table.cluster()
    process_available()
    assert values(sink.read(), "bet_id") == ["a", "b", "c"]
