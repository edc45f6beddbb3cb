"""Tests for backfills from files on disk. All lines, valid and invalid, are synthetic."""

import gzip

import pytest

from stakeline.plans import backfill
from stakeline.plans.backfill import LoadOutcome
from stakeline.schemas import BETS, FILE_LINES
from stakeline.sources.line_files import read_loads, restore_files
from stakeline.sources.tables import Table, IdempotencyKey
from tests.builders import ABSENT, ago, bet, make_df, message, collect_records, values
from tests.comparing import assert_same_rows, get_physical_plan
from tests.stops import stopping

FILES = {
    "backfill/a b+c.json": [
        message(bet_id="a", odds="2.0"),
        " ",
        message(bet_id="a", odds="2.0"),
    ],
    "backfill/a.json.tmp": ["{"],
    "backfill/2025-08-01/a.json": [
        message(bet_id="b", ingest_id="known"),
        message(bet_id="c"),
    ],
    "backfill/2025-08-02/a.json": [message(bet_id="refused")],
    "backfill/2025-08-02/b.json": ["", message(event_ts=ABSENT)],
}
PATTERNS = [
    "backfill/*.json",
    "backfill/2025-08-01/*.json",
    "backfill/2025-08-02/*.json",
]


@pytest.fixture
def base(tmp_path):
    for name, lines in FILES.items():
        path = tmp_path / "my files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\r\n".join(lines))
    return tmp_path / "my files"


@pytest.fixture
def landing(spark, tmp_path):
    return Table.create(spark, tmp_path / "landing", BETS)


def test_default_pattern_loads_one_directory_without_enrichment(spark, base, landing):
    backfill.load_files(spark, base, landing.path)
    loaded = collect_records(
        landing.read().select("bet_id", "odds", "payout", "sport", "load_ts")
    )
    expected = {
        "bet_id": "a",
        "odds": 2.0,
        "payout": None,
        "sport": None,
        "load_ts": None,
    }
    assert loaded == [expected] * 2


def test_invalid_line_fails_only_its_own_load(spark, base, landing):
    outcomes = backfill.load_files(
        spark, base, landing.path, [*PATTERNS, "nowhere/*.json"]
    )
    assert values(landing.read(), "bet_id") == ["a", "a", "b", "c"]
    assert outcomes[2:] == [
        LoadOutcome(PATTERNS[2], 2, 1, "backfill/2025-08-02/b.json", "missing_key"),
        LoadOutcome("nowhere/*.json"),
    ]


def test_overlapping_patterns_load_independently(spark, base, landing):
    backfill.load_files(
        spark, base, landing.path, ["backfill/*/*.json", "backfill/*/a.json"]
    )
    assert values(landing.read(), "bet_id") == ["b", "c", "refused"]


def test_load_is_atomic_and_retry_is_idempotent(spark, base, landing):
    with stopping():
        backfill.load_files(spark, base, landing.path, key=IdempotencyKey("august"))
    assert landing.read().isEmpty()
    for _ in range(2):
        backfill.load_files(spark, base, landing.path, key=IdempotencyKey("august"))
    assert landing.read().count() == 2


def test_loads_compressed_files(spark, tmp_path, landing):
    for name in ("a.json.gz", "_b.json.gz"):
        (tmp_path / name).write_bytes(gzip.compress(message().encode()))
    backfill.load_files(spark, tmp_path, landing.path, ["*.json.gz"])
    assert landing.read().count() == 2


def test_validation_reports_line_location_and_text(spark, base, tmp_path):
    lines = read_loads(spark, base, PATTERNS, numbered=True)
    (error,) = collect_records(backfill.validate_lines(lines, tmp_path / "report"))
    assert (error["file_path"], error["line_no"]) == ("backfill/2025-08-02/b.json", 2)
    assert error["line_text"] == message(event_ts=ABSENT)


def test_merge_is_idempotent_and_preserves_existing_files(spark, base, landing):
    landing.append(
        make_df(BETS, [bet(bet_id="old", ingest_id="known", event_ts=ago(days=3))])
    )
    old_files = set(landing.read().inputFiles())
    lines = read_loads(spark, base, PATTERNS, numbered=True)
    with stopping():
        backfill.merge_lines(lines, landing.path)
    inserted = collect_records(backfill.merge_lines(lines, landing.path), "bet_id")
    assert [(row["file_path"], row["line_no"]) for row in inserted] == [
        ("backfill/a b+c.json", 1),
        ("backfill/2025-08-01/a.json", 2),
    ]
    assert backfill.merge_lines(lines, landing.path).isEmpty()
    assert values(landing.read(), "bet_id") == ["a", "c", "old"]
    assert old_files < set(landing.read().inputFiles())


def test_line_numbers_are_preserved_across_file_parts_and_splits(
    spark, tmp_path, set_conf
):
    line_counts = {"big.json": 900, "late bets.json": 3, "_~é [1]+%41*.json": 1}
    lines = make_df(
        FILE_LINES,
        (
            {"file_path": path, "line_no": n, "line_text": f"{path} é\r{n}" * (n % 3)}
            for path, line_count in line_counts.items()
            for n in range(line_count, 0, -1)
        ),
    )
    (folder,) = restore_files(lines, tmp_path / "files")
    set_conf("spark.sql.files.maxPartitionBytes", 700)
    actual_df = read_loads(
        spark, tmp_path / "files", [f"{folder}/*.json"], numbered=True
    )
    assert_same_rows(actual_df.select(*FILE_LINES.columns), lines)


def test_hidden_and_glob_like_files_are_loaded_and_validated(spark, base, landing):
    (base / "backfill" / ".a [1].json").write_text(message(bet_id="hidden"))
    (base / "backfill" / "c [1]%.json").write_text(message(bet_id="like a glob"))
    backfill.load_files(spark, base, landing.path)
    (base / "backfill" / "_b.json").write_text("{")
    (outcome,) = backfill.load_files(spark, base, landing.path)
    assert (outcome.faulty_file, outcome.reason) == ("backfill/_b.json", "malformed")
    assert values(landing.read(), "bet_id") == ["a", "a", "hidden", "like a glob"]


def test_all_loads_share_one_scan(spark, base):
    assert get_physical_plan(read_loads(spark, base, PATTERNS)).count("FileScan") == 1
