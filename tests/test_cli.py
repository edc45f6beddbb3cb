"""End-to-end CLI tests that chain commands as an operator would run them."""

import pytest

from stakeline.cli import build_parser, main
from stakeline.commands import COMMANDS, loading
from stakeline.operators import ingest
from stakeline.plans.derived import DAILY_TOTALS
from stakeline.schemas import BETS, DELIVERIES, REQUESTS
from stakeline.sources.streams import read_stream
from stakeline.sources.tables import Table, read_table
from stakeline.streaming import monitoring, serving
from tests.builders import NOW, ago, make_delivery, make_df, message, values


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands '@' to the test's temp directory and returns stdout."""

    def run_command(command_line: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert f"stakeline {command}" in capsys.readouterr().out


def test_pipeline_from_publish_to_nightly_check(run):
    run("create-table --kind live_bets --target @bets")
    run("publish --target @feed --count 123")
    run("ingest --source @feed --landing @bets --errors @errors --state @state")
    assert "123|" in run("explore --landing @bets --measures bets_count")
    assert "game_" in run("report --name verification --landing @bets")
    assert "OK|" in run(
        "nightly --landing @bets --snapshot-table @snapshots --quality-log @log"
    )
    assert "WARNING" not in run("alert --quality-log @log --chat-outbox @chat")


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> str:
    """Return a directory with feed and bets tables for two synthetic messages an hour apart."""
    source_dir = tmp_path_factory.mktemp("sources")
    event_times = {n: ago(hours=n) for n in (1, 2)}
    deliveries = (
        make_delivery(n, message(bet_id=n, event_ts=ts.isoformat()), received_ts=ts)
        for n, ts in event_times.items()
    )
    feed = Table.create(spark, source_dir / "feed", DELIVERIES)
    feed.append(make_df(DELIVERIES, deliveries))
    Table.create(spark, source_dir / "bets", BETS).append(
        ingest.accepted(ingest.validate_and_enrich(feed.read()))
    )
    return str(source_dir)


@pytest.mark.parametrize(
    ("command", "layout", "rows"),
    [
        ("follow-bets --job hot-window --landing {}/bets", serving.GAME_MINUTES, 2),
        ("follow-bets --job closed-minutes --landing {}/bets", serving.GAME_MINUTES, 1),
        (
            "follow-bets --job watermarked-minutes --landing {}/bets",
            serving.GAME_MINUTES,
            1,
        ),
        ("follow-bets --job top-games --landing {}/bets", serving.GAME_RANKINGS, 7),
        ("follow-bets --job countries --landing {}/bets", serving.COUNTRY_HOURS, 2),
        ("follow-bets --job deduplicated --landing {}/bets", BETS, 2),
        ("follow-feed --job current-bets --source {}/feed", BETS, 2),
        ("follow-feed --job country-totals --source {}/feed", serving.COUNTRY_HOURS, 2),
        ("follow-feed --job health --source {}/feed", monitoring.FEED_HEALTH, 2),
        (
            "monitor-quality --landing {}/bets --first-check 2025-08-15 --last-check 2025-08-16",
            monitoring.CHECK_LOG,
            25,
        ),
    ],
)
def test_streaming_command_populates_output_table(
    spark, run, sources, tmp_path, command, layout, rows
):
    run(f"{command.format(sources)} --root @job")
    assert read_table(spark, tmp_path / "job" / "published", layout).count() == rows


def test_derived_tables(spark, run, sources, tmp_path):
    # Dummy salt for testing only.
    (tmp_path / "salt").write_text("not a real secret\n")
    run(f"dedupe --landing {sources}/bets --target @events --per event")
    run("pseudonymize --landing @events --target @shared --salt-file @salt")
    run("update-totals --landing @shared --target @totals --state @state")
    assert "u" not in values(read_table(spark, tmp_path / "shared", BETS), "user_id")
    assert values(read_table(spark, tmp_path / "totals", DAILY_TOTALS), "bets") == [2]


def test_reader_without_grants_gets_no_rows(run, sources):
    run("create-table --kind row_grants --target @rows")
    run("create-table --kind column_grants --target @columns")
    explore_cmd = f"explore --landing {sources}/bets --dimensions game_id"
    assert " g|" in run(explore_cmd)
    assert " g|" not in run(
        f"{explore_cmd} --reader ana --row-grants @rows --column-grants @columns"
    )
    with pytest.raises(SystemExit, match="together"):
        run(f"{explore_cmd} --reader ana")


def test_rejected_backfill_exits_with_error(run, tmp_path):
    (tmp_path / "backfill").mkdir()
    (tmp_path / "backfill" / "a.json").write_text(message(odds=None))
    with pytest.raises(SystemExit, match=r"Not loaded: backfill/\*.json"):
        run("backfill --base @ --landing @bets")
    assert "null_required" in run("validate-backfill --base @ --target @report")


def test_answers_cite_indexed_text_files(spark, run, tmp_path):
    # The documents, question and reply are synthetic test data.
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "voids.md").write_text(
        "A void leg is refunded at odds of one."
    )
    (tmp_path / "docs" / "deposits.md").write_text(
        "Card deposits clear within two days."
    )
    request_row = {
        "request_id": 1,
        "asked_ts": NOW,
        "question": "Is a void leg refunded?",
    }
    make_df(REQUESTS, [request_row | {"model_reply": "Yes."}]).write.parquet(
        str(tmp_path / "requests")
    )
    run("create-table --kind live_bets --target @bets")
    run("index-documents --source @docs --passages @index --dimensions 768")
    run(
        "answer --source @requests --passages @index --landing @bets --cache @cache"
        " --target @responses --embed-questions --dimensions 768 --output @result"
    )
    (answer,) = values(spark.read.parquet(str(tmp_path / "result")), "answer")
    assert answer.startswith(
        f"Yes.\n\nSources:\n[1] file:{tmp_path}/docs/voids.md\n[2]"
    )

    ask_cmd = "ask --question deposits --k 1 --passages @index --index @cells --dimensions 768"
    assert "false|" in run(f"{ask_cmd} --landing @bets --cache @cache")
    run(f"{ask_cmd} --landing @bets --cache @cache --output @again")
    second_response = spark.read.parquet(str(tmp_path / "again")).first()
    assert second_response.cached
    assert [passage.content for passage in second_response.context] == [
        "Card deposits clear within two days."
    ]


def test_broker_ingest_records_offsets_of_rejected_messages(
    spark, run, tmp_path, monkeypatch
):
    def fake_read_broker(spark, address, topic):
        """Stub the Kafka connector with a stream of synthetic records."""
        return read_stream(spark, tmp_path / topic, DELIVERIES).selectExpr(
            f"'{topic}' AS topic",
            "3 AS partition",
            "delivery_id AS offset",
            "received_ts AS timestamp",
            "payload AS value",
        )

    monkeypatch.setattr(loading, "read_broker", fake_read_broker)
    deliveries = [make_delivery(5, message()), make_delivery(9, "{")]
    make_df(DELIVERIES, deliveries).write.parquet(str(tmp_path / "topic"))
    run("create-table --kind live_bets --target @bets")
    run(
        "ingest --broker broker:9092 --source topic --landing @bets --errors @errors --state @state"
    )
    assert spark.read.parquet(f"{tmp_path}/state/progress").collect() == [
        (3, 5, 9, 1, 1, 10)
    ]
    assert values(spark.read.parquet(f"{tmp_path}/errors"), "topic_offset") == [9]
