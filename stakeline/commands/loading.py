"""Commands that ingest bets from the message feed or from files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stakeline.commands.choices import resolve_choice
from stakeline.plans import backfill
from stakeline.plans.backfill import DEFAULT_PATTERNS
from stakeline.queries.dataset import LAYOUTS
from stakeline.schemas import DELIVERIES
from stakeline.session import new_scratch_folder
from stakeline.sources import sample_feed
from stakeline.sources.line_files import read_loads
from stakeline.sources.streams import read_broker, read_message_lines, read_stream
from stakeline.sources.tables import Table, import_table
from stakeline.streaming.batches import start_batches
from stakeline.streaming.ingest import start_broker_ingest, start_ingest


def create_table(
    spark: SparkSession, kind: str, target: str, source: str | None = None
) -> None:
    """Create a table such as live_bets or qa_cache, empty or from existing Parquet data."""
    layout = resolve_choice(LAYOUTS, kind)
    if source:
        import_table(spark, source, target, layout)
    else:
        Table.create(spark, target, layout)


def publish(
    spark: SparkSession,
    target: str,
    count: int | None = None,
    rate: int = sample_feed.DEFAULT_RATE,
    every: str = "5 seconds",
) -> StreamingQuery | None:
    """Append --count sample bet messages to a deliveries table, or stream them until stopped."""
    table = Table.create(spark, target, DELIVERIES)
    if count is not None:
        table.append(sample_feed.sample_deliveries(spark, count, rate))
        return None
    deliveries = sample_feed.sample_delivery_stream(spark, rate)
    return start_batches(deliveries, new_scratch_folder(spark), table.append, every)


def ingest(
    spark: SparkSession,
    source: str,
    landing: str,
    errors: str,
    state: str,
    dead_letters: str | None = None,
    json_lines: bool = False,
    broker: str | None = None,
    progress: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream a deliveries table or a directory of JSON Lines files into the landing table.

    With --broker HOST:PORT, the source is a Kafka topic. The --progress table, stored in the state
    directory by default, then tracks the consumed offset of each partition.
    """
    if broker:
        if dead_letters or json_lines:
            raise SystemExit(
                "--broker goes with neither --dead-letters nor --json-lines"
            )
        records = read_broker(spark, broker, source)
        progress = progress or f"{state}/progress"
        return start_broker_ingest(records, landing, errors, progress, state, every)
    if json_lines:
        deliveries = read_message_lines(spark, source)
    else:
        deliveries = read_stream(spark, source, DELIVERIES, state)
    return start_ingest(deliveries, landing, errors, state, dead_letters, every)


def load_backfill(
    spark: SparkSession,
    base: str,
    landing: str,
    patterns: tuple[str, ...] = DEFAULT_PATTERNS,
) -> None:
    """Append JSON Lines files to the landing table. Each pattern is loaded atomically."""
    results = backfill.load_files(spark, base, landing, patterns)
    if failed_loads := [result.load for result in results if not result.is_sound]:
        raise SystemExit(f"Not loaded: {', '.join(failed_loads)}")


def validate_backfill(
    spark: SparkSession,
    base: str,
    target: str,
    patterns: tuple[str, ...] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Validate backfill files without loading them, writing invalid lines to a report table."""
    return backfill.validate_lines(
        read_loads(spark, base, patterns, numbered=True), target
    )


def merge_backfill(
    spark: SparkSession,
    base: str,
    landing: str,
    patterns: tuple[str, ...] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Merge JSON Lines files into the landing table, inserting only missing records."""
    return backfill.merge_lines(
        read_loads(spark, base, patterns, numbered=True), landing
    )
