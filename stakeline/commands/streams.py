"""Streaming commands that maintain serving tables from the landing table or the message feed.

Each job stores its data under one ``root`` directory: the serving table in ``published``, alongside
the streaming state and any internal tables.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stakeline.commands.choices import resolve_choice
from stakeline.functions.times import RunSchedule
from stakeline.schemas import BETS, DELIVERIES
from stakeline.sources.streams import BATCH_BYTES, read_stream
from stakeline.streaming import monitoring, serving
from stakeline.streaming.closed_minutes import ClosedMinutes, start_watermarked_minutes
from stakeline.streaming.dedupe import start_dedupe
from stakeline.streaming.ingest import start_current_bets


def follow_bets(
    spark: SparkSession,
    job: str,
    landing: str,
    root: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Maintain a serving table by streaming bets from the landing table.

    --job is hot-window, closed-minutes, watermarked-minutes, top-games, countries or deduplicated.
    """
    target, state = _get_stream_paths(root)
    stream_options = {"every": every, "batch_bytes": batch_bytes}

    def read_bets() -> DataFrame:
        return read_stream(spark, landing, BETS, state, batch_bytes)

    jobs = {
        "hot-window": lambda: serving.start_hot_window(
            read_bets(), target, state, every
        ),
        "closed-minutes": lambda: ClosedMinutes.under(spark, root).start(
            landing, state, **stream_options
        ),
        "watermarked-minutes": lambda: start_watermarked_minutes(
            spark, landing, target, f"{root}/set_aside", state, **stream_options
        ),
        "top-games": lambda: serving.start_top_games(
            read_bets(), target, f"{root}/hourly", state, every
        ),
        "countries": lambda: serving.start_country_dashboard(
            read_bets(), target, state, every
        ),
        "deduplicated": lambda: start_dedupe(read_bets(), target, state, every=every),
    }
    return resolve_choice(jobs, job)()


def follow_feed(
    spark: SparkSession,
    job: str,
    source: str,
    root: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Maintain the current-bets, country-totals or health table directly from a deliveries table."""
    target, state = _get_stream_paths(root)

    def read_feed() -> DataFrame:
        return read_stream(spark, source, DELIVERIES, state, batch_bytes)

    jobs = {
        "current-bets": lambda: start_current_bets(
            read_feed(), target, f"{root}/errors", state, every
        ),
        "country-totals": lambda: serving.start_country_totals(
            spark, source, target, state, every, batch_bytes
        ),
        "health": lambda: monitoring.start_feed_health(
            read_feed(), target, state, every
        ),
    }
    return resolve_choice(jobs, job)()


def monitor_quality(
    spark: SparkSession,
    landing: str,
    root: str,
    first_check: datetime,
    last_check: datetime,
    every: str | None = None,
) -> StreamingQuery:
    """Record hourly freshness and null-key checks from --first-check to --last-check."""
    schedule = RunSchedule(first_check, last_check, timedelta(hours=1))
    target, state = _get_stream_paths(root)
    bets = read_stream(spark, landing, BETS, state)
    return monitoring.start_quality_monitor(bets, target, state, schedule, every)


def _get_stream_paths(root: str) -> tuple[str, str]:
    return f"{root}/published", f"{root}/state"
