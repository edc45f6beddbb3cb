"""End-to-end pipeline run: ingest, backfill, snapshot, quality checks and alert."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.functions import times
from stakeline.operators.ingest import REJECTS
from stakeline.operators.snapshots import SNAPSHOTS
from stakeline.plans import backfill, nightly
from stakeline.schemas import BETS, DELIVERIES, QUALITY_LOG
from stakeline.sources.folder import Folder
from stakeline.sources.streams import read_stream
from stakeline.sources.tables import Table, read_table
from stakeline.streaming.batches import get_stream_writer_name
from stakeline.streaming.ingest import start_ingest

log = logging.getLogger(__name__)

ALERT_DELAY = timedelta(minutes=15)


@dataclass(frozen=True)
class Locations:
    """Storage paths for the pipeline's tables and checkpoint state."""

    landing: str
    errors: str
    snapshots: str
    quality_log: str
    chat_outbox: str
    card_outbox: str
    ingest_state: str
    progress: str
    dashboard: str
    dashboard_state: str

    @classmethod
    def under(cls, root: str) -> Self:
        return cls(*(f"{root}/{field.name}" for field in fields(cls)))


def run_all(
    spark: SparkSession,
    messages_path: str,
    backfill_base: str,
    paths: Locations,
    now: datetime,
    patterns: Sequence[str] = backfill.DEFAULT_PATTERNS,
) -> DataFrame:
    """Run the stages in order and return the ``summary``.

    A rerun with the same ``now`` resumes at the first incomplete stage. Every stage is idempotent,
    so retrying a partially completed one is safe.
    """
    now = times.instant(now)
    key = nightly.run_key(now)

    def read_bets() -> DataFrame:
        return read_table(spark, paths.landing, BETS)

    def ingest_backlog() -> None:
        deliveries = read_stream(spark, messages_path, DELIVERIES, paths.ingest_state)
        start_ingest(
            deliveries, paths.landing, paths.errors, paths.ingest_state
        ).awaitTermination()

    stages = {
        "ingest": ingest_backlog,
        "backfill": lambda: backfill.load_files(
            spark, backfill_base, paths.landing, patterns, key
        ),
        "snapshot": lambda: nightly.take_snapshot(read_bets(), paths.snapshots, now),
        "checks": lambda: nightly.log_checks(read_bets(), paths.quality_log, now),
        "alert": lambda: nightly.raise_alert(
            spark,
            paths.quality_log,
            now + ALERT_DELAY,
            paths.chat_outbox,
            paths.card_outbox,
        ),
    }
    progress = Folder(spark, f"{paths.progress}/{key.writer}")
    for name, stage in stages.items():
        if progress.exists(name):
            log.info("Stage %s has finished before", name)
        else:
            stage()
            progress.write_bytes(name, b"finished\n")
    return summary(spark, paths, now)


def summary(spark: SparkSession, paths: Locations, now: datetime) -> DataFrame:
    """Return a one-row summary of the run at ``now``, read from the output tables.

    The streamed and rejected counts are cumulative across runs. The streaming and backfill counts
    exclude rows that have since been rewritten by compaction.
    """
    key = nightly.run_key(now)
    landing = Table.open(spark, paths.landing, BETS)
    dfs_by_metric = {
        "streamed_rows": landing.read_appended_by(
            get_stream_writer_name(spark, paths.ingest_state)
        ),
        "rejected_rows": read_table(spark, paths.errors, REJECTS),
        "backfilled_rows": landing.read_appended(key),
        "landing_rows": landing.read(),
        "snapshot_rows": Table.open(spark, paths.snapshots, SNAPSHOTS).read(
            [now.date()]
        ),
    }
    outbox = Table.create(spark, paths.chat_outbox, nightly.OUTBOX)
    alert = outbox.read_appended_by(nightly.run_key(now + ALERT_DELAY).writer)
    log_entry = Table.open(spark, paths.quality_log, QUALITY_LOG).read_appended(key)
    return log_entry.select(
        "ts",
        *(
            df.selectExpr("count(*)").scalar().alias(name)
            for name, df in dfs_by_metric.items()
        ),
        "status",
        "findings",
        alert.select(F.get_json_object("body", "$.text")).scalar().alias("message"),
    )
