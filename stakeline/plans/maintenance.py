"""Backfill and compact the landing table without stopping ingest or the dashboard."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from stakeline.plans import backfill, landing
from stakeline.plans.full_run import Locations
from stakeline.schemas import BETS, DELIVERIES
from stakeline.sources.streams import read_stream
from stakeline.sources.tables import Table, IdempotencyKey
from stakeline.streaming.ingest import start_ingest
from stakeline.streaming.serving import COUNTRY_HOURS, start_country_dashboard


def run_jobs_concurrently(
    spark: SparkSession,
    messages_path: str,
    backfill_base: str,
    paths: Locations,
    run_name: str,
    patterns: Sequence[str] = backfill.DEFAULT_PATTERNS,
) -> Table:
    """Run ingest, backfill and compaction concurrently, and return the up-to-date dashboard table.

    A failed job does not stop the others; its exception is raised at the end. Rerunning with the
    same ``run_name`` resumes all jobs without loading the backfill twice.
    """

    def ingest_backlog() -> None:
        deliveries = read_stream(spark, messages_path, DELIVERIES, paths.ingest_state)
        start_ingest(
            deliveries, paths.landing, paths.errors, paths.ingest_state
        ).awaitTermination()

    jobs = (
        ingest_backlog,
        lambda: backfill.load_files(
            spark, backfill_base, paths.landing, patterns, IdempotencyKey(run_name)
        ),
        lambda: landing.compact(spark, paths.landing),
    )
    bets = read_stream(spark, paths.landing, BETS, paths.dashboard_state)
    dashboard_query = start_country_dashboard(
        bets, paths.dashboard, paths.dashboard_state, "1 second"
    )
    try:
        with ThreadPoolExecutor(len(jobs)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
            ]
        dashboard_query.processAllAvailable()
    finally:
        dashboard_query.stop()
    for future in futures:
        future.result()
    return Table.open(spark, paths.dashboard, COUNTRY_HOURS)
