"""Backfill jobs: load files, merge them by idempotency key, or validate them without loading."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.operators import backfill
from stakeline.schemas import BETS, FILE_LINES, TableSpec
from stakeline.session import cached, checkpointed
from stakeline.sources.line_files import read_loads
from stakeline.sources.tables import Table, IdempotencyKey

log = logging.getLogger(__name__)

DEFAULT_PATTERNS = ("backfill/*.json",)

INVALID_LINES = TableSpec(
    {**FILE_LINES.columns, "load": "string", "reason": "string"},
    order=("file_path", "line_no"),
)


@dataclass(frozen=True)
class LoadOutcome:
    """Validation result for one load. Any invalid line rejects the entire load."""

    load: str
    lines: int = 0
    faulty_lines: int = 0
    faulty_file: str | None = None
    reason: str | None = None

    @property
    def is_sound(self) -> bool:
        """Whether the load is non-empty and all of its lines are valid."""
        return self.lines > 0 and not self.faulty_lines


def load_files(
    spark: SparkSession,
    base_path: str,
    target: str,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
    key: IdempotencyKey | None = None,
) -> list[LoadOutcome]:
    """Append the files under ``base_path`` to the landing table, one load per glob pattern.

    An invalid line rejects its entire load without affecting the others. Valid loads are appended
    in a single commit, so an interrupted job leaves the table unchanged.

    Args:
        key: makes a rerun a no-op. Without it, reloading the same files appends duplicates.
    """
    landing = Table.create(spark, target, BETS)
    lines = read_loads(spark, base_path, patterns)
    with cached(backfill.parse_lines(lines).drop("line_text")) as parsed:
        outcomes = _collect_load_outcomes(parsed)
        landing.append(_filter_accepted_loads(parsed, outcomes), key)
    for pattern in sorted(set(patterns) - set(outcomes)):
        log.warning("Load %s found no lines under %s", pattern, base_path)
    return [outcomes.get(pattern, LoadOutcome(pattern)) for pattern in patterns]


def merge_lines(lines: DataFrame, target: str) -> DataFrame:
    """Insert rows from valid loads that are missing from the landing table, and return them.

    The merge is insert-only: partitions without new rows are untouched and a rerun adds nothing.

    Args:
        lines: ``load``, ``file_path``, ``line_no`` and ``line_text``.
    """
    landing = Table.open(lines.sparkSession, target, BETS)
    with cached(backfill.parse_lines(lines).drop("line_text")) as parsed:
        candidates = _filter_accepted_loads(parsed, _collect_load_outcomes(parsed))
        inserted = checkpointed(backfill.find_new_rows(candidates, landing.read()))
    landing.append(inserted)
    return inserted


def validate_lines(lines: DataFrame, report_path: str) -> DataFrame:
    """Overwrite the table at ``report_path`` with all invalid lines, and return its contents.

    Args:
        lines: ``load``, ``file_path``, ``line_no`` and ``line_text``.
    """
    table = Table.create(lines.sparkSession, report_path, INVALID_LINES)
    table.replace(backfill.parse_lines(lines).where("reason IS NOT NULL"))
    return table.read()


def _filter_accepted_loads(
    parsed: DataFrame, outcomes: dict[str, LoadOutcome]
) -> DataFrame:
    accepted_loads = [load for load, outcome in outcomes.items() if outcome.is_sound]
    return parsed.where(F.col("load").isin(accepted_loads))


def _collect_load_outcomes(parsed: DataFrame) -> dict[str, LoadOutcome]:
    """Collect one outcome per load, and log a warning for each rejected load."""
    rows = backfill.summarize_loads(parsed).collect()
    outcomes = {row.load: LoadOutcome(**row.asDict()) for row in rows}
    for outcome in outcomes.values():
        if outcome.faulty_lines:
            log.warning(
                "Load %s refused: %d of %d lines are faulty, such as one in %s (%s)",
                outcome.load,
                outcome.faulty_lines,
                outcome.lines,
                outcome.faulty_file,
                outcome.reason,
            )
    return outcomes
