"""Timestamp helpers, lookback filters and run schedules. All times are UTC instants."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def instant(moment: datetime | None) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are treated as UTC, and None means now."""
    if moment is None:
        return datetime.now(UTC)
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    return (
        value if isinstance(value, timedelta) else instant(value) - _EPOCH
    ) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return _EPOCH + micros * MICROSECOND


def timestamp_literal(moment: datetime | None) -> Column:
    """Return ``instant(moment)`` as a literal timestamp column."""
    return F.timestamp_micros(F.lit(to_micros(instant(moment))))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def arrival_time() -> Column:
    """Return when an ingested row became visible: ``load_ts``, falling back to ``event_ts``."""
    return F.coalesce("load_ts", "event_ts")


def since(bets: DataFrame, start: datetime) -> DataFrame:
    """Filter to bets at or after ``start``, pruning ``event_date`` partitions if present."""
    recent_bets = bets.where(F.col("event_ts") >= timestamp_literal(start))
    if "event_date" in bets.columns:
        return recent_bets.where(F.col("event_date") >= instant(start).date())
    return recent_bets


def filter_recent(
    bets: DataFrame, lookback: timedelta, now: datetime | None = None
) -> DataFrame:
    """Filter to bets no older than ``lookback``, with no upper bound to allow for clock skew."""
    return since(bets, instant(now) - lookback)


@dataclass(frozen=True)
class RunSchedule:
    """Evenly spaced run times from ``first`` to ``last``, indexed from 0.

    Rows are assigned to runs by index arithmetic, which avoids range joins.
    """

    first: datetime
    last: datetime
    step: timedelta = timedelta(days=1)

    def __post_init__(self):
        if self.last < self.first or self.step <= timedelta(0):
            raise ValueError(
                f"No runs from {self.first} to {self.last} every {self.step}"
            )

    @classmethod
    def daily(cls, first_day: date, last_day: date, run_time: time) -> Self:
        return cls(
            datetime.combine(first_day, run_time, UTC),
            datetime.combine(last_day, run_time, UTC),
        )

    def __len__(self) -> int:
        return (self.last - self.first) // self.step + 1

    def days(self) -> set[date]:
        return {
            instant(self.first + run * self.step).date() for run in range(len(self))
        }

    def rows(self, spark: SparkSession, col_name: str) -> DataFrame:
        """Return one row per run, with its timestamp in the column ``col_name``."""
        return spark.range(0, len(self), 1, 1).select(
            self.time_of(F.col("id")).alias(col_name)
        )

    def time_of(self, run: Column) -> Column:
        """Return the timestamp for a run index."""
        return F.timestamp_micros(
            run.cast("bigint") * to_micros(self.step) + to_micros(self.first)
        )

    def first_from(self, ts: Column) -> Column:
        """Return the index of the first run at or after ``ts``; out of range if there is none."""
        return F.greatest(self._steps_to(ts, self.step - MICROSECOND), F.lit(0))

    def last_within(self, ts: Column, horizon: timedelta) -> Column:
        """Return the index of the last run at or before ``ts + horizon``; -1 if there is none."""
        return F.greatest(
            F.least(self._steps_to(ts, horizon), F.lit(len(self) - 1)), F.lit(-1)
        )

    def between(self, first_run: Column, last_run: Column) -> Column:
        """Return the array of run times in an inclusive index range; null if it is empty."""
        run_times = F.sequence(
            self.time_of(first_run), self.time_of(last_run), F.lit(self.step)
        )
        return F.when(first_run <= last_run, run_times)

    def _steps_to(self, ts: Column, offset: timedelta) -> Column:
        """Count the steps from the first run to ``ts + offset``, using exact floor division."""
        elapsed = F.unix_micros(ts) - to_micros(self.first - offset)
        step = F.lit(to_micros(self.step))
        return F.call_function("div", elapsed - F.pmod(elapsed, step), step)
