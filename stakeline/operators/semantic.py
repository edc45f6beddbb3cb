"""The semantic layer: named dimensions, time frames and measures, and explores over them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.functions import times
from stakeline.operators.relational import top_rows
from stakeline.operators.totals import add_up, event_period, totals_by

DIMENSIONS = ("bet_id", "user_id", "game_id", "sport", "country", "channel", "status")

# Weeks start on Monday.
TIME_FRAMES = {
    "raw": "event_ts",
    "time": "date_trunc('second', event_ts)",
    "hour": "date_trunc('hour', event_ts)",
    "date": "date_trunc('day', event_ts)",
    "week": "date_trunc('week', event_ts)",
    "month": "date_trunc('month', event_ts)",
}
DAY_FRAMES = ("date", "week", "month")

# Each measure maps to one of the additive ``totals.TOTALS``, so it rolls up from a finer grain.
MEASURES = {
    "bets_count": "bets",
    "total_stake": "stake",
    "total_payout": "payout",
    "avg_odds": "avg_odds",
}


@dataclass(frozen=True)
class Explore:
    """A query against the semantic layer.

    Attributes:
        dimensions: names from ``DIMENSIONS`` to group by.
        measures: names from ``MEASURES``. If empty, the result lists the distinct groups.
        time_frame: a name from ``TIME_FRAMES`` to also group by, returned as ``period``.
        filters: allowed values per dimension. A row must match one in every filtered dimension.
        since: inclusive lower bound on event time.
    """

    dimensions: Sequence[str] = ()
    measures: Sequence[str] = tuple(MEASURES)
    time_frame: str | None = None
    filters: Mapping[str, Sequence[str | None]] = field(default_factory=dict)
    since: datetime | None = None

    def problems(self) -> list[str]:
        """Return a validation error per unknown name, or an empty list if the explore is valid."""
        names_by_kind = {
            "dimension": ([*self.dimensions, *self.filters], DIMENSIONS),
            "measure": (self.measures, MEASURES),
            "time frame": ([self.time_frame], [None, *TIME_FRAMES]),
        }
        return [
            f"unknown {kind} {name!r}"
            for kind, (names, valid_names) in names_by_kind.items()
            for name in dict.fromkeys(names)
            if name not in valid_names
        ]

    def condition(self) -> Column:
        """Return a predicate combining the dimension filters and the ``since`` bound."""
        predicates = [
            F.col(name).isin(list(values)) for name, values in self.filters.items()
        ]
        if self.since:
            predicates.append(F.col("event_ts") >= times.timestamp_literal(self.since))
        return reduce(lambda left, right: left & right, predicates, F.lit(True))


def explore(
    bets: DataFrame,
    request: Explore,
    order: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Run one explore, returning ``period`` (if requested), then its dimensions and measures.

    Args:
        order: result fields to sort by, such as 'period' or 'total_stake:desc'. Nulls sort last,
            and ties are broken by period and dimensions.
        limit: maximum number of rows to return, ranked in ``place``.
    """
    if errors := request.problems():
        raise ValueError(", ".join(errors))
    keys = list(dict.fromkeys(request.dimensions))
    if request.time_frame:
        keys.insert(0, F.expr(TIME_FRAMES[request.time_frame]).alias("period"))
    if request.since:
        bets = times.since(bets, request.since)
    aggregated = as_measures(totals_by(bets.where(request.condition()), *keys))
    aggregated = aggregated.drop(
        *(name for name in MEASURES if name not in request.measures)
    )

    tiebreakers = (name for name in aggregated.columns if name not in MEASURES)
    sort_cols = [
        _sort_order(spec, aggregated.columns) for spec in (*order, *tiebreakers)
    ] or [F.lit(True)]
    if limit is not None:
        return top_rows(aggregated, sort_cols, limit)
    return aggregated.orderBy(*sort_cols) if order else aggregated


def sort_key(name: str) -> Column:
    """Return a field's sort key, rounding means since their last digits vary with summation order."""
    return F.round(name, 6) if name == "avg_odds" else F.col(name)


def calendar_trends(bets: DataFrame, dimension: str) -> DataFrame:
    """Roll up hourly totals into all measures by ``dimension`` per hour, day, week and month."""
    hourly_totals = totals_by(bets, event_period("hour", "event_ts"), dimension)
    frames = ", ".join(
        f"'{name}', {TIME_FRAMES[name]}" for name in ("hour", *DAY_FRAMES)
    )
    periods = hourly_totals.selectExpr(
        "*", f"explode(map({frames})) AS (time_frame, period)"
    )
    return as_measures(add_up(periods, "time_frame", "period", dimension))


def as_measures(totals: DataFrame) -> DataFrame:
    """Rename the totals columns to their ``MEASURES`` names and drop ``odds_sum``."""
    renames = {total: measure for measure, total in MEASURES.items()}
    return totals.drop("odds_sum").withColumnsRenamed(renames)


def drill_down(bets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return individual bets with each time frame as ``event_<frame>``, followed by ``columns``."""
    frame_cols = (
        F.expr(expr)
        .cast("date" if name in DAY_FRAMES else "timestamp")
        .alias(f"event_{name}")
        for name, expr in TIME_FRAMES.items()
    )
    return bets.select(*frame_cols, *columns)


def filter_values(bets: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each distinct non-null dimension value with its bet count and latest event time."""
    unpivoted = bets.unpivot(
        "event_ts", list(dimensions), "dimension_name", "dimension_value"
    )
    return (
        unpivoted.where("dimension_value IS NOT NULL")
        .groupBy("dimension_name", "dimension_value")
        .agg(F.count("*").alias("bets_count"), F.max("event_ts").alias("last_event_ts"))
    )


def _sort_order(spec: str, columns: Sequence[str]) -> Column:
    name, _, direction = spec.partition(":")
    if name not in columns or direction not in ("", "asc", "desc"):
        raise ValueError(
            f"Cannot sort by {spec!r}; the explore has {', '.join(columns)}"
        )
    sort_col = sort_key(name)
    return (
        sort_col.desc_nulls_last() if direction == "desc" else sort_col.asc_nulls_last()
    )
