"""Run any number of explores with a single scan of the bets.

Explores that use the same high-cardinality fields form a *family*, and there are at most 24
families. Most explores fall in the coarsest one, which needs only low-cardinality dimensions at
hourly or coarser grain. Bets are pre-aggregated once per family, and each explore is rolled up from
its family's totals. Explore definitions are joined in as rows for that step, so the query plan does
not grow with the number of explores.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stakeline.functions import times
from stakeline.operators.relational import top_per_key
from stakeline.operators.semantic import (
    DIMENSIONS,
    MEASURES,
    TIME_FRAMES,
    Explore,
    sort_key,
)
from stakeline.operators.totals import TOTALLED_COLUMNS, TOTALS, add_up, totals_by

log = logging.getLogger(__name__)

_HIGH_CARDINALITY_FIELDS = frozenset(("bet_id", "user_id", "game_id", "raw", "time"))
_GROUP_KEYS = ("period", *DIMENSIONS)
# Families with at most this many explores also apply their filters before pre-aggregation.
_PREFILTERED = 16
_DEFINITION_SCHEMA = pa.schema(
    {
        "explore_id": pa.int64(),
        "family": pa.int32(),
        "time_frame": pa.string(),
        "dimensions": pa.list_(pa.string()),
        "measures": pa.list_(pa.string()),
        "since": pa.int64(),
        **{f"wanted_{name}": pa.list_(pa.string()) for name in DIMENSIONS},
    }
)


def run_saved(
    bets: DataFrame, saved_explores: DataFrame, top_n: int | None = None
) -> DataFrame:
    """Return the results of all saved explores. Invalid explores are logged and skipped."""
    valid_requests = {}
    for explore_id, request in load_explores(saved_explores).items():
        if errors := request.problems():
            log.warning("Explore %d is skipped: %s", explore_id, ", ".join(errors))
        else:
            valid_requests[explore_id] = request
    return run_explores(bets, valid_requests, top_n)


def load_explores(saved_explores: DataFrame) -> dict[int, Explore]:
    """Collect saved explore definitions into a dict keyed by ID, without validating them."""
    definitions = saved_explores.withColumn(
        "since_micros", F.unix_micros("since_ts")
    ).drop("since_ts")
    return {row.explore_id: _parse_explore(row) for row in definitions.collect()}


def run_explores(
    bets: DataFrame, requests: Mapping[int, Explore], top_n: int | None = None
) -> DataFrame:
    """Run a set of valid explores in a single query.

    The result has ``explore_id``, ``period`` and every dimension and measure. Fields that an
    explore did not request are null.

    Args:
        top_n: maximum rows per explore, ranked in ``place`` by the first measure descending, then
            by period and dimensions ascending. Nulls sort last.
    """
    if not requests:
        return run_explores(bets, {0: Explore()}, top_n).limit(0)
    families: dict[frozenset, list[Explore]] = {}
    for request in requests.values():
        families.setdefault(_high_cardinality_fields(request), []).append(request)
    definition_rows = [
        _build_definition(i, req, [*families].index(_high_cardinality_fields(req)))
        for i, req in requests.items()
    ]
    definitions = bets.sparkSession.createDataFrame(
        pa.Table.from_pylist(definition_rows, _DEFINITION_SCHEMA)
    )

    predicates = (
        f"nvl2(wanted_{n}, array_contains(wanted_{n}, {n}), true)" for n in DIMENSIONS
    )
    period_cases = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in TIME_FRAMES.items()
    )
    partial_totals = (
        _family_totals(bets, list(families.values()))
        .join(definitions, "family")
        .where(
            " AND ".join(
                ("(since IS NULL OR unix_micros(event_ts) >= since)", *predicates)
            )
        )
        .selectExpr(
            "explore_id",
            "concat_ws(' ', measures) AS measures",
            f"CASE time_frame {period_cases} END AS period",
            *(
                f"if(array_contains(dimensions, '{n}'), {n}, NULL) AS {n}"
                for n in DIMENSIONS
            ),
            *TOTALS,
        )
    )
    # An explore with no grouping keys must return one row even when no bet matches its filters.
    default_rows = definitions.where(
        "time_frame IS NULL AND size(dimensions) = 0"
    ).selectExpr("explore_id", "concat_ws(' ', measures) AS measures", "0 AS bets")
    combined = partial_totals.unionByName(default_rows, allowMissingColumns=True)
    measure_exprs = (
        f"if(contains(measures, '{m}'), {total}, NULL) AS {m}"
        for m, total in MEASURES.items()
    )
    aggregated = add_up(combined, "explore_id", "measures", *_GROUP_KEYS).selectExpr(
        "explore_id", "measures", *_GROUP_KEYS, *measure_exprs
    )
    if top_n is None:
        return aggregated.drop("measures")
    measure_order = (
        F.when(F.col("measures").startswith(m), sort_key(m)).desc() for m in MEASURES
    )
    ranked = top_per_key(
        aggregated,
        ["explore_id"],
        [*measure_order, *map(F.asc_nulls_last, _GROUP_KEYS)],
        top_n,
    )
    return ranked.select("explore_id", "place", *_GROUP_KEYS, *MEASURES)


def _parse_explore(row: Row) -> Explore:
    filters = {}
    for condition in row.filters or ():
        name, value = condition or (None, None)
        filters.setdefault(name, []).append(value)
    since = None if row.since_micros is None else times.from_micros(row.since_micros)
    dimensions = row.dimension_names or ()
    measures = row.measure_names or ()
    return Explore(dimensions, measures, row.time_frame, filters, since)


def _high_cardinality_fields(request: Explore) -> frozenset:
    return _HIGH_CARDINALITY_FIELDS & {
        *request.dimensions,
        *request.filters,
        request.time_frame,
    }


def _build_definition(explore_id: int, request: Explore, family_id: int) -> dict:
    return {
        "explore_id": explore_id,
        "family": family_id,
        "time_frame": request.time_frame,
        "dimensions": request.dimensions,
        "measures": request.measures,
        "since": request.since and times.to_micros(request.since),
        **{f"wanted_{name}": values for name, values in request.filters.items()},
    }


def _family_totals(bets: DataFrame, families: Sequence[Sequence[Explore]]) -> DataFrame:
    """Pre-aggregate bets per family.

    In every explore of the family, a row's ``event_ts`` gives the same period and time filter
    result as each of the bets aggregated into that row.
    """
    start_times = [request.since for requests in families for request in requests]
    if all(start_times):
        bets = times.since(bets, min(map(times.instant, start_times)))
    group_keys = (
        _family_group_key(family_id, requests)
        for family_id, requests in enumerate(families)
    )
    keyed_bets = bets.select(F.inline(F.array(*group_keys)), *TOTALLED_COLUMNS).where(
        "family IS NOT NULL"
    )
    return totals_by(keyed_bets, "family", "event_ts", *DIMENSIONS)


def _family_group_key(family_id: int, requests: Sequence[Explore]) -> Column:
    """Return a bet's grouping key within a family, or null if the prefilter excludes the bet."""
    used_dims = {
        name for request in requests for name in (*request.dimensions, *request.filters)
    }
    frames = {request.time_frame for request in requests} - {None}
    # Weeks do not nest within months, so rolling up to both requires daily grain.
    frames |= {"date"} if len(frames) > 1 else set()
    finest_grain = next(
        (expr for name, expr in TIME_FRAMES.items() if name in frames),
        "timestamp(NULL)",
    )
    start_times = sorted(
        {times.instant(request.since) for request in requests if request.since}
    )
    group_key = F.struct(
        F.lit(family_id).alias("family"),
        F.greatest(
            F.expr(finest_grain), _latest_start_at_or_before_event(start_times)
        ).alias("event_ts"),
        *(
            F.expr(f"{name if name in used_dims else 'string(NULL)'} AS {name}")
            for name in DIMENSIONS
        ),
    )
    if len(requests) > _PREFILTERED:
        return group_key
    return F.when(
        reduce(lambda a, b: a | b, (request.condition() for request in requests)),
        group_key,
    )


def _latest_start_at_or_before_event(start_times: Sequence[datetime]) -> Column:
    """Binary-search ascending ``start_times`` for the latest at or before ``event_ts``, or null."""

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return f"timestamp_micros({times.to_micros(start_times[low - 1]) if low else 'NULL'})"
        mid = (low + high + 1) // 2
        later = build_search_sql(mid, high)
        earlier = build_search_sql(low, mid - 1)
        return f"if(event_ts >= {build_search_sql(mid, mid)}, {later}, {earlier})"

    return F.expr(build_search_sql(0, len(start_times)))
