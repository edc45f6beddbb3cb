"""Read-only commands: reports, semantic-layer explores and predefined queries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stakeline.commands.choices import resolve_choice
from stakeline.operators import governance, reports, semantic
from stakeline.queries.catalog import all_queries
from stakeline.schemas import BETS, COLUMN_GRANTS, ROW_GRANTS
from stakeline.sources.tables import read_table

_WINDOWED_REPORTS = {
    "hot-window": reports.hot_window,
    "verification": reports.verification_window,
    "countries": reports.by_country,
    "top-games": reports.top_games,
}


def report(
    spark: SparkSession,
    name: str,
    landing: str,
    now: datetime | None = None,
    minutes: int | None = None,
    reader: str | None = None,
    row_grants: str | None = None,
    column_grants: str | None = None,
) -> DataFrame:
    """Run the hot-window, verification, countries or top-games report, with an optional lookback.

    Pass --reader and both grant tables to apply row- and column-level access control.
    """
    lookback_kwargs = (
        {} if minutes is None else {"lookback": timedelta(minutes=minutes)}
    )
    bets = _read_authorized_bets(spark, landing, reader, row_grants, column_grants)
    return resolve_choice(_WINDOWED_REPORTS, name)(bets, now, **lookback_kwargs)


def explore(
    spark: SparkSession,
    landing: str,
    dimensions: tuple[str, ...] = (),
    measures: tuple[str, ...] = tuple(semantic.MEASURES),
    time_frame: str | None = None,
    where: tuple[str, ...] = (),
    since: datetime | None = None,
    order: tuple[str, ...] = (),
    limit: int | None = None,
    reader: str | None = None,
    row_grants: str | None = None,
    column_grants: str | None = None,
) -> DataFrame:
    """Query the semantic layer. Each --where is DIMENSION=VALUE, each --order FIELD or FIELD:desc.

    Pass --reader and both grant tables to apply row- and column-level access control.
    """
    filters = {}
    for condition in where:
        dimension, _, value = condition.partition("=")
        filters.setdefault(dimension, []).append(value)
    request = semantic.Explore(dimensions, measures, time_frame, filters, since)
    bets = _read_authorized_bets(spark, landing, reader, row_grants, column_grants)
    return semantic.explore(bets, request, order, limit)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a directory of exported tables."""
    return resolve_choice(all_queries(), name)(spark, data_dir)


def _read_authorized_bets(
    spark: SparkSession,
    landing: str,
    reader: str | None,
    row_grants: str | None,
    column_grants: str | None,
) -> DataFrame:
    bets = read_table(spark, landing, BETS)
    access_options = {reader, row_grants, column_grants}
    if access_options == {None}:
        return bets
    if None in access_options:
        raise SystemExit("Give --reader, --row-grants and --column-grants together")
    visible_bets = governance.apply_row_policy(
        bets, read_table(spark, row_grants, ROW_GRANTS), reader
    )
    return governance.apply_column_policy(
        visible_bets, read_table(spark, column_grants, COLUMN_GRANTS), reader
    )
