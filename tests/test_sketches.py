"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from stakeline.operators import sketches
from stakeline.queries import estimates
from stakeline.queries.dataset import table
from stakeline.schemas import BET_COLUMNS, BETS, TableSpec
from tests.builders import NOW, bet, make_df, collect_records, values


@pytest.fixture(scope="module", params=["exported", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def bets(spark, data_dir) -> list[dict]:
    return collect_records(table(spark, data_dir, "live_bets"))


def assert_quantile(estimate, quantile: float, group: list) -> None:
    assert estimate in group
    assert sum(value < estimate for value in group) <= (quantile + 0.002) * len(group)
    assert sum(value <= estimate for value in group) >= (quantile - 0.002) * len(group)


def test_active_users(spark, data_dir, bets):
    users = defaultdict(list)
    for row in bets:
        day = row["event_ts"].date()
        periods = {
            "date": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in periods.items():
            users[*period, row["country"]].append(row["user_id"])
    for row in collect_records(estimates.approx_active_users(spark, data_dir)):
        group = users.pop((row["time_frame"], row["period_start"], row["country"]))
        assert row["bets"] == len(group)
        assert row["users"] == pytest.approx(len(set(group) - {None}), rel=0.05)
    assert not users


def test_stake_quantiles(spark, data_dir, bets):
    stakes = defaultdict(list)
    for row in bets:
        stakes[row["sport"], row["channel"]].append(row["stake_amount"])
    for row in collect_records(estimates.approx_stake_quantiles(spark, data_dir)):
        group = stakes.pop((row["sport"], row["channel"]))
        assert (row["bets"], row["max_stake"]) == (len(group), max(group))
        for percentile in (50, 90, 99):
            assert_quantile(row[f"p{percentile}"], percentile / 100, group)
    assert not stakes


def test_ingest_lag(spark, data_dir, bets):
    lags = defaultdict(list)
    for row in bets:
        if row["load_ts"]:
            lag = (row["load_ts"] - row["event_ts"]) // timedelta(microseconds=1)
            lags[row["load_ts"].date()].append(lag)
    for row in collect_records(estimates.approx_ingest_lag(spark, data_dir)):
        group = lags.pop(row["load_date"])
        assert row["landed_rows"] == len(group)
        assert row["late_rows"] == sum(lag > 600_000_000 for lag in group)
        assert row["early_rows"] == sum(lag < 0 for lag in group)
        for percentile in (50, 95, 99):
            assert_quantile(row[f"p{percentile}_micros"], percentile / 100, group)
    assert not lags


def test_lag_quantile_preserves_values_beyond_double_precision(spark):
    old_event_ts = datetime(1, 1, 1, microsecond=1, tzinfo=UTC)
    (row,) = collect_records(
        sketches.estimate_ingest_lag(
            make_df(BETS, [bet(event_ts=old_event_ts, load_ts=NOW)])
        )
    )
    assert row["p50_micros"] == (NOW - old_event_ts) // timedelta(microseconds=1)


def assert_hot_keys(results: list[dict], rows: list[dict]) -> None:
    counts = Counter(
        (name, row[name]) for row in rows for name in ("game_id", "user_id")
    )
    estimated = {
        (row["dimension_name"], row["dimension_value"]): row["bets"] for row in results
    }
    hot_keys = {
        key
        for key, count in counts.items()
        if count >= 0.01 * len(rows) and key[1] is not None
    }
    assert hot_keys <= estimated.keys()
    assert {row["total_rows"] for row in results} == {len(rows)}
    for key, count in estimated.items():
        assert key[1] is not None
        assert counts[key] >= 0.005 * len(rows) >= abs(count - counts[key])


def test_hot_keys(spark, data_dir, bets):
    assert_hot_keys(collect_records(estimates.approx_hot_keys(spark, data_dir)), bets)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        """CASE WHEN id % 100 = 0 THEN 'just hot' WHEN id % 201 = 1 THEN 'not hot'
            ELSE string(id) END AS game_id""",
        "string(id % 100) AS user_id",
    )
    assert_hot_keys(collect_records(sketches.find_hot_keys(df)), collect_records(df))


def test_column_profile(spark, data_dir, bets):
    profile = collect_records(estimates.column_profile(spark, data_dir))
    assert tuple(row["column_name"] for row in profile) == BET_COLUMNS
    for row in profile:
        column = [record[row["column_name"]] for record in bets]
        exact_counts = row["total_rows"], row["null_rows"], row["empty_rows"]
        assert exact_counts == (len(column), column.count(None), column.count(""))
        distinct = {value if value == value else "NaN" for value in column} - {None}
        assert row["distinct_values"] == pytest.approx(len(distinct), rel=0.05)


def test_merged_sketches_over_capacity_stay_within_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_LANE", 3)
    row_count = 300_000
    df = spark.range(0, row_count, 1, 10).selectExpr(
        "timestamp_micros(1000000 - id) AS event_ts",
        "timestamp_micros(1000000) AS load_ts",
        "if(id % 3 = 0, 'hot', string(id)) AS game_id",
        "string(id) AS user_id",
        "string(NULL) AS country",
        "CAST(id AS decimal(38,9)) AS stake_amount",
    )
    (stakes,) = collect_records(sketches.estimate_stake_quantiles(df, ["country"]))
    (lags,) = collect_records(sketches.estimate_ingest_lag(df))
    for name, quantile in (sketches.STAKE_QUANTILES | sketches.LAG_QUANTILES).items():
        assert float((stakes | lags)[name]) / row_count == pytest.approx(
            quantile, abs=0.002
        )
    assert stakes["bets"] == lags["landed_rows"] == row_count

    (hot_key,) = collect_records(sketches.find_hot_keys(df))
    assert (hot_key["dimension_value"], hot_key["total_rows"]) == ("hot", row_count)
    assert hot_key["bets"] / row_count == pytest.approx(1 / 3, abs=0.005)

    (profile,) = collect_records(
        sketches.column_profile(df, TableSpec({"user_id": "string"}))
    )
    users = values(sketches.active_users(sketches.daily_user_sketches(df)), "users")
    assert [profile["distinct_values"], *users] == pytest.approx(
        [row_count] * 4, rel=0.05
    )
