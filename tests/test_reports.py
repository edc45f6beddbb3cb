"""Tests for report parameters, the semantic layer and access policies."""

from datetime import UTC, datetime, timedelta, timezone

import pytest

from stakeline.operators import governance, reports, saved_explores
from stakeline.operators.semantic import Explore, explore
from stakeline.schemas import BETS, COLUMN_GRANTS, ROW_GRANTS, SAVED_EXPLORES
from tests.builders import NOW, ago, bet, make_df, collect_records, values


@pytest.fixture(scope="module")
def bets(spark):
    return make_df(
        BETS,
        [
            bet(game_id="future", event_ts=ago(days=-1), country="DE"),
            bet(game_id="on the bound", event_ts=ago(minutes=10)),
            bet(
                game_id="too old",
                event_ts=ago(minutes=10, microseconds=1),
                country=None,
            ),
        ],
    )


@pytest.mark.parametrize(
    "now",
    [NOW, datetime(2025, 8, 15, 2), NOW.astimezone(timezone(timedelta(hours=-7)))],
)
def test_lookback_includes_lower_bound_and_future_events(bets, now):
    assert values(reports.hot_window(bets, now), "game_id") == [
        "future",
        "on the bound",
    ]
    assert values(reports.hot_window(bets, now, timedelta(0)), "game_id") == ["future"]


def test_reports_use_documented_sort_order(bets):
    doubled_df = bets.union(
        bets.where("game_id = 'too old'").replace("too old", "busy")
    ).union(bets)
    games = [
        row["game_id"]
        for row in collect_records(reports.verification_window(doubled_df, NOW))
    ]
    assert games == ["future", "on the bound", "too old", "busy"]
    skewed_df = bets.union(bets.where("country = 'PL'"))
    assert collect_records(reports.by_country(skewed_df, NOW))[0]["country"] == "PL"


def test_explore_without_measures_returns_distinct_groups(bets):
    request = Explore(
        ["sport", "sport"], measures=[], filters={"country": ["DE", "PL"]}
    )
    assert collect_records(explore(bets, request)) == [{"sport": "football"}]


def test_invalid_explore_reports_all_validation_errors(bets):
    with pytest.raises(
        ValueError, match="dimension 'device', .*measure 'profit', .*frame 'year'"
    ):
        explore(bets, Explore(["device"], ["profit"], "year"))


def test_batched_explores_handle_week_spanning_two_months(spark):
    thursday = datetime(2025, 7, 31, tzinfo=UTC)
    friday = datetime(2025, 8, 1, tzinfo=UTC)
    df = make_df(BETS, [bet(event_ts=thursday), bet(event_ts=friday)])
    requests = {1: Explore(time_frame="week"), 2: Explore(time_frame="month")}
    groups = collect_records(saved_explores.run_explores(df, requests), "explore_id")
    assert [(row["explore_id"], row["bets_count"]) for row in groups] == [
        (1, 2),
        (2, 1),
        (2, 1),
    ]


def test_runs_large_number_of_saved_explores(bets):
    definitions = (
        {"explore_id": n, "measure_names": ["bets_count"], "since_ts": ago(seconds=n)}
        for n in range(1001)
    )
    result_df = saved_explores.run_saved(bets, make_df(SAVED_EXPLORES, definitions))
    counts = [row["bets_count"] for row in collect_records(result_df, "explore_id")]
    assert counts == [1] * 600 + [2] + [3] * 400


def test_explore_supports_order_and_limit(bets):
    request = Explore(["country", "game_id"], ["avg_odds"], "date")

    def get_game_ids(*order: str, limit: int | None = None) -> list[str]:
        return [
            row["game_id"]
            for row in collect_records(explore(bets, request, order, limit))
        ]

    assert get_game_ids("country:desc") == ["on the bound", "future", "too old"]
    assert get_game_ids("avg_odds", "period:desc", limit=2) == [
        "future",
        "on the bound",
    ]
    assert values(explore(bets, Explore(), limit=5), "place") == [1]
    with pytest.raises(ValueError, match="Cannot sort by 'total_stake'"):
        get_game_ids("total_stake")


def test_report_on_reader_view_respects_row_and_column_grants(spark, bets):
    row_grants = make_df(
        ROW_GRANTS, [{"principal": "ana", "country": c} for c in ("PL", "PL", None)]
    )
    column_grants = make_df(
        COLUMN_GRANTS, [{"principal": "ana", "column_name": "payout"}]
    )
    governance.create_reader_view("ana_bets", bets, "ana", row_grants, column_grants)
    (row,) = collect_records(reports.hot_window(spark.table("ana_bets"), NOW))
    assert (row["bets"], row["stake"], row["payout"]) == (1, None, 25)

    unauthorized_df = governance.create_reader_view(
        "other_bets", bets, "Ana", row_grants, column_grants
    )
    assert unauthorized_df.isEmpty()
    assert unauthorized_df.dtypes == bets.dtypes


def test_pseudonymize_depends_on_salt_and_rejects_empty_salt(bets):
    first, second = (
        values(governance.pseudonymize(bets, salt), "user_id") for salt in "ab"
    )
    assert len({*first, *second, "u"}) == 3
    with pytest.raises(ValueError):
        governance.pseudonymize(bets, "")
