"""Test that status intervals match a sequential scan per bet, regardless of minute boundaries."""

from datetime import timedelta
from itertools import groupby, zip_longest
from operator import itemgetter
from random import Random

from stakeline.operators.history import STATUS_INTERVALS, build_status_intervals
from stakeline.schemas import BETS
from tests.builders import ago, bet, make_df, collect_records


def generate_bet_history(
    bet_id: str, num_events: int, max_gap_seconds: int, change_prob: float
) -> list[dict]:
    """Generate a bet's rows in time order, resampling status with probability ``change_prob``."""
    rng = Random(bet_id)
    event_ts = ago(days=3)
    status = None
    rows = []
    for i in range(num_events):
        event_ts += timedelta(seconds=rng.randint(1, max_gap_seconds))
        if rng.random() < change_prob:
            status = rng.choice(["placed", "settled", None])
        rows.append(
            bet(bet_id=bet_id, event_ts=event_ts, status=status, stake_amount=i)
        )
    return rows


def reference_status_intervals(rows: list[dict]) -> list[dict]:
    runs = [list(run) for _, run in groupby(rows, itemgetter("status"))]
    starts = [run[0]["event_ts"] for run in runs]
    return [
        {name: run[-1].get(name) for name in STATUS_INTERVALS.columns}
        | {"spell_no": interval_no, "valid_from": start, "valid_to": end}
        for interval_no, (run, start, end) in enumerate(
            zip_longest(runs, starts, starts[1:]), 1
        )
    ]


def test_status_intervals_match_reference_implementation(spark):
    histories = [
        generate_bet_history(
            f"{num_events}-{max_gap}-{change_prob}", num_events, max_gap, change_prob
        )
        for num_events in (1, 2, 3, 400)
        for max_gap in (1, 30, 300)
        for change_prob in (0, 0.02, 0.5, 1)
    ]
    rows = [row for history in histories for row in history]
    input_rows = [*rows, *rows[::7], bet(bet_id=None)]
    Random(0).shuffle(input_rows)
    expected = [
        interval
        for history in histories
        for interval in reference_status_intervals(history)
    ]

    intervals = build_status_intervals(make_df(BETS, input_rows))
    assert intervals.dtypes == list(STATUS_INTERVALS.columns.items())
    assert collect_records(intervals, *STATUS_INTERVALS.order) == sorted(
        expected, key=itemgetter(*STATUS_INTERVALS.order)
    )


def test_empty_input_produces_no_intervals(spark):
    assert build_status_intervals(make_df(BETS, [])).count() == 0
