"""Build each bet's status history as validity intervals (gaps and islands).

The data may be heavily skewed towards one bet, so no window covers all of a bet's rows. They are
first collapsed into *runs* of equal status within each minute. Only a minute's first and last runs
can belong to a longer interval, so only these *boundary* runs are merged across minutes. *Interior*
runs are already complete intervals and only need numbering.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stakeline.operators import dedupe
from stakeline.operators.relational import lookup_join
from stakeline.schemas import MONEY, TableSpec
from stakeline.session import materialize_as_parquet

STATUS_INTERVALS = TableSpec(
    {
        "bet_id": "string",
        "spell_no": "int",
        "status": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "game_id": "string",
        "stake_amount": MONEY,
        "payout": MONEY,
    },
    order=("bet_id", "spell_no"),
)

_BET_MINUTE_KEYS = ["bet_id", "minute"]
_VALUE_COLUMNS = ["status", "game_id", "stake_amount", "payout"]
_IS_INTERIOR_RUN = "run_no > 1 AND valid_to IS NOT NULL"


def build_status_intervals(bets: DataFrame) -> DataFrame:
    """Return one ``STATUS_INTERVALS`` row per bet and run of equal status, in event-time sequence.

    An interval ends when the next begins and takes the values of its last row. Ties on event time
    within a bet are resolved by ``dedupe.latest_per_bet``.
    """
    runs = materialize_as_parquet(
        _runs_by_minute(dedupe.latest_per_bet(bets, "event_ts"))
    )
    boundary_runs = _merge_boundary_runs(runs.where(f"NOT ({_IS_INTERIOR_RUN})"))
    offsets = boundary_runs.where("run_no > 2").selectExpr(
        *_BET_MINUTE_KEYS, "spell_no - run_no AS earlier_spells"
    )
    interior_runs = lookup_join(
        runs.where(_IS_INTERIOR_RUN), offsets, _BET_MINUTE_KEYS, "inner"
    ).withColumn("spell_no", F.col("earlier_spells") + F.col("run_no"))
    return (
        boundary_runs.where("ends_spell")
        .select(*STATUS_INTERVALS.columns)
        .union(interior_runs.select(*STATUS_INTERVALS.columns))
    )


def _runs_by_minute(events: DataFrame) -> DataFrame:
    """Return runs per bet and minute, numbered by ``run_no``. The last has a null ``valid_to``."""
    window = Window.partitionBy(*_BET_MINUTE_KEYS).orderBy("event_ts")
    flagged = events.withColumn(
        "minute", F.date_trunc("minute", "event_ts")
    ).withColumns(
        {
            "opens": _status_differs(window, -1),
            "closes": _status_differs(window, 1),
            "valid_to": F.lead("event_ts").over(window),
        }
    )
    numbered = flagged.withColumns(
        {
            "valid_from": F.max(F.when(F.col("opens"), F.col("event_ts"))).over(window),
            "run_no": F.count_if("opens").over(window).cast("int"),
        }
    )
    return numbered.where("closes").select(
        *_BET_MINUTE_KEYS, "run_no", "valid_from", "valid_to", *_VALUE_COLUMNS
    )


def _merge_boundary_runs(boundary_runs: DataFrame) -> DataFrame:
    """Add ``spell_no`` to each boundary run. Runs flagged ``ends_spell`` span the full interval."""
    window = Window.partitionBy("bet_id").orderBy("minute", "run_no")
    flagged = boundary_runs.withColumns(
        {
            # A minute's last run also accounts for the interior runs before it.
            "new_spells": F.greatest(
                F.col("run_no") - 1, _status_differs(window, -1).cast("int")
            ),
            "ends_spell": F.col("valid_to").isNotNull() | _status_differs(window, 1),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    interval_start = F.when(F.col("new_spells") > 0, F.col("valid_from"))
    return flagged.withColumns(
        {
            "spell_no": F.sum("new_spells").over(window).cast("int"),
            "valid_from": F.max(interval_start).over(window),
        }
    )


def _status_differs(window: WindowSpec, offset: int) -> Column:
    """Return whether the row at ``offset`` from this one is missing or has a different status."""
    # Wrap in a struct to distinguish a null status from a missing row.
    status = F.struct("status")
    return ~status.eqNullSafe(F.lead(status, offset).over(window))
