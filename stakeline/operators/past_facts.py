"""Point-in-time rankings of the top games, as of the time each question was asked.

Ranking every game over a six-hour window sliding by one minute would replicate each per-minute
aggregate 360 times. However, windows that end in the same hour share five full hours and differ
only in the two boundary hours. This gives hourly lower and upper bounds on each game's stake, so
only the few games that could rank in the top k are evaluated per minute. The result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.functions import times
from stakeline.functions.times import HOUR
from stakeline.operators.relational import lookup_join, top_per_key
from stakeline.operators.reports import FACT_GAMES, FACTS_WINDOW, highest_stake_first
from stakeline.operators.totals import event_period, totals_by
from stakeline.session import checkpointed

_SUM_COLUMNS = ("bets", "stake", "odds_sum")


def get_point_in_time_facts(
    requests: DataFrame, bets: DataFrame, k: int = FACT_GAMES
) -> DataFrame:
    """Return the top ``k`` games by stake in the six hours before each question's minute."""
    request_times = requests.where("question != ''").select(
        "request_id", F.date_trunc("minute", "asked_ts").alias("facts_ts")
    )
    # Each collected set holds at most 60 timestamps, one per minute of the hour.
    requests_by_hour = request_times.groupBy(
        F.date_trunc("hour", "facts_ts").alias("asked_hour")
    )
    window_ends = checkpointed(
        requests_by_hour.agg(F.collect_set("facts_ts").alias("moments"))
    )
    minute_totals = checkpointed(_aggregate_by_game_minute(bets, window_ends))

    partials = _build_window_partials(
        minute_totals, _find_candidate_games(minute_totals, window_ends, k)
    )
    minute = F.col("minute")
    facts_ts = F.col("facts_ts")
    window_totals = (
        lookup_join(partials, window_ends, "asked_hour", "inner")
        .withColumn("facts_ts", F.explode("moments"))
        .where((minute >= facts_ts - FACTS_WINDOW) & (minute < facts_ts))
        .groupBy("facts_ts", "game_id")
        .agg(*_sum_exprs())
    )
    ranked_games = top_per_key(window_totals, ["facts_ts"], highest_stake_first(), k)
    return lookup_join(request_times, ranked_games, "facts_ts", "inner").selectExpr(
        "request_id",
        "place",
        "facts_ts",
        "game_id",
        "bets",
        "stake",
        "odds_sum / bets AS avg_odds",
    )


def _sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _aggregate_by_game_minute(bets: DataFrame, window_ends: DataFrame) -> DataFrame:
    """Aggregate bets by game and minute, from the start of the earliest window onwards."""
    first_hour = window_ends.select(F.unix_micros(F.min("asked_hour"))).first()[0] or 0
    recent_bets = times.filter_recent(bets, FACTS_WINDOW, times.from_micros(first_hour))
    minute_totals = totals_by(recent_bets, event_period("minute", "minute"), "game_id")
    return minute_totals.select(
        F.date_trunc("hour", "minute").alias("hour"), "minute", "game_id", *_SUM_COLUMNS
    )


def _find_candidate_games(
    minute_totals: DataFrame, window_ends: DataFrame, k: int
) -> DataFrame:
    """Return each request hour's top-``k`` candidate games, with totals for the shared hours."""
    hour = F.col("hour")
    asked_hour = F.col("asked_hour")
    stake = F.col("stake")
    hourly_totals = minute_totals.groupBy("hour", "game_id").agg(
        *_sum_exprs(),
        F.sum(F.least(stake, F.lit(0))).alias("losses"),
        F.sum(F.greatest(stake, F.lit(0))).alias("gains"),
    )
    end_hours = F.explode(F.sequence(hour, hour + FACTS_WINDOW, F.lit(HOUR)))
    window_hours = hourly_totals.withColumn("asked_hour", end_hours).join(
        window_ends, "asked_hour", "left_semi"
    )
    is_shared_hour = (hour < asked_hour) & (hour > asked_hour - FACTS_WINDOW)
    bounds = checkpointed(
        window_hours.groupBy("asked_hour", "game_id").agg(
            *(
                F.sum(F.when(is_shared_hour, F.col(name))).alias(name)
                for name in _SUM_COLUMNS
            ),
            F.sum(F.when(is_shared_hour, stake).otherwise(F.col("losses"))).alias(
                "at_least"
            ),
            F.sum(F.when(is_shared_hour, stake).otherwise(F.col("gains"))).alias(
                "at_most"
            ),
        )
    )
    # Games with bets in the shared hours appear in every window, so their k-th highest lower bound
    # is a safe pruning threshold.
    top_bounds = top_per_key(
        bounds.where("bets IS NOT NULL"), ["asked_hour"], [F.desc("at_least")], k
    )
    thresholds = top_bounds.where(F.col("place") == k).select(
        "asked_hour", F.col("at_least").alias("bar")
    )
    return lookup_join(bounds, thresholds, "asked_hour", "left").where(
        "bar IS NULL OR at_most >= bar"
    )


def _build_window_partials(
    minute_totals: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return candidates' minute totals in boundary hours, with shared hours as a single minute."""
    asked_hour = F.col("asked_hour")
    boundary_hours = F.explode(F.array(asked_hour - FACTS_WINDOW, asked_hour)).alias(
        "hour"
    )
    boundary_keys = candidates.select("asked_hour", "game_id", boundary_hours)
    boundary_totals = minute_totals.join(boundary_keys, ["hour", "game_id"]).drop(
        "hour"
    )
    shared_totals = candidates.where("bets IS NOT NULL").select(
        "asked_hour", "game_id", (asked_hour - HOUR).alias("minute"), *_SUM_COLUMNS
    )
    return boundary_totals.unionByName(shared_totals)
