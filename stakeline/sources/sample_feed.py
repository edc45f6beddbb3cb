"""Generate synthetic bet messages for deployment smoke tests and load tests."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.functions import times
from stakeline.session import configure

DEFAULT_RATE = 5

# Values and ranges to sample bet fields from. Statuses are weighted by their shares.
SPORTS = ("football", "basketball", "tennis", "esports")
COUNTRIES = ("PL", "DE", "UK", "ES", "IT", "FR", "SE", "NO", "DK", "NL")
CHANNELS = ("web", "mobile")
STATUS_SHARES = {"placed": 0.85, "settled": 0.10, "void": 0.05}
USER_ID_RANGE = (1000, 9999)
GAME_ID_RANGE = (100000, 999999)
STAKE_RANGE = (1.0, 200.0)
ODDS_RANGE = (1.2, 12.0)


def sample_deliveries(
    spark: SparkSession,
    count: int,
    rate: int = DEFAULT_RATE,
    now: datetime | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` deliveries at ``rate`` per second, ending at ``now``."""
    age_micros = F.floor((count - 1 - F.col("id")) * 1_000_000 / max(rate, 1))
    sent_ts = F.timestamp_micros(times.to_micros(times.instant(now)) - age_micros)
    return _generate_deliveries(
        configure(spark).range(count).withColumn("sent_ts", sent_ts), seed
    )


def sample_delivery_stream(
    spark: SparkSession, rate: int = DEFAULT_RATE, seed: int = 0
) -> DataFrame:
    """Generate an unbounded stream of ``rate`` deliveries per second."""
    rate_df = (
        configure(spark).readStream.format("rate").load(rowsPerSecond=max(rate, 1))
    )
    return _generate_deliveries(
        rate_df.selectExpr("value AS id", "timestamp AS sent_ts"), seed
    )


def _generate_deliveries(df: DataFrame, seed: int) -> DataFrame:
    row_hash = F.xxhash64(F.lit(seed), "id", "sent_ts")
    return df.select(
        row_hash.alias("delivery_id"),
        row_hash.alias("message_id"),
        F.col("sent_ts").alias("publish_ts"),
        F.col("sent_ts").alias("received_ts"),
        F.to_json(_generate_bet(seed)).cast("binary").alias("payload"),
    )


def _generate_bet(seed: int) -> Column:
    """Build a bet from hashes of the seed, row and field, so task retries are deterministic."""

    def uniform(field: str) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", F.lit(field)), 11)
            / 2**53
        )

    def sample_id(field: str, low: int, high: int) -> Column:
        return F.concat_ws(
            "_", F.lit(field), low + F.floor(uniform(field) * (high - low + 1))
        )

    def sample_float(field: str, low: float, high: float) -> Column:
        return F.round(low + uniform(field) * (high - low), 2).alias(field)

    def sample_category(field: str, values: Sequence[str]) -> Column:
        return F.lit(list(values))[F.floor(uniform(field) * len(values))].alias(field)

    digest = F.md5(F.concat_ws(":", F.lit(seed), "id", F.unix_micros("sent_ts")))
    uuid = F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
    statuses = [
        name for name, share in STATUS_SHARES.items() for _ in range(round(share * 100))
    ]
    return F.struct(
        F.col("sent_ts").cast("decimal(18,6)").alias("event_ts"),
        uuid.alias("bet_id"),
        sample_id("user", *USER_ID_RANGE).alias("user_id"),
        sample_id("game", *GAME_ID_RANGE).alias("game_id"),
        sample_category("sport", SPORTS),
        sample_category("country", COUNTRIES),
        sample_category("channel", CHANNELS),
        sample_float("stake_amount", *STAKE_RANGE),
        sample_float("odds", *ODDS_RANGE),
        sample_category("status", statuses),
    )
