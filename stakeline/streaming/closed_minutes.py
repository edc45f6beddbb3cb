"""Final totals per minute and game, published once after a grace period and never updated."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stakeline.functions import times
from stakeline.operators.totals import event_period, totals_by
from stakeline.schemas import BETS, TableSpec
from stakeline.sources.folder import Folder
from stakeline.sources.streams import BATCH_BYTES
from stakeline.sources.tables import Table, IdempotencyKey
from stakeline.streaming.batches import start_batches, start_stateful
from stakeline.streaming.ordering import read_in_order
from stakeline.streaming.serving import GAME_MINUTES, merge_totals

GRACE_PERIOD = timedelta(minutes=10)
QUARANTINED_BETS = TableSpec({**BETS.columns, "reason": "string"})

_WINDOW_CLOSE_DELAY = timedelta(minutes=1) + GRACE_PERIOD
_CLOCK = "clock"


def watermarked_minutes(
    bets: DataFrame, window_duration: str = "1 minute", watermark: str = "10 minutes"
) -> DataFrame:
    """Aggregate per-game totals in watermarked tumbling windows, for any append-mode sink.

    A single future-dated event advances the event-time watermark and makes Spark drop subsequent
    rows, so filter the stream first, as ``start_watermarked_minutes`` does.
    """
    watermarked_bets = bets.withWatermark("event_ts", watermark)
    window_totals = totals_by(
        watermarked_bets, F.window("event_ts", window_duration), "game_id"
    )
    return window_totals.selectExpr("window.start AS minute", "* EXCEPT (window)")


def start_watermarked_minutes(
    spark: SparkSession,
    landing: str,
    target: str,
    quarantine: str,
    state: str,
    now: datetime | None = None,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append the output of ``watermarked_minutes`` to the ``target`` table as windows close.

    Rows that would wrongly advance the watermark, or fall behind it, go to the ``quarantine`` table
    with ``reason`` set to 'early' (event time after their arrival or after ``now``) or 'late', so
    Spark never silently drops a row.
    """
    target_table = Table.create(spark, target, GAME_MINUTES)
    quarantine_table = Table.create(spark, quarantine, QUARANTINED_BETS)
    # The max event time emitted so far, stored per backlog batch. Like a watermark, it starts at 0.
    high_water_marks = Folder(spark, f"{state}/fronts")

    def quarantine_early_and_late(backlog: DataFrame, key: IdempotencyKey) -> DataFrame:
        high_water_mark = (
            int(high_water_marks.read_text(str(key.number - 1)))
            if key.number
            else times.to_micros(GRACE_PERIOD)
        )
        close_ts = F.date_trunc("minute", "event_ts") + _WINDOW_CLOSE_DELAY
        is_early = F.col("event_ts") > F.least(
            times.arrival_time(), times.timestamp_literal(now)
        )
        is_late = (times.arrival_time() >= close_ts) | (
            F.unix_micros(close_ts) <= high_water_mark
        )
        flagged_bets = backlog.withColumn(
            "reason", F.when(is_early, "early").when(is_late, "late")
        )
        quarantine_table.append(flagged_bets.where("reason IS NOT NULL"), key)
        valid_bets = flagged_bets.where("reason IS NULL").drop("reason")
        next_mark_df = valid_bets.select(
            F.greatest(F.unix_micros(F.max("event_ts")), F.lit(high_water_mark))
        )
        high_water_marks.write_bytes(
            str(key.number), str(next_mark_df.first()[0]).encode()
        )
        return valid_bets

    bets = read_in_order(
        spark,
        landing,
        BETS,
        [times.arrival_time()],
        state,
        every,
        batch_bytes,
        quarantine_early_and_late,
    )
    return start_stateful(
        watermarked_minutes(bets), state, target_table, target_table.append, every
    )


@dataclass(frozen=True)
class ClosedMinutes:
    """Publishes each minute's totals once the ingestion clock passes the end of its grace period.

    The clock is the latest ``load_ts`` seen, capped at the current time, so a future-dated event
    cannot close a window early.

    Attributes:
        published: append-only table of totals for closed windows.
        late: rows that arrived after their window had closed.
        pending: totals for windows that are still open. This is the job's only state.
    """

    published: Table
    late: Table
    pending: Table

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Self:
        return cls(
            Table.create(spark, f"{root}/published", GAME_MINUTES),
            Table.create(spark, f"{root}/late", TableSpec(BETS.columns)),
            Table.create(spark, f"{root}/pending", TableSpec(GAME_MINUTES.columns)),
        )

    def start(
        self,
        landing: str,
        state: str,
        now: datetime | None = None,
        every: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Stream bets from ``landing`` in arrival order, with the clock capped at ``now``."""
        spark = self.published.spark
        bets = read_in_order(
            spark, landing, BETS, [times.arrival_time()], state, every, batch_bytes
        )

        def process_batch(batch: DataFrame, key: IdempotencyKey) -> None:
            self._admit(batch, key)
            max_load_micros = batch.select(F.unix_micros(F.max("load_ts"))).first()[0]
            if max_load_micros is not None:
                self._close_by(
                    min(max_load_micros, times.to_micros(times.instant(now)))
                )

        return start_batches(bets, state, process_batch, every)

    def close(self, now: datetime | None = None) -> None:
        """Publish windows closed as of ``now``. Call after the stream has caught up and stopped."""
        self._close_by(times.to_micros(times.instant(now)))

    def _admit(self, batch: DataFrame, key: IdempotencyKey) -> None:
        close_ts = F.date_trunc("minute", "event_ts") + _WINDOW_CLOSE_DELAY
        is_on_time = (times.arrival_time() < close_ts) & self._still_open(close_ts)
        self.late.append(batch.where(~is_on_time), key)
        minute_totals = totals_by(
            batch.where(is_on_time), event_period("minute", "minute"), "game_id"
        )
        merge_totals(self.pending, minute_totals, key)

    def _close_by(self, clock_micros: int) -> None:
        # The clock is committed atomically with the windows it closes, so none is published twice
        # even if the job stops before they are removed from the pending table.
        close_ts = F.col("minute") + _WINDOW_CLOSE_DELAY
        due_totals = self.pending.read().where(F.unix_micros(close_ts) <= clock_micros)
        self.published.append(
            due_totals.where(self._still_open(close_ts)),
            IdempotencyKey(_CLOCK, clock_micros),
        )
        self.pending.rewrite(
            lambda minute_totals: minute_totals.where(self._still_open(close_ts))
        )

    def _still_open(self, close_ts: Column) -> Column:
        clock_micros = self.published.last_applied(_CLOCK)
        return (
            F.lit(True) if clock_micros < 0 else F.unix_micros(close_ts) > clock_micros
        )
