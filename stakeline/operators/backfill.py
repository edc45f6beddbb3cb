"""Backfill from newline-delimited JSON: validation, all-or-nothing loads and restated totals.

Unlike the feed, a backfill is loaded as is: no values are defaulted or derived.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.operators import validation
from stakeline.operators.relational import (
    with_optimizer_barrier,
    first_per_key,
    lookup_join,
    prefilter_by_keys,
    spread,
)
from stakeline.schemas import BET_COLUMNS

_FILE_LINE_ORDER = ("file_path", "line_no")


def assign_loads_by_folder(lines: DataFrame) -> DataFrame:
    """Keep the lines from '.json' files and add each file's parent folder as ``load``."""
    return lines.where("endswith(file_path, '.json')").selectExpr(
        "*", r"regexp_extract(file_path, r'(?s)\A(.*)/') AS load"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines, adding the 13 bet columns and an error ``reason`` (null if valid)."""
    non_blank = spread(lines.where(r"line_text RLIKE r'\S'"))
    parsed_lines = validation.conform_to_schema(non_blank, "line_text")
    return with_optimizer_barrier(
        parsed_lines.select(*lines.columns, *BET_COLUMNS, "reason")
    )


def summarize_loads(parsed_lines: DataFrame) -> DataFrame:
    """Return total and invalid line counts per load, with one invalid file and its error reason."""
    sample_error = F.min(
        F.when(F.col("reason").isNotNull(), F.struct("file_path", "reason"))
    )
    return parsed_lines.groupBy("load").agg(
        F.count("*").alias("lines"),
        F.count("reason").alias("faulty_lines"),
        sample_error["file_path"].alias("faulty_file"),
        sample_error["reason"].alias("reason"),
    )


def filter_valid_loads(parsed_lines: DataFrame) -> DataFrame:
    """Return the rows of loads with no invalid lines. Scans ``parsed_lines`` twice."""
    rejected_loads = parsed_lines.where("reason IS NOT NULL").select("load").distinct()
    return lookup_join(parsed_lines, rejected_loads, "load", "left_anti").drop(
        "load", "reason"
    )


def find_new_rows(candidates: DataFrame, bets: DataFrame) -> DataFrame:
    """Return the candidates not yet in the landing table, keeping the first by file and line.

    The deduplication key is ``ingest_id``, or ``bet_id`` and ``event_ts`` when it is null.
    """

    def deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
        existing_keys = prefilter_by_keys(bets.select(*keys), df, keys).distinct()
        return first_per_key(df, keys, _FILE_LINE_ORDER).join(
            existing_keys, keys, "left_anti"
        )

    new_with_id = deduplicate(candidates.where("ingest_id IS NOT NULL"), ["ingest_id"])
    new_without_id = deduplicate(
        candidates.where("ingest_id IS NULL"), ["bet_id", "event_ts"]
    )
    return new_with_id.unionByName(new_without_id).select(
        "file_path", "line_no", *BET_COLUMNS
    )


def compute_restated_totals(appended: DataFrame, bets: DataFrame) -> DataFrame:
    """Compute the affected daily totals per country, before and after appending the rows.

    ``already_landed`` counts the appended rows whose idempotency key is already in the table. Only
    dates with appended rows are aggregated.
    """
    landed_keys = prefilter_by_keys(bets.select("ingest_id"), appended, ["ingest_id"])
    existing_keys = landed_keys.distinct().withColumn("known", F.lit(True))
    columns = "to_date(event_ts) AS event_date", "country", "stake_amount"
    flagged = lookup_join(appended, existing_keys, "ingest_id", "left")
    affected_dates = [
        day for (day,) in appended.select(F.to_date("event_ts")).distinct().collect()
    ]
    event_date = (
        F.col("event_date") if "event_date" in bets.columns else F.to_date("event_ts")
    )
    combined = flagged.selectExpr(*columns, "true AS added", "known").unionByName(
        bets.where(event_date.isin(affected_dates)).selectExpr(
            *columns, "false AS added", "false AS known"
        )
    )
    totals = combined.groupBy("event_date", "country").agg(
        F.count_if(~F.col("added")).alias("bets_before"),
        F.sum(F.when(F.col("added"), 0).otherwise(F.col("stake_amount"))).alias(
            "stake_before"
        ),
        F.count("*").alias("bets_after"),
        F.sum("stake_amount").alias("stake_after"),
        F.count_if("known").alias("already_landed"),
    )
    return totals.where("bets_after > bets_before")
