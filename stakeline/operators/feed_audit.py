"""Message feed audits: payload profiling, ingest enrichments and rejects, and reconciliation."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions import json_values, times
from stakeline.operators import ingest, validation
from stakeline.operators.relational import with_optimizer_barrier, spread
from stakeline.schemas import BET_COLUMNS

# The broker redelivers a message if it has not been acknowledged within this time.
ACK_DEADLINE = timedelta(seconds=20)
# Typical key retention period for deduplication with bounded state.
DEDUPE_WINDOW = timedelta(minutes=10)

# Excludes timestamps and the idempotency key, which ingest may regenerate on each delivery.
COMPARED_COLUMNS = ("bet_id", "user_id", "game_id", "stake_amount", "odds", "status")


def count_enrichments(deliveries: DataFrame) -> DataFrame:
    """Return the count and total stake of accepted bets affected, per day and enrichment rule."""
    accepted = ingest.accepted(
        ingest.validate_and_enrich(
            deliveries.select("received_ts", "payload"), audit=True
        )
    )
    received_date = F.to_date("received_ts").alias("received_date")
    rule_combinations = accepted.groupBy(received_date, *ingest.ENRICHMENT_RULES).agg(
        F.count("*").alias("bets"), F.sum("stake_amount").alias("stake")
    )
    rules = rule_combinations.unpivot(
        ["received_date", "bets", "stake"], None, "rule", "applies"
    )
    return rules.groupBy("received_date", "rule").agg(
        F.sum("bets").alias("accepted"),
        F.sum(F.when(F.col("applies"), F.col("bets")).otherwise(0)).alias("affected"),
        F.sum(F.when(F.col("applies"), F.col("stake")).otherwise(0)).alias(
            "affected_stake"
        ),
    )


def summarize_reject_causes(deliveries: DataFrame) -> DataFrame:
    """Count rejected deliveries by reason and field, with first and last seen timestamps.

    A delivery is counted once per invalid field. ``field`` is null if it is not a JSON object.
    """
    validated = ingest.validate_and_enrich(
        deliveries.select("delivery_id", "received_ts", "payload"), audit=True
    )
    rejects = validated.where("reason IS NOT NULL")
    causes = rejects.withColumn("field", F.explode_outer("faulty_keys"))
    return causes.groupBy("reason", "field").agg(
        F.count("*").alias("deliveries"),
        F.min("received_ts").alias("first_seen"),
        F.max("received_ts").alias("last_seen"),
        F.min("delivery_id").alias("example_delivery_id"),
    )


def summarize_redeliveries(
    deliveries: DataFrame, dedupe_window: timedelta = DEDUPE_WINDOW
) -> DataFrame:
    """Summarize redelivery counts and delays by hour of first delivery.

    ``outlasting`` counts messages redelivered more than ``dedupe_window`` after their first
    delivery. Deduplication that expires its state after that time may miss them.
    """
    span = times.micros_between(F.min("received_ts"), F.max("received_ts"))
    messages = deliveries.groupBy("message_id").agg(
        F.date_trunc("hour", F.min("received_ts")).alias("received_hour"),
        (F.count("*") - 1).alias("repeats"),
        span.alias("span"),
    )
    return messages.groupBy("received_hour").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("repeats") > 0).alias("redelivered"),
        F.sum("repeats").alias("surplus_deliveries"),
        F.count_if(F.col("span") > times.to_micros(dedupe_window)).alias("outlasting"),
        F.max("span").alias("max_span_micros"),
    )


def profile_fields(deliveries: DataFrame) -> DataFrame:
    """Count deliveries by top-level key and JSON type, with first and last seen timestamps."""
    payloads = spread(deliveries.select("received_ts", "payload"))
    objects = with_optimizer_barrier(
        validation.parse_json_objects(payloads, "payload")
    ).where("reason IS NULL")
    fields = objects.withColumn("key", F.explode(F.array_distinct("keys"))).selectExpr(
        "received_ts",
        f"{json_values.decode_string('key')} AS field",
        f"{json_values.json_type(validation.value_token_sql('key'))} AS json_type",
    )
    return fields.groupBy("field", "json_type").agg(
        F.col("field").isin(*BET_COLUMNS).alias("in_schema"),
        F.count("*").alias("deliveries"),
        F.min("received_ts").alias("first_seen"),
        F.max("received_ts").alias("last_seen"),
    )


def reconcile(deliveries: DataFrame, bets: DataFrame) -> DataFrame:
    """Classify each bet in the feed as landed, missing, or landed with different values.

    The two sides are unioned and aggregated rather than joined, to avoid fan-out on duplicate bets.
    """
    sent = ingest.accepted(
        ingest.validate_and_enrich(deliveries.select("received_ts", "payload"))
    )
    combined = sent.selectExpr(*COMPARED_COLUMNS, "true AS sent").unionByName(
        bets.where("bet_id IS NOT NULL").selectExpr(*COMPARED_COLUMNS, "false AS sent")
    )
    versions = combined.groupBy(*COMPARED_COLUMNS).agg(
        F.count_if("sent").alias("deliveries"),
        F.count_if(~F.col("sent")).alias("landed_rows"),
    )
    verdict = (
        F.when(F.sum("landed_rows") == 0, "missing")
        .when(F.min("landed_rows") > 0, "landed")
        .otherwise("differs")
    )
    per_bet = versions.groupBy("bet_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("landed_rows").alias("landed_rows"),
        verdict.alias("verdict"),
    )
    return per_bet.where("deliveries > 0")


def health_per_delivery(deliveries: DataFrame) -> DataFrame:
    """Return per-delivery health metrics for ``add_up_health`` to aggregate."""
    latency = times.micros_between("publish_ts", "received_ts")
    return ingest.validate_and_enrich(
        deliveries.select("publish_ts", "received_ts", "payload")
    ).select(
        F.date_trunc("minute", "received_ts").alias("minute"),
        F.lit(1).alias("deliveries"),
        F.col("reason").isNotNull().cast("int").alias("rejected"),
        (latency > times.to_micros(ACK_DEADLINE)).cast("int").alias("overdue"),
        latency.alias("max_wait_micros"),
    )


def add_up_health(counts: DataFrame) -> DataFrame:
    """Aggregate deliveries, rejects and latency per minute. The output can be re-aggregated."""
    return counts.groupBy("minute").agg(
        F.sum("deliveries").alias("deliveries"),
        (F.sum("deliveries") - F.sum("rejected")).alias("accepted"),
        F.sum("rejected").alias("rejected"),
        (F.sum("rejected") / F.sum("deliveries")).alias("reject_rate"),
        F.sum("overdue").alias("overdue"),
        F.max("max_wait_micros").alias("max_wait_micros"),
    )
