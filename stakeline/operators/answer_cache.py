"""Answer cache keys, lookups, hit rate metrics and staleness checks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions import json_values
from stakeline.functions.vectors import is_valid_embedding
from stakeline.operators import neighbours, reports
from stakeline.operators.cells import build_exact_search_index
from stakeline.operators.relational import (
    first_per_key,
    lookup_join,
    prefilter_by_keys,
    top_rows,
)
from stakeline.schemas import MONEY
from stakeline.session import checkpointed

# The service truncates questions to this many code points; the cache key uses the truncated text.
QUESTION_LIMIT = 2000
NEAR_MISS_DISTANCE = 0.05

CONTEXT_FIELDS = {"content": "string", "source": "string", "distance": "double"}
FACT_FIELDS = {
    "game_id": "string",
    "bets": "bigint",
    "stake": MONEY,
    "avg_odds": "double",
}

_REQUEST_ORDER = ("asked_ts", "request_id")
_TIE_BREAK = ("answer", "context_json", "facts_json", "question")


def with_question_hash(requests: DataFrame) -> DataFrame:
    """Keep requests that have a question, truncate it to ``QUESTION_LIMIT`` and add ``q_hash``."""
    question = F.substring("question", 1, QUESTION_LIMIT)
    valid_requests = requests.where("question != ''")
    return valid_requests.withColumns(
        {"question": question, "q_hash": F.sha2(question, 256)}
    )


def filter_missing_questions(requests: DataFrame) -> DataFrame:
    """Return the requests ``with_question_hash`` drops. Whitespace-only questions are valid."""
    return requests.where("question IS NULL OR question = ''")


def prefilter_cache(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Filter the cache to the entries for ``requests``. Large batches may retain extra entries."""
    return prefilter_by_keys(cache, with_question_hash(requests), ["q_hash"])


def served_entries(cache: DataFrame) -> DataFrame:
    """Return the entry served for each hash: the latest, treating null timestamps as oldest."""
    order = F.desc_nulls_last("created_ts"), *map(F.asc_nulls_last, _TIE_BREAK)
    return first_per_key(cache, ["q_hash"], order)


def get_cached_answers(cache: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the served entry for each requested ``q_hash``, with ``context`` and ``facts`` parsed.

    Malformed JSON yields a null array, but the answer is still returned.
    """
    hits = served_entries(cache).join(
        _distinct_hashes(questions), "q_hash", "left_semi"
    )
    return hits.selectExpr(
        "q_hash",
        "answer",
        "created_ts",
        f"{json_values.parse_struct_array('context_json', CONTEXT_FIELDS)} AS context",
        f"{json_values.parse_struct_array('facts_json', FACT_FIELDS)} AS facts",
    )


def lookup(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Left-join each question to its cached answer. Entries never expire."""
    questions = with_question_hash(requests).select("request_id", "q_hash")
    answers = get_cached_answers(cache, questions).withColumn("hit", F.lit(True))
    return lookup_join(questions, answers, "q_hash", "left").selectExpr(
        "request_id",
        "q_hash",
        "hit IS NOT NULL AS hit",
        "answer",
        "created_ts",
        "context",
        "facts",
    )


def get_first_cache_misses(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the requests that need a model call: the first for each uncached ``q_hash``."""
    first_requests = first_per_key(
        with_question_hash(requests), ["q_hash"], _REQUEST_ORDER
    )
    return first_requests.join(_distinct_hashes(cache), "q_hash", "left_anti")


def summarize_cache_misses(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each distinct uncached question, its request count and first request id and time."""
    grouped = with_question_hash(requests).groupBy("q_hash", "question")
    questions = grouped.agg(
        F.count("*").alias("requests"),
        F.min_by("request_id", F.struct(*_REQUEST_ORDER)).alias("first_request_id"),
        F.min("asked_ts").alias("first_asked_ts"),
    )
    return questions.join(_distinct_hashes(cache), "q_hash", "left_anti")


def compute_hit_rates(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Compute the hit rate and the rejected, cached and generated counts per day and front end."""
    group_exprs = "to_date(asked_ts) AS asked_date", "front_end"
    events = requests.selectExpr(
        *group_exprs, "if(question != '', 'asked', 'rejected') AS event"
    ).union(
        get_first_cache_misses(requests, cache).selectExpr(
            *group_exprs, "'generated' AS event"
        )
    )
    event_types = "asked", "rejected", "generated"
    counts = events.groupBy("asked_date", "front_end").agg(
        *(
            F.count_if(F.col("event") == event_type).alias(event_type)
            for event_type in event_types
        )
    )
    return counts.selectExpr(
        "asked_date",
        "front_end",
        "asked + rejected AS requests",
        "rejected",
        "asked - generated AS cached",
        "generated",
        "try_divide(asked - generated, asked) AS hit_rate",
    )


def find_stale_entries(cache: DataFrame, documents: DataFrame) -> DataFrame:
    """Find the hashes whose served answer cites a document that was later updated or deleted."""
    sources_expr = f"""array_distinct(transform({json_values.parse_object_array("context_json", ["source"])},
        item -> {json_values.cast_strict("item.source", "string")}))"""
    citations = served_entries(cache).selectExpr(
        "q_hash", "created_ts", f"explode({sources_expr}) AS source_uri"
    )
    stale_citations = (
        citations.where("source_uri IS NOT NULL")
        .join(documents.select("source_uri", "updated_ts"), "source_uri", "left")
        .where("updated_ts IS NULL OR updated_ts > created_ts")
    )
    # The collected lists are bounded in size: each holds the sources of a single cache entry.
    source = F.col("source_uri")
    is_removed = F.col("updated_ts").isNull()
    return stale_citations.groupBy("q_hash", "created_ts").agg(
        F.sort_array(F.collect_list(F.when(is_removed, source))).alias(
            "removed_sources"
        ),
        F.sort_array(F.collect_list(F.when(~is_removed, source))).alias(
            "changed_sources"
        ),
    )


def compute_facts_drift(
    cache: DataFrame, bets: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Compare each fact in a served answer with the game's current stake and top-game status."""
    games = checkpointed(
        reports.aggregate_recent_games(bets, now).select("game_id", "stake")
    )
    top_games = top_rows(games, reports.highest_stake_first(), reports.FACT_GAMES).drop(
        "stake"
    )
    current_facts = games.join(F.broadcast(top_games), "game_id", "left").selectExpr(
        "game_id", "stake AS current_stake", "place IS NOT NULL AS still_top"
    )
    facts_expr = json_values.parse_struct_array("facts_json", FACT_FIELDS)
    cached_facts = (
        served_entries(cache)
        .selectExpr("q_hash", f"posexplode({facts_expr}) AS (position, fact)")
        .selectExpr(
            "q_hash",
            "position + 1 AS place",
            "fact.game_id",
            "fact.stake AS cached_stake",
        )
    )
    return lookup_join(cached_facts, current_facts, "game_id", "left").selectExpr(
        "q_hash",
        "place",
        "game_id",
        "cached_stake",
        "coalesce(current_stake, 0) AS current_stake",
        "coalesce(still_top, false) AS still_top",
    )


def find_near_misses(
    requests: DataFrame, cache: DataFrame, max_distance: float = NEAR_MISS_DISTANCE
) -> DataFrame:
    """Match uncached questions by embedding to the nearest cached one within ``max_distance``."""
    first_requests = first_per_key(
        with_question_hash(requests).where(is_valid_embedding()),
        ["q_hash"],
        _REQUEST_ORDER,
    )
    cached_hashes = _distinct_hashes(cache).withColumn("is_cached", F.lit(True))
    questions = checkpointed(
        first_requests.select("q_hash", "embedding").join(
            cached_hashes, "q_hash", "left"
        )
    )
    matches = neighbours.exact_top_k(
        questions.where("is_cached IS NULL").selectExpr(
            "q_hash AS query_id", "embedding"
        ),
        build_exact_search_index(
            questions.where("is_cached").selectExpr("q_hash AS item_id", "embedding")
        ),
        k=1,
        max_distance=max_distance,
    )
    return matches.selectExpr(
        "query_id AS q_hash", "item_id AS cached_hash", "distance"
    )


def _distinct_hashes(df: DataFrame) -> DataFrame:
    return df.select("q_hash").distinct()
