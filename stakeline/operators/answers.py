"""Batch question answering: context retrieval, prompt construction and response assembly."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.functions import text, times
from stakeline.operators import answer_cache, reports, retrieval
from stakeline.operators.answer_cache import CONTEXT_FIELDS, FACT_FIELDS
from stakeline.operators.cells import CellIndex
from stakeline.operators.prompts import MAX_SENTENCES, PromptTemplate
from stakeline.operators.relational import lookup_join
from stakeline.schemas import TableSpec

CONTEXT_TYPE = f"array<struct<{TableSpec(CONTEXT_FIELDS).ddl}>>"
FACTS_TYPE = f"array<struct<{TableSpec(FACT_FIELDS).ddl}>>"

# The question and prompt are populated only for the request that triggered the model call.
RESPONSES = TableSpec(
    {
        "request_id": "bigint",
        "q_hash": "string",
        "error": "string",
        "cached": "boolean",
        "answer": "string",
        "context": CONTEXT_TYPE,
        "facts": FACTS_TYPE,
        "question": "string",
        "prompt": "string",
    }
)

# The error for a request without a question, and the separator between an answer and its citations.
MISSING_QUESTION = "Missing question"
SOURCES_HEADING = "\n\nSources:\n"

_KEEP_NULLS = {"ignoreNullFields": "false"}


def with_context(
    requests: DataFrame,
    passages: DataFrame,
    k: int = retrieval.PASSAGES_PER_QUESTION,
    index: CellIndex | None = None,
) -> DataFrame:
    """Add each request's nearest passages, nearest first, as ``context`` and ``chunk_ids``.

    Both arrays are empty for a request without a valid embedding.
    """
    matches = retrieval.top_k_batch(requests, passages, k, index)
    passage = F.struct("content", F.col("source_uri").alias("source"), "distance")
    ranked_passage = F.struct("place", "chunk_id", passage.alias("passage"))
    ranked = matches.groupBy("request_id").agg(
        F.sort_array(F.collect_list(ranked_passage)).alias("ranked")
    )
    return requests.join(ranked, "request_id", "left").selectExpr(
        "* EXCEPT (ranked)",
        "coalesce(ranked.chunk_id, array()) AS chunk_ids",
        "coalesce(ranked.passage, array()) AS context",
    )


def with_facts(
    requests: DataFrame, bets: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Add the same ranked list of current top games to every request as ``facts``."""
    ranked_fact = F.struct("place", F.struct(*FACT_FIELDS).alias("fact"))
    facts = reports.top_games(bets, now).select(
        F.sort_array(F.collect_list(ranked_fact))["fact"]
    )
    return requests.withColumn("facts", facts.scalar())


def with_prompt(requests: DataFrame, template: PromptTemplate) -> DataFrame:
    """Add the ``prompt`` to requests that already have ``context`` and ``facts`` columns."""
    entries = F.transform(
        "context",
        lambda passage, i: F.concat_ws(
            "\n", _format_citation(passage, i), passage.content
        ),
    )
    passages = F.array_join(entries, "\n\n")
    facts = F.to_json("facts", _KEEP_NULLS)
    prompt = template.fill(question=F.col("question"), context=passages, facts=facts)
    return requests.withColumn("prompt", prompt)


def with_answer(replies: DataFrame, max_sentences: int = MAX_SENTENCES) -> DataFrame:
    """Add the final ``answer`` to rows with a raw ``reply`` and a ``context``.

    The reply is truncated to ``max_sentences``, trimmed and followed by its numbered sources.
    ``shortened`` is true if anything other than whitespace was removed.
    """
    reply = F.coalesce("reply", F.lit(""))
    truncated = text.first_sentences(reply, max_sentences)
    sources = F.array_join(F.transform("context", _format_citation), "\n")
    answer = F.concat(truncated, F.lit(SOURCES_HEADING), sources)
    return replies.withColumns(
        {"answer": answer, "shortened": truncated != text.trim_whitespace(reply)}
    )


def responses(requests: DataFrame, cache: DataFrame, generated: DataFrame) -> DataFrame:
    """Build one ``RESPONSES`` row per request, from the cache or the ``generated`` answers.

    Other requests for the same question reuse the generated answer and are marked as cached.
    """
    questions = answer_cache.with_question_hash(requests).select("request_id", "q_hash")
    answer_columns = "q_hash", "answer", "context", "facts"
    cached_answers = answer_cache.get_cached_answers(cache, questions).select(
        *answer_columns
    )
    answers = generated.selectExpr(
        *answer_columns, "request_id AS generated_for"
    ).unionByName(cached_answers, allowMissingColumns=True)
    matched = lookup_join(questions, answers, "q_hash", "inner")
    cache_misses = generated.selectExpr(
        "request_id", *answer_columns, "false AS cached", "question", "prompt"
    )
    cache_hits = matched.where("NOT request_id <=> generated_for").selectExpr(
        "request_id", *answer_columns, "true AS cached"
    )
    rejected = answer_cache.filter_missing_questions(requests).select(
        "request_id", F.lit(MISSING_QUESTION).alias("error")
    )
    return (
        cache_misses.unionByName(cache_hits, allowMissingColumns=True)
        .unionByName(rejected, allowMissingColumns=True)
        .select(*RESPONSES.columns)
    )


def build_cache_entries(
    responses_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Build cache entries from the newly generated ``RESPONSES`` rows."""
    return responses_df.where("NOT cached").select(
        "q_hash",
        "question",
        "answer",
        F.to_json("context", _KEEP_NULLS).alias("context_json"),
        F.to_json("facts", _KEEP_NULLS).alias("facts_json"),
        times.timestamp_literal(now).alias("created_ts"),
    )


def _format_citation(passage: Column, position: Column) -> Column:
    return F.format_string("[%s] %s", position + 1, passage.source)
