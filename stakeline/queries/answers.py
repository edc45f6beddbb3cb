"""Question answering and answer cache queries. Recorded replies are used in place of the LLM."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.functions.vectors import is_valid_embedding
from stakeline.operators import answer_cache, answers, embedders, indexing, past_facts
from stakeline.operators.prompts import MAX_SENTENCES, PromptTemplate
from stakeline.operators.retrieval import PASSAGES_PER_QUESTION
from stakeline.plans import answering, vector_index
from stakeline.queries.dataset import (
    AS_OF,
    NOW,
    location,
    stream,
    table,
    create_working_copy,
)
from stakeline.queries.reports import RECENT_FACTS_SQL
from stakeline.queries.retrieval import (
    DISTANCE_SQL,
    VECTOR_TOPK_BATCH_SQL,
    valid_embeddings_sql,
)
from stakeline.session import new_scratch_folder
from stakeline.sources.tables import read_table
from stakeline.streaming.answering import start_answering

_ASKED_SQL = """
asked AS (
    SELECT * REPLACE (left(question, 2000) AS question), sha256(left(question, 2000)) AS q_hash,
        q_hash NOT IN (SELECT q_hash FROM qa_cache) AS missed,
        row_number() OVER (PARTITION BY q_hash ORDER BY asked_ts, request_id) = 1 AS is_first
    FROM ask_requests
    WHERE question != ''
)"""

_SERVED_SQL = """
served AS (
    SELECT *, count(*) OVER (PARTITION BY q_hash) AS versions
    FROM qa_cache
    QUALIFY row_number() OVER (
        PARTITION BY q_hash
        ORDER BY created_ts DESC, answer, context_json, facts_json, question) = 1
)"""

_TEXT = "'VARCHAR'"
_WHOLE = "'BIGINT', 'UBIGINT'"
_NUMBER = "'BIGINT', 'UBIGINT', 'DOUBLE'"


def _elements_sql(json_expr: str) -> str:
    return f"CASE WHEN try(json_type({json_expr})) = 'ARRAY' THEN json_extract({json_expr}, '$[*]') END"


def _records_sql(json_expr: str, **fields: tuple[str, str]) -> str:
    """Build SQL to parse a JSON array into structs, given each field's SQL and allowed JSON types."""
    type_mismatch = " OR ".join(
        f"json_type(e, '$.{name}') NOT IN ('NULL', {json_types})"
        for name, (_, json_types) in fields.items()
    )
    struct_fields = ", ".join(
        f"'{name}': (e ->> '$.{name}')::{sql_type}"
        for name, (sql_type, _) in fields.items()
    )
    elements = _elements_sql(json_expr)
    return f"""CASE WHEN [e FOR e IN {elements} IF json_type(e) != 'OBJECT' OR {type_mismatch}] = []
        THEN [{{{struct_fields}}} FOR e IN {elements}] END"""


_CONTEXT_SQL = _records_sql(
    "context_json",
    content=("TEXT", _TEXT),
    source=("TEXT", _TEXT),
    distance=("DOUBLE", _NUMBER),
)
_FACTS_SQL = _records_sql(
    "facts_json",
    game_id=("TEXT", _TEXT),
    bets=("BIGINT", _WHOLE),
    stake=("DECIMAL(38, 9)", _NUMBER),
    avg_odds=("DOUBLE", _NUMBER),
)


def _build_assistant(
    data_dir: str, template_file: str | None = None
) -> answering.Assistant:
    passages_path = location(data_dir, "docs_index")
    landing_path = location(data_dir, "live_bets")
    return answering.Assistant(
        passages_path, landing_path, PromptTemplate.load(template_file), now=AS_OF
    )


def _load_requests_and_cache(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "ask_requests"), table(spark, data_dir, "qa_cache")


def _materialize_prompts(
    spark: SparkSession, data_dir: str, template_file: str | None
) -> DataFrame:
    requests = table(spark, data_dir, "ask_requests")
    cache_path = location(data_dir, "qa_cache")
    assistant = _build_assistant(data_dir, template_file)
    return answering.write_prompts(
        requests, assistant, cache_path, new_scratch_folder(spark)
    ).read()


def _answer_all(
    spark: SparkSession, data_dir: str, assistant: answering.Assistant, cache: str
) -> DataFrame:
    requests = table(spark, data_dir, "ask_requests")
    responses = answering.answer_batch(
        requests, assistant, cache, new_scratch_folder(spark)
    )
    outcome = "CASE WHEN cached THEN 'cached' WHEN NOT cached THEN 'generated' ELSE 'rejected' END"
    return responses.selectExpr("*", f"{outcome} AS outcome")


def finish_answers(
    spark: SparkSession, data_dir: str, max_sentences: int = MAX_SENTENCES
) -> DataFrame:
    """Truncate each question's recorded reply to ``max_sentences`` and append its sources."""
    requests = table(spark, data_dir, "ask_requests").where("question != ''")
    replies = requests.selectExpr("request_id", "embedding", "model_reply AS reply")
    retrieved = answers.with_context(replies, table(spark, data_dir, "docs_index"))
    return answers.with_answer(retrieved, max_sentences).select(
        "request_id", "answer", "shortened"
    )


FINISH_ANSWERS_SQL = rf"""
WITH cited AS (
    SELECT request_id, string_agg('[' || place || '] ' || source_uri, e'\n' ORDER BY place) AS lines
    FROM ({VECTOR_TOPK_BATCH_SQL})
    GROUP BY ALL
), cut AS (
    SELECT request_id, coalesce(model_reply, '') AS reply,
        [n FOR n IN range(1, length(reply) + 1)
            IF regexp_matches(reply[n : n + 1], '^[.!?]([ \t\r\n]|$)')] AS sentence_ends,
        coalesce(sentence_ends[10], length(reply)) AS kept
    FROM ask_requests
    WHERE question != ''
)
SELECT request_id,
    trim(left(reply, kept), e' \t\r\n') || e'\n\nSources:\n' || coalesce(lines, '') AS answer,
    regexp_matches(substr(reply, kept + 1), '[^ \t\r\n]') AS shortened
FROM cut LEFT JOIN cited USING (request_id)
"""


def answer_questions(
    spark: SparkSession, data_dir: str, template_file: str | None = None
) -> DataFrame:
    """Answer all requests end to end, adding the new answers to a copy of the cache."""
    cache = create_working_copy(spark, data_dir, "qa_cache")
    responses = _answer_all(
        spark, data_dir, _build_assistant(data_dir, template_file), cache.path
    )
    return responses.select("request_id", "q_hash", "outcome", "answer")


ANSWER_QUESTIONS_SQL = f"""
WITH {_ASKED_SQL}, {_SERVED_SQL},
known AS (
    SELECT q_hash, answer FROM served
    UNION ALL
    SELECT q_hash, answer
    FROM asked JOIN ({FINISH_ANSWERS_SQL}) USING (request_id)
    WHERE missed AND is_first
)
SELECT request_id, q_hash,
    CASE WHEN q_hash IS NULL THEN 'rejected' WHEN missed AND is_first THEN 'generated'
        ELSE 'cached' END AS outcome,
    answer
FROM ask_requests LEFT JOIN asked USING (request_id) LEFT JOIN known USING (q_hash)
"""


def ask_question(
    spark: SparkSession, data_dir: str, k: int = PASSAGES_PER_QUESTION
) -> DataFrame:
    """Submit an empty question, then the latest uncached question twice, each as plain text.

    The embedding model and the LLM are stubbed with the request's recorded embedding and reply.
    """
    requests = table(spark, data_dir, "ask_requests")
    cache = create_working_copy(spark, data_dir, "qa_cache")
    uncached = (
        answer_cache.with_question_hash(requests)
        .where(is_valid_embedding())
        .join(cache.read(), "q_hash", "left_anti")
    )
    latest = (
        uncached.orderBy(F.desc("asked_ts"), F.desc("request_id"))
        .drop("asked_ts")
        .first()
    )
    assistant = replace(
        _build_assistant(data_dir),
        model=lambda prompt: F.lit(latest.model_reply),
        embedder=lambda question: F.lit(latest.embedding),
        k=k,
        index=new_scratch_folder(spark),
    )
    assistant.cells(table(spark, data_dir, "docs_index"))
    responses = [
        answering.ask(spark, text, assistant, cache.path).select(
            F.lit(n).alias("call_no"), "*"
        )
        for n, text in enumerate(
            ["", latest.question, latest.question] if latest else [""], 1
        )
    ]
    return reduce(DataFrame.unionByName, responses)


ASK_QUESTION_SQL = f"""
WITH {_ASKED_SQL},
q AS (FROM {valid_embeddings_sql("asked")} WHERE missed ORDER BY asked_ts DESC, request_id DESC LIMIT 1)
SELECT unnest([2, 3]) AS call_no, NULL AS error, unnest([false, true]) AS cached, answer,
    (SELECT coalesce(list(struct_pack(content, source := source_uri, distance) ORDER BY place), [])
        FROM ({VECTOR_TOPK_BATCH_SQL}) SEMI JOIN q USING (request_id)
        JOIN docs_index USING (chunk_id, source_uri)) AS context,
    (SELECT coalesce(list(struct_pack(game_id, bets, stake, avg_odds) ORDER BY place), [])
        FROM ({RECENT_FACTS_SQL})) AS facts
FROM ({FINISH_ANSWERS_SQL}) SEMI JOIN q USING (request_id)
UNION ALL
SELECT 1, 'Missing question', NULL, NULL, NULL, NULL
"""


def answer_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document index from scratch, then embed and answer every question."""
    documents = table(spark, data_dir, "help_docs")
    dimensions = indexing.TEXT_SEARCH_DIMENSIONS
    chunks = indexing.chunk_documents(documents)
    embedder = embedders.fit_idf_embedder(chunks, "content", dimensions)
    index = vector_index.build_index(
        documents, new_scratch_folder(spark), embedder=embedder, now=AS_OF
    )
    assistant = replace(
        _build_assistant(data_dir),
        passages=index.path,
        embedder=embedder,
        dimensions=dimensions,
    )
    responses = _answer_all(spark, data_dir, assistant, cache=new_scratch_folder(spark))
    return responses.selectExpr(
        "request_id", "outcome", "context.source AS sources", "answer"
    )


def stream_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the requests as a stream, updating a cache shared across micro-batches."""
    cache = create_working_copy(spark, data_dir, "qa_cache")
    work_dir = new_scratch_folder(spark)
    requests = stream(spark, data_dir, "ask_requests")
    target = f"{work_dir}/responses"
    query = start_answering(
        requests, _build_assistant(data_dir), cache.path, target, f"{work_dir}/state"
    )
    query.awaitTermination()
    return read_table(spark, target, answers.RESPONSES).selectExpr(
        "request_id", "error IS NOT NULL AS rejected", "q_hash", "cached", "answer"
    )


def build_prompts(
    spark: SparkSession, data_dir: str, template_file: str | None = None
) -> DataFrame:
    """Materialize and return the prompt for each uncached question."""
    return _materialize_prompts(spark, data_dir, template_file).selectExpr(
        "q_hash",
        "request_id",
        "question",
        "chunk_ids",
        "facts.game_id AS fact_games",
        "prompt",
    )


def generate_answers(
    spark: SparkSession, data_dir: str, template_file: str | None = None
) -> DataFrame:
    """Materialize and return the LLM reply to each uncached question's prompt."""
    prompts = _materialize_prompts(spark, data_dir, template_file)
    replies = answering.generate_replies(prompts, new_scratch_folder(spark))
    return replies.read().select("q_hash", "request_id", "prompt", "reply")


def facts_at_question_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five games as of the time each question was asked."""
    requests = table(spark, data_dir, "ask_requests")
    bets = table(spark, data_dir, "live_bets")
    return past_facts.get_point_in_time_facts(requests, bets)


FACTS_AT_QUESTION_TIME_SQL = """
WITH asked AS (
    SELECT request_id, date_trunc('minute', asked_ts) AS facts_ts
    FROM ask_requests
    WHERE question != ''
), leaders AS (
    SELECT facts_ts, game_id, count(*) AS bets, sum(stake_amount) AS stake, avg(odds) AS avg_odds,
        row_number() OVER (PARTITION BY facts_ts ORDER BY stake DESC, game_id)::INT AS place
    FROM (SELECT DISTINCT facts_ts FROM asked)
    JOIN live_bets ON event_ts >= facts_ts - INTERVAL 6 HOUR AND event_ts < facts_ts
    GROUP BY facts_ts, game_id
    QUALIFY place <= 5
)
SELECT request_id, place, facts_ts, game_id, bets, stake, avg_odds
FROM asked JOIN leaders USING (facts_ts)
"""


def cache_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest cached answer, context and facts for each question."""
    return answer_cache.lookup(*_load_requests_and_cache(spark, data_dir))


CACHE_LOOKUP_SQL = f"""
WITH {_ASKED_SQL}, {_SERVED_SQL}
SELECT request_id, q_hash, NOT missed AS hit, answer, created_ts,
    {_CONTEXT_SQL} AS context, {_FACTS_SQL} AS facts
FROM asked LEFT JOIN served USING (q_hash)
"""


def cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct uncached questions that need a model call."""
    return answer_cache.summarize_cache_misses(
        *_load_requests_and_cache(spark, data_dir)
    )


CACHE_MISSES_SQL = f"""
WITH {_ASKED_SQL}
SELECT q_hash, question, count(*) AS requests,
    max(request_id) FILTER (is_first) AS first_request_id, min(asked_ts) AS first_asked_ts
FROM asked
WHERE missed
GROUP BY ALL
"""


def cache_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts and the cache hit rate per day and front end."""
    return answer_cache.compute_hit_rates(*_load_requests_and_cache(spark, data_dir))


CACHE_HIT_RATE_SQL = f"""
WITH {_ASKED_SQL}
SELECT r.asked_ts::DATE AS asked_date, r.front_end, count(*) AS requests,
    count(*) - count(q_hash) AS rejected, count(*) FILTER (NOT (missed AND is_first)) AS cached,
    count(*) FILTER (missed AND is_first) AS generated,
    cached / nullif(count(q_hash), 0) AS hit_rate
FROM ask_requests r LEFT JOIN asked USING (request_id)
GROUP BY 1, 2
"""


def cache_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the cache to the latest entry per question and return it."""
    return answering.compact_cache(
        spark, create_working_copy(spark, data_dir, "qa_cache").path
    )


CACHE_COMPACT_SQL = f"WITH {_SERVED_SQL} FROM served"


def evict_stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evict answers citing changed or removed documents from a copy of the cache and list them."""
    cache = create_working_copy(spark, data_dir, "qa_cache")
    return answering.evict_stale(table(spark, data_dir, "help_docs"), cache.path)


EVICT_STALE_ANSWERS_SQL = f"""
WITH {_SERVED_SQL},
cited AS (
    SELECT DISTINCT q_hash, created_ts, versions, unnest([
        (e ->> '$.source') FOR e IN {_elements_sql("context_json")}
        IF json_type(e, '$.source') = 'VARCHAR']) AS source_uri
    FROM served
)
SELECT q_hash, created_ts,
    coalesce(list_sort(list(source_uri) FILTER (updated_ts IS NULL)), []) AS removed_sources,
    coalesce(list_sort(list(source_uri) FILTER (updated_ts > created_ts)), []) AS changed_sources,
    versions AS deleted_rows
FROM cited LEFT JOIN help_docs USING (source_uri)
GROUP BY q_hash, created_ts, versions
HAVING len(removed_sources) + len(changed_sources) > 0
"""


def cached_facts_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the facts stored in cached answers with the current six-hour aggregates."""
    cache = table(spark, data_dir, "qa_cache")
    bets = table(spark, data_dir, "live_bets")
    return answer_cache.compute_facts_drift(cache, bets, AS_OF)


CACHED_FACTS_DRIFT_SQL = f"""
WITH {_SERVED_SQL},
leaders AS ({RECENT_FACTS_SQL}),
frozen AS (
    SELECT q_hash, generate_subscripts(facts, 1)::INT AS place, unnest(facts) AS fact
    FROM (SELECT q_hash, {_FACTS_SQL} AS facts FROM served)
)
SELECT q_hash, place, fact.game_id, fact.stake AS cached_stake,
    (SELECT coalesce(sum(stake_amount), 0) FROM live_bets b
        WHERE b.game_id = fact.game_id AND event_ts >= {NOW} - INTERVAL 6 HOUR) AS current_stake,
    coalesce(fact.game_id IN (SELECT game_id FROM leaders), false) AS still_top
FROM frozen
"""


def cache_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate questions that miss the cache only because it is keyed on exact text."""
    return answer_cache.find_near_misses(*_load_requests_and_cache(spark, data_dir))


CACHE_NEAR_MISSES_SQL = f"""
WITH {_ASKED_SQL},
firsts AS (
    FROM {valid_embeddings_sql("asked")}
    QUALIFY row_number() OVER (PARTITION BY q_hash ORDER BY asked_ts, request_id) = 1
)
SELECT q.q_hash, cached_hash, distance
FROM firsts q, LATERAL (
    SELECT p.q_hash AS cached_hash, {DISTANCE_SQL} AS distance
    FROM firsts p
    WHERE NOT p.missed
    ORDER BY distance, cached_hash
    LIMIT 1)
WHERE q.missed AND distance <= 0.05
"""
