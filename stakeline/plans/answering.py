"""Answer questions in batches and maintain the answer cache."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.functions.vectors import DIMENSIONS
from stakeline.operators import answer_cache, answers
from stakeline.operators.answers import CONTEXT_TYPE, FACTS_TYPE, RESPONSES
from stakeline.operators.cells import (
    SEARCH_CELL_ROWS,
    SEARCH_SETTLED,
    CellIndex,
    build_exact_search_index,
)
from stakeline.operators.embedders import Embedder
from stakeline.operators.prompts import PromptTemplate, TextModel, recorded_model
from stakeline.operators.relational import lookup_join
from stakeline.operators.retrieval import PASSAGES_PER_QUESTION, to_index_items
from stakeline.plans.vector_index import open_cell_index
from stakeline.schemas import ANSWER_CACHE, BETS, PASSAGES, REQUESTS, TableSpec
from stakeline.session import (
    checkpointed,
    new_scratch_folder,
    get_shared_folder,
    shuffle_partitions,
)
from stakeline.sources.folder import Folder, new_managed_name
from stakeline.sources.tables import Table, IdempotencyKey, read_table, write_table

PROMPTS = TableSpec(
    {
        "q_hash": "string",
        "request_id": "bigint",
        "question": "string",
        "chunk_ids": "array<bigint>",
        "context": CONTEXT_TYPE,
        "facts": FACTS_TYPE,
        "prompt": "string",
        "model_reply": "string",
    }
)
REPLIES = TableSpec({**PROMPTS.columns, "reply": "string"})

PROMPTS_PER_COMMIT = 50_000


@dataclass(frozen=True)
class Assistant:
    """The data sources, models and settings used to generate answers.

    Attributes:
        passages: path of the vector table.
        landing: path of the bets landing table, which supplies the recent facts.
        model: generates a reply from a prompt.
        embedder: embeds the questions. If None, requests must include an ``embedding``.
        dimensions: size of the question and passage embeddings.
        now: timestamp for facts and new cache entries. If None, the time of each batch is used.
        k: number of passages to retrieve per question.
        index: path of the passages' cell index, which is built there if missing. If None, the
            index is fitted on each call.
    """

    passages: str
    landing: str
    template: PromptTemplate = field(default_factory=PromptTemplate)
    model: TextModel = recorded_model
    embedder: Embedder | None = None
    dimensions: int = DIMENSIONS
    now: datetime | None = None
    k: int = PASSAGES_PER_QUESTION
    index: str | None = None

    def cells(self, passages: DataFrame) -> CellIndex:
        """Return the search index for ``passages``, as read from ``self.passages``."""
        if self.index is None:
            return build_exact_search_index(to_index_items(passages, self.dimensions))
        return open_cell_index(
            passages, self.index, self.dimensions, SEARCH_SETTLED, SEARCH_CELL_ROWS
        )

    def prompts(self, requests: DataFrame, cache: DataFrame) -> DataFrame:
        """Build one ``PROMPTS`` row per uncached question. Cache hits skip retrieval."""
        spark = requests.sparkSession
        misses = answer_cache.get_first_cache_misses(requests, cache)
        if self.embedder:
            misses = _repartition_for_model_calls(misses).withColumn(
                "embedding", self.embedder(F.col("question"))
            )
        passages = read_table(spark, self.passages, PASSAGES)
        retrieved = answers.with_context(
            checkpointed(misses), passages, self.k, self.cells(passages)
        )
        enriched = answers.with_facts(
            retrieved, read_table(spark, self.landing, BETS), self.now
        )
        return answers.with_prompt(enriched, self.template).select(*PROMPTS.columns)

    def respond(
        self, requests: DataFrame, cache: Table, responses: Table, key: IdempotencyKey
    ) -> None:
        """Append a response for every request and a cache entry for every new question.

        Model replies are first persisted to a hidden folder under the responses table. Responses
        are built from those replies, and cache entries from the responses. Retrying an interrupted
        run with the same idempotency key therefore never repeats a call whose reply was persisted.
        """
        if not responses.has_applied(key):
            entries = answer_cache.prefilter_cache(requests, cache.read())
            replies_path = f"{responses.path}/_replies/{key.writer}-{key.number}"
            is_retry = Folder(requests.sparkSession, replies_path).exists()
            replies = generate_replies(
                self.prompts(requests, entries), replies_path, self.model
            ).read()
            if is_retry:
                # The interrupted run may have had different requests or questions, so remap the IDs.
                misses = answer_cache.get_first_cache_misses(requests, entries).select(
                    "q_hash", "request_id"
                )
                replies = replies.drop("request_id").join(misses, "q_hash")
            generated = answers.with_answer(replies, self.template.max_sentences)
            responses.append(answers.responses(requests, entries, generated), key)
        cache.append(
            answers.build_cache_entries(responses.read_appended(key), self.now), key
        )


def ask(
    spark: SparkSession, question: str, assistant: Assistant, cache: str
) -> DataFrame:
    """Answer a single text question using the cache. The assistant must have an embedder.

    Returns one row: ``error``, ``cached``, ``answer``, the passages as ``context``, and ``facts``.
    """
    if assistant.embedder is None:
        raise ValueError("Asking by text needs an assistant with an embedder")
    row = {"request_id": 0, "question": question}
    request = spark.createDataFrame(pa.Table.from_pylist([row], REQUESTS.arrow_schema))
    cache_table = Table.create(spark, cache, ANSWER_CACHE)
    entries = checkpointed(answer_cache.prefilter_cache(request, cache_table.read()))
    replies = Table.create(spark, new_scratch_folder(spark), REPLIES)
    if is_cache_miss := bool(question) and entries.isEmpty():
        generate_replies(
            assistant.prompts(request, entries), replies.path, assistant.model
        )
    generated = answers.with_answer(replies.read(), assistant.template.max_sentences)
    response = checkpointed(answers.responses(request, entries, generated))
    if is_cache_miss:
        cache_table.append(
            answers.build_cache_entries(response, assistant.now).coalesce(1)
        )
    return response.select("error", "cached", "answer", "context", "facts")


def answer_batch(
    requests: DataFrame, assistant: Assistant, cache: str, target: str
) -> DataFrame:
    """Answer the requests, append the responses to ``target`` and return them."""
    spark = requests.sparkSession
    cache_table = Table.create(spark, cache, ANSWER_CACHE)
    responses = Table.create(spark, target, RESPONSES)
    writer = f"answers-{responses.id}"
    last_key = IdempotencyKey(writer, responses.last_applied(writer))
    if not cache_table.has_applied(last_key):
        # The previous run was interrupted before caching its answers.
        assistant.respond(requests, cache_table, responses, last_key)
    key = IdempotencyKey(writer, last_key.number + 1)
    assistant.respond(requests, cache_table, responses, key)
    return responses.read_appended(key)


def write_prompts(
    requests: DataFrame, assistant: Assistant, cache: str, target: str
) -> Table:
    """Write the prompt of every uncached question to ``target``, for ``generate_replies``."""
    entries = read_table(requests.sparkSession, cache, ANSWER_CACHE)
    return write_table(assistant.prompts(requests, entries), target, PROMPTS)


def generate_replies(
    prompts: DataFrame,
    target: str,
    model: TextModel = recorded_model,
    prompts_per_commit: int = PROMPTS_PER_COMMIT,
) -> Table:
    """Call the model for every prompt that has no reply in ``target`` yet, and store the replies.

    Replies are committed in batches, so a rerun repeats only the calls of the uncommitted batch.
    """
    replies = Table.create(prompts.sparkSession, target, REPLIES)
    pending = prompts.join(replies.read(), "q_hash", "left_anti")
    with _stage_prompt_batches(pending, prompts_per_commit) as batches:
        for batch in batches:
            replies.append(
                _repartition_for_model_calls(batch).withColumn(
                    "reply", model(F.col("prompt"))
                )
            )
    return replies


def compact_cache(spark: SparkSession, cache: str) -> DataFrame:
    """Compact the cache to the entries that lookups serve, and return them with ``versions``."""
    cache_table = Table.open(spark, cache, ANSWER_CACHE)
    version_counts = checkpointed(_count_rows_per_hash(cache_table, "versions"))
    cache_table.rewrite(answer_cache.served_entries)
    return cache_table.read().join(version_counts, "q_hash")


def evict_stale(documents: DataFrame, cache: str) -> DataFrame:
    """Evict answers that cite a changed or removed document, and return the evicted entries.

    All rows for an affected question are deleted; otherwise an older answer would be served
    instead. Files with no affected rows are not rewritten.
    """
    cache_table = Table.open(documents.sparkSession, cache, ANSWER_CACHE)
    stale = answer_cache.find_stale_entries(cache_table.read(), documents)
    evicted = checkpointed(
        stale.join(_count_rows_per_hash(cache_table, "deleted_rows"), "q_hash")
    )
    if not evicted.isEmpty():
        cache_table.rewrite(
            lambda entries: lookup_join(entries, evicted, "q_hash", "left_anti"),
            affected=lambda entries: lookup_join(
                entries, evicted, "q_hash", "left_semi"
            ),
        )
    return evicted


@contextmanager
def _stage_prompt_batches(prompts: DataFrame, size: int) -> Iterator[list[DataFrame]]:
    """Stage prompts in temporary files and yield batches of up to ``size`` rows sharing no files."""
    spark = prompts.sparkSession
    shared_dir = Folder(spark, get_shared_folder(spark))
    staging_name = new_managed_name()
    try:
        prompts.write.option("maxRecordsPerFile", size).parquet(
            shared_dir / staging_name, compression="zstd"
        )
        reader = spark.read.schema(prompts.schema)
        rows_per_file = (
            reader.parquet(shared_dir / staging_name)
            .groupBy("_metadata.file_name")
            .count()
        )
        batches, remaining_capacity = [], 0
        for file_name, row_count in sorted(rows_per_file.collect()):
            if row_count > remaining_capacity:
                batches.append([])
                remaining_capacity = size
            batches[-1].append(shared_dir / f"{staging_name}/{file_name}")
            remaining_capacity -= row_count
        yield [reader.parquet(*paths) for paths in batches]
    finally:
        shared_dir.discard(staging_name)


def _repartition_for_model_calls(questions: DataFrame) -> DataFrame:
    """Repartition to parallelize slow model calls. AQE sizes by bytes and would use few tasks."""
    return questions.repartition(shuffle_partitions(questions.sparkSession), "q_hash")


def _count_rows_per_hash(cache: Table, alias: str) -> DataFrame:
    return cache.read().groupBy("q_hash").agg(F.count("*").alias(alias))
