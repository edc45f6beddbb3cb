"""Answer questions from a stream of requests."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stakeline.operators.answers import RESPONSES
from stakeline.plans.answering import Assistant
from stakeline.schemas import ANSWER_CACHE
from stakeline.sources.tables import Table, IdempotencyKey
from stakeline.streaming.batches import start_batches


def start_answering(
    requests: DataFrame,
    assistant: Assistant,
    cache_path: str,
    target_path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that appends a response to ``target_path`` for each request.

    Each micro-batch sees the answers cached by earlier ones, so no question needs two model calls.
    If the assistant has no index configured, one is stored under ``checkpoint_dir`` and shared by
    all batches.
    """
    assistant = replace(assistant, index=assistant.index or f"{checkpoint_dir}/index")
    cache_table = Table.create(requests.sparkSession, cache_path, ANSWER_CACHE)
    responses_table = Table.create(requests.sparkSession, target_path, RESPONSES)

    def answer_batch(batch_df: DataFrame, key: IdempotencyKey) -> None:
        assistant.respond(batch_df, cache_table, responses_table, key)

    return start_batches(requests, checkpoint_dir, answer_batch, trigger_interval)
