"""Question-answering commands: document indexing, answer generation and cache maintenance."""

from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stakeline.functions.vectors import DIMENSIONS
from stakeline.operators.embedders import Embedder, client_embedder, hashing_embedder
from stakeline.operators.indexing import CHUNK_SIZE
from stakeline.operators.prompts import PromptTemplate, client_model, recorded_model
from stakeline.operators.retrieval import PASSAGES_PER_QUESTION
from stakeline.plans import answering, vector_index
from stakeline.schemas import PASSAGES, REQUESTS
from stakeline.sources.documents import read_documents
from stakeline.sources.streams import read_stream
from stakeline.sources.tables import Table, read_table
from stakeline.streaming.answering import start_answering


def index_documents(
    spark: SparkSession,
    source: str,
    passages: str,
    chunk_size: int = CHUNK_SIZE,
    embedder: str | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Index a directory of text files, embedding only new or changed files.

    --embedder is a client factory for an embedding model, given as MODULE:NAME. If omitted, words
    are feature-hashed into vectors of length --dimensions.
    """
    Table.create(spark, passages, PASSAGES)
    documents = read_documents(spark, source)
    embed_fn = _create_embedder(embedder, dimensions)
    return vector_index.refresh_index(documents, passages, chunk_size, embed_fn)


def index_cells(
    spark: SparkSession, passages: str, target: str, dimensions: int = DIMENSIONS
) -> None:
    """Build a cell (IVF) index of the vector table for the --index option of answer and ask."""
    vector_index.open_cell_index(
        read_table(spark, passages, PASSAGES), target, dimensions
    )


def answer(
    spark: SparkSession,
    source: str,
    passages: str,
    landing: str,
    cache: str,
    target: str,
    template: str | None = None,
    model: str | None = None,
    embed_questions: bool = False,
    embedder: str | None = None,
    dimensions: int = DIMENSIONS,
    now: datetime | None = None,
    k: int = PASSAGES_PER_QUESTION,
    index: str | None = None,
    state: str | None = None,
    every: str | None = None,
) -> DataFrame | StreamingQuery:
    """Answer a table of requests as a batch, or as a stream if --state is set.

    --model is a client factory for a language model, given as MODULE:NAME. If omitted, the
    requests' recorded responses are used. For requests without embeddings, pass --embed-questions
    with the same --embedder and --dimensions used for index-documents.
    """
    assistant = answering.Assistant(
        passages,
        landing,
        template=PromptTemplate.load(template),
        model=client_model(resolve_name(model)) if model else recorded_model,
        embedder=(
            _create_embedder(embedder, dimensions)
            if embed_questions or embedder
            else None
        ),
        dimensions=dimensions,
        now=now,
        k=k,
        index=index,
    )
    if state:
        requests = read_stream(spark, source, REQUESTS, state)
        return start_answering(requests, assistant, cache, target, state, every)
    return answering.answer_batch(
        read_table(spark, source, REQUESTS), assistant, cache, target
    )


def ask(
    spark: SparkSession,
    question: str,
    passages: str,
    index: str,
    landing: str,
    cache: str,
    k: int = PASSAGES_PER_QUESTION,
    template: str | None = None,
    model: str | None = None,
    embedder: str | None = None,
    dimensions: int = DIMENSIONS,
    now: datetime | None = None,
) -> DataFrame:
    """Answer a single question using retrieved passages and recent facts.

    Options match the answer command. Without --model, the answer only lists its sources.
    """
    text_model = client_model(resolve_name(model)) if model else recorded_model
    prompt_template = PromptTemplate.load(template)
    embed_fn = _create_embedder(embedder, dimensions)
    assistant = answering.Assistant(
        passages,
        landing,
        prompt_template,
        text_model,
        embed_fn,
        dimensions,
        now,
        k,
        index,
    )
    return answering.ask(spark, question, assistant, cache)


def evict_stale_answers(spark: SparkSession, source: str, cache: str) -> DataFrame:
    """Evict cached answers that cite a text file that has since been modified or deleted."""
    return answering.evict_stale(read_documents(spark, source), cache)


def _create_embedder(factory_name: str | None, dimensions: int) -> Embedder:
    return (
        client_embedder(resolve_name(factory_name))
        if factory_name
        else hashing_embedder(dimensions)
    )
