"""Text embedders. An embedder is any function from a text column to a vector column.

``client_embedder`` calls a hosted model. The other two run offline: they sum one vector per
distinct word, and differ in how the word vectors are generated.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.functions import matrices
from stakeline.functions.text import distinct_words
from stakeline.functions.vectors import DIMENSIONS

Embedder = Callable[[Column], Column]

TEXTS_PER_CALL = 100

# Bounds the data collected to the driver during fitting, regardless of corpus size.
FREQUENCY_BUCKETS = 1 << 20

# Sentinel token appended to every text, so no word list is empty.
_PLACEHOLDER_TEXT = ""


def client_embedder(
    client_factory: Callable[[], Callable[[list[str]], Sequence[Sequence[float]]]],
    texts_per_call: int = TEXTS_PER_CALL,
) -> Embedder:
    """Create an embedder that calls a service from the executors.

    Args:
        client_factory: called once per task. Returns a function that maps texts to their vectors.
    """

    @F.arrow_udf("array<double>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embed_texts = client_factory()
        for texts in batches:
            requests = map(list, batched(texts.to_pylist(), texts_per_call))
            vectors = [
                vector for request in requests for vector in embed_texts(request)
            ]
            yield pa.array(vectors, pa.list_(pa.float64()))

    # Prevent the optimizer from repeating the service call wherever the vector is referenced.
    return embed.asNondeterministic()


def hashing_embedder(dimensions: int = DIMENSIONS) -> Embedder:
    """Create an embedder with a fixed random vector per word, so similarity tracks word overlap."""
    return _sum_pooling_embedder(
        lambda word_ids: 16 * matrices.random_signs(word_ids, dimensions), dimensions
    )


def fit_idf_embedder(corpus: DataFrame, column: str, dimensions: int) -> Embedder:
    """Fit a ``hashing_embedder`` variant weighted by inverse document frequency in ``corpus``.

    Cosine similarities match those of the full weighted word vectors to about 1 / sqrt(dimensions).
    Out-of-vocabulary words get zero weight.
    """
    buckets = corpus.select(F.explode(_word_ids(F.col(column))).alias("word")).groupBy(
        F.pmod("word", F.lit(FREQUENCY_BUCKETS)).alias("bucket")
    )
    counts = buckets.count().toArrow()
    doc_freq = counts["count"].to_numpy()
    weights = np.zeros(FREQUENCY_BUCKETS, np.int16)
    weights[counts["bucket"].to_numpy()] = 16 * np.log(
        (doc_freq.max(initial=0) + 1) / doc_freq
    )
    weights_bc = corpus.sparkSession.sparkContext.broadcast(weights)

    def embed_words(word_ids: np.ndarray) -> np.ndarray:
        idf = weights_bc.value[word_ids % FREQUENCY_BUCKETS]
        return idf[:, None] * matrices.random_signs(word_ids, dimensions)

    return _sum_pooling_embedder(embed_words, dimensions)


def _words(text: Column) -> Column:
    return F.array_append(
        distinct_words(F.coalesce(text, F.lit(""))), _PLACEHOLDER_TEXT
    )


def _word_ids(text: Column) -> Column:
    return F.transform(_words(text), lambda word: F.xxhash64(word))


def _sum_pooling_embedder(
    embed_words: Callable[[np.ndarray], np.ndarray], dimensions: int
) -> Embedder:
    """Create an embedder that sums word vectors and normalises the result to unit length.

    ``embed_words`` must return integer values. These sum exactly, so identical texts get identical
    vectors in any batch. The sum is doubled and offset by +/-1 per dimension using the text's hash,
    so it is never zero and texts differing only in case, word order or punctuation stay distinct.
    """

    @F.arrow_udf("array<double>")
    def embed(tokenized_texts: pa.Array, text_hashes: pa.Array) -> pa.Array:
        sums = matrices.random_signs(text_hashes.to_numpy(), dimensions)
        for rows, word_ids, term_matrix in matrices.iter_term_matrices(tokenized_texts):
            sums[rows] += 2 * (term_matrix @ embed_words(word_ids))
        return matrices.to_vectors(matrices.normalise_rows(sums))

    return lambda text: embed(_word_ids(text), F.xxhash64(text))
