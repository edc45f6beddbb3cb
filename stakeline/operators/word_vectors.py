"""A surrogate for a hosted embedding model, trained on texts that model has already embedded.

Each word's vector is the mean normalized embedding of the texts containing it, weighted by their
cosine similarity, so topic-specific words far outweigh generic ones. A text's vector is the sum of
its word vectors. The model is stored as a table with one row per word, so it scales to any
vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.functions.text import distinct_words
from stakeline.functions.vectors import DIMENSIONS
from stakeline.operators.relational import with_optimizer_barrier
from stakeline.schemas import TableSpec

WORD_VECTORS = TableSpec({"word": "string", "vector": "array<bigint>"})

# Vectors are stored as fixed-point integers so that sums do not depend on row order.
_SCALE = 1 << 24
# A placeholder word added to every text, providing a fallback for texts with no known words.
_PLACEHOLDER_TEXT = ""
_MIN_WEIGHT = 1e-4


def learn_word_vectors(examples: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Learn ``WORD_VECTORS`` for every word in ``content``. Each ``embedding`` must be valid."""
    quantized = F.transform(
        _l2_normalize("embedding"), lambda x: F.rint(x * _SCALE).cast("bigint")
    )
    occurrences = with_optimizer_barrier(
        examples.select("content", quantized.alias("vector"))
    ).select(_words(), "vector")
    word_totals = occurrences.groupBy("word").agg(
        F.count("*").alias("n"), _sum_vectors(dimensions).alias("total")
    )
    n = F.col("n")
    squared_norm = _square("total") / float(_SCALE) ** 2
    # Mean pairwise cosine similarity of texts with the word, shrunk toward zero when pairs are few.
    similarity = F.greatest(
        (squared_norm - n) / (n.cast("double") * (n - 1) + 1), F.lit(0)
    )
    weight = _MIN_WEIGHT + (similarity / (1.1 - similarity)) ** 2
    weighted = with_optimizer_barrier(word_totals.withColumn("factor", weight / n))
    return weighted.selectExpr(
        "word", "transform(total, x -> bigint(x * factor)) AS vector"
    )


def with_predictions(
    texts: DataFrame, key: str, model: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Add a ``predicted`` unit vector for each text's ``content``. ``key`` must be unique."""
    known_words = texts.select(key, _words()).join(model, "word")
    sums = known_words.groupBy(key).agg(_sum_vectors(dimensions).alias("total"))
    nonzero_total = F.when(_square("total") > 0, F.col("total"))
    total = F.coalesce(
        nonzero_total, F.array_repeat(F.lit(1).cast("bigint"), dimensions)
    )
    summed = with_optimizer_barrier(
        texts.join(sums, key, "left").withColumn("total", total)
    )
    return summed.select(*texts.columns, _l2_normalize("total").alias("predicted"))


def _words() -> Column:
    words = F.array_append(
        distinct_words(F.coalesce("content", F.lit(""))), _PLACEHOLDER_TEXT
    )
    return F.explode(words).alias("word")


def _sum_vectors(dimensions: int) -> Column:
    return F.expr(f"array({', '.join(f'sum(vector[{i}])' for i in range(dimensions))})")


def _square(vector: str) -> Column:
    return F.expr(f"aggregate({vector}, 0D, (sum, x) -> sum + double(x) * x)")


def _l2_normalize(vector: str) -> Column:
    """L2-normalize a vector, scaling by its max magnitude first to avoid overflow and underflow."""
    return F.expr(
        f"""transform(array(greatest(array_max({vector}), -array_min({vector}))),
            peak -> aggregate({vector}, 0D, (sum, x) -> sum + (x / peak) * (x / peak),
                sum -> transform({vector}, x -> x / peak / sqrt(sum))))[0]"""
    )
