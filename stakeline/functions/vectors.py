"""Column expressions over embeddings."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 64


def embedding_error(
    embedding: str = "embedding", dimensions: int = DIMENSIONS
) -> Column:
    """Return an error code if cosine distance is undefined for a vector, or null if it is valid."""
    # array_contains returns null instead of false if the array has a null. NaN sorts highest.
    return F.expr(
        f"""CASE WHEN {embedding} IS NULL THEN 'null_embedding'
            WHEN size({embedding}) != {dimensions:d} THEN 'wrong_length'
            WHEN array_contains({embedding}, double('-Infinity')) IS NOT FALSE
                OR array_max({embedding}) >= double('Infinity') THEN 'not_finite'
            WHEN array_max({embedding}) = 0 AND array_min({embedding}) = 0 THEN 'zero_vector' END"""
    )


def is_valid_embedding(
    embedding: str = "embedding", dimensions: int = DIMENSIONS
) -> Column:
    return embedding_error(embedding, dimensions).isNull()


def fingerprint(embedding: str) -> Column:
    """Return a 128-bit hash for grouping equal vectors without using them as shuffle keys."""
    hashes = (F.hex(F.xxhash64(F.lit(seed), embedding)) for seed in (1, 2))
    return F.concat_ws(":", *hashes)


def cosine_distance(embedding: str, query: Sequence[float]) -> Column:
    """Return the cosine distance between a valid vector and ``query``, rounded to six decimals."""
    max_abs = max(map(abs, query), default=0.0)
    if not (max_abs > 0 and all(map(math.isfinite, query))):
        raise ValueError("The query vector must be finite and not all zero")
    norm = math.hypot(*(value / max_abs for value in query))
    unit_query = ", ".join(f"{float(value / max_abs / norm)!r}D" for value in query)
    # Scale by the largest absolute value to avoid overflow and underflow when squaring.
    cosine = f"""transform(
        array(greatest(array_max({embedding}), -array_min({embedding}))),
        peak -> aggregate(zip_with({embedding}, array({unit_query}), (x, q) -> x / peak * q), 0D,
                (total, term) -> total + term)
            / sqrt(aggregate({embedding}, 0D, (total, x) -> total + (x / peak) * (x / peak))))[0]"""
    return F.expr(f"rint(greatest(1 - {cosine}, 0D) * 1e6) / 1e6")
