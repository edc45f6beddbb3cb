"""Sort-merge range join of keys to their matching prefixes, using only Spark SQL functions.

In byte order, the keys that start with a prefix form one interval, and any two such intervals are
either nested or disjoint. A sweep over the sorted endpoints and keys therefore needs only a stack:
an interval is pushed at its start and popped at its end, and each key reads the current stack.

The key space is range-partitioned and swept in parallel. A boundary may fall between equal keys, so
a hot key is spread across as many tasks as needed, and neither side is broadcast.
"""

import base64
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeline.llm.corpus import bind
from stakeline.session import shuffle_partitions

# Neither byte occurs in UTF-8. One terminates a key; the other sorts after all keys in an interval.
_KEY_END, _INTERVAL_END = b"\xfe", b"\xff"
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16
_MAX_BOUNDARY_BYTES = 1024


def match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column of the entries whose prefix matches each key, shortest prefix first.

    Args:
        probes: a materialized table with a string ``key``, a unique numeric ``row`` and any other
            columns.
        prefixes: a table of distinct ``prefix`` strings, each with an ``entry`` of any type.
    """
    sort_key = F.concat(_as_binary("key"), F.lit(_KEY_END), _as_binary("row"))
    keyed_probes = probes.select(
        sort_key.alias("position"), F.struct("*").alias("probe")
    )
    boundaries = _sample_range_boundaries(keyed_probes)

    start = _as_binary("prefix")
    end = F.concat(_as_binary("prefix"), F.lit(_INTERVAL_END))
    # Push an interval in every range it overlaps, so each range starts with the correct stack.
    range_id = F.explode(
        F.sequence(
            _range_partition_id(start, boundaries), _range_partition_id(end, boundaries)
        )
    )
    push_events = prefixes.select(
        range_id.alias("range"),
        start.alias("position"),
        F.lit(1).alias("step"),
        "entry",
    )
    pop_events = prefixes.select(
        _range_partition_id(end, boundaries).alias("range"),
        end.alias("position"),
        F.lit(-1).alias("step"),
    )
    probe_events = keyed_probes.withColumns(
        {"range": _range_partition_id(F.col("position"), boundaries), "step": F.lit(0)}
    )

    running_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(running_window).cast("int").alias("depth")
    endpoints = push_events.unionByName(pop_events, allowMissingColumns=True)
    max_depth = endpoints.select(depth).agg(F.max("depth")).first()[0] or 1
    # Each stack level holds the entry most recently pushed at that depth.
    stack_levels = (
        F.last(F.when(F.col("depth") == level, F.col("entry")), ignorenulls=True).over(
            running_window
        )
        for level in range(1, max_depth + 1)
    )
    return (
        endpoints.unionByName(probe_events, allowMissingColumns=True)
        .select("*", depth)
        .withColumn("stack", F.slice(F.array(*stack_levels), 1, F.col("depth")))
        .where("step = 0")
        .select("probe.*", "stack")
    )


def _as_binary(name: str) -> Column:
    return F.col(name).cast("string").cast("binary")


def _sample_range_boundaries(keyed_probes: DataFrame) -> list[bytes]:
    """Sample boundaries that split the probes into even ranges. They affect only load balancing."""
    sample_size = (
        _SAMPLES_PER_RANGE
        * _RANGES_PER_TASK
        * shuffle_partitions(keyed_probes.sparkSession)
    )
    sample = keyed_probes.sample(
        min(1.0, sample_size / max(1, keyed_probes.count())), seed=0
    ).limit(2 * sample_size)
    sort_keys = sample.select(F.substring("position", 1, _MAX_BOUNDARY_BYTES)).collect()
    return sorted(bytes(row[0]) for row in sort_keys)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _range_partition_id(sort_key: Column, boundaries: list[bytes]) -> Column:
    """Return the number of boundaries at or before ``sort_key``, using binary search."""
    # A single JSON literal is constant-folded regardless of the number of boundaries.
    boundaries_json = json.dumps(
        [base64.b64encode(boundary).decode() for boundary in boundaries]
    )
    sorted_boundaries = F.from_json(F.lit(boundaries_json), "array<binary>")
    strides = F.lit(
        [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = F.get(sorted_boundaries, index + stride - 1) <= target
            return F.when(can_advance, index + stride).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    return bind(sort_key, binary_search)
