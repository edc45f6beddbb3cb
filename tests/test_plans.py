"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from stakeline.operators import dedupe
from stakeline.operators.relational import lookup_join, prefilter_by_keys
from stakeline.queries.catalog import all_queries
from stakeline.queries.dataset import table
from tests.builders import values
from tests.comparing import get_physical_plan

QUERIES = all_queries()


def test_report_prunes_columns_and_pushes_down_time_filter(spark, exported, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(QUERIES["country_breakdown"](spark, exported))
    columns = "event_ts:timestamp,country:string,stake_amount:decimal(38,9)"
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "GreaterThanOrEqual(event_ts" in plan


@pytest.mark.parametrize("name", ["recent_facts", "explore_top_users", "vector_topk"])
def test_top_k_report_avoids_global_sort(spark, exported, name):
    plan = get_physical_plan(QUERIES[name](spark, exported))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "run_saved_explores",
        "explore_channel_periods",
        "explore_filter_values",
        "dq_history_replay",
        "dq_schema_rules",
        "freshness_gaps",
        "snapshot_missed_rows",
        "approx_hot_keys",
        "column_profile",
    ],
)
def test_multi_metric_query_scans_once_without_nested_loop_join(spark, exported, name):
    plan = get_physical_plan(QUERIES[name](spark, exported))
    assert plan.count("FileScan") == 1
    assert not re.search("NestedLoop|Cartesian", plan)


def test_deduplication_applies_partial_window_limit_before_shuffle(spark, exported):
    plan = get_physical_plan(dedupe.latest_per_bet(table(spark, exported, "live_bets")))
    assert re.search(
        r"Exchange hashpartitioning\(bet_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_lookup_join_splits_skewed_partition_when_not_broadcast(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    set_conf("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key", "left")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_prefilter_broadcasts_batch_keys_only_within_size_limit(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    large_df = spark.range(1000).selectExpr("id AS n", "string(id % 10) AS key")
    batch_df = spark.createDataFrame(
        [("1",), ("1",), (None,), ("absent",)], "key string"
    )

    filtered_df = prefilter_by_keys(large_df, batch_df, ["key"])
    assert values(filtered_df, "n") == list(range(1, 1000, 10))
    assert filtered_df.columns == large_df.columns
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    assert prefilter_by_keys(large_df, batch_df, ["key"], max_bytes=100) is large_df
    assert prefilter_by_keys(large_df, batch_df.limit(0), ["key"]).isEmpty()
