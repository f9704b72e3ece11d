"""Check that the shared plan helpers match plain Spark results, mitigate skew and avoid reshuffling edges."""

import itertools
import re
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkloom.operators.ranking import plain_rank_loop
from linkloom.plans.lineage import checkpoint, materialize_with_size, write_through
from linkloom.plans.loops import adjacency_of
from linkloom.plans.ordering import (
    PARTITION_COL,
    concat_sorted,
    number_rows,
    compute_running_totals,
    with_lag,
)
from linkloom.plans.settings import (
    SLICE_ROWS_KEY,
    get_broadcast_threshold,
    choose_partition_count,
    session_settings,
)
from linkloom.plans.skew import lookup_join, repeat_rows, tiled_join, top_n_per_group
from tests.brute_force import BruteForceWiki
from tests.helpers import make_graph, collect_sorted_rows

ROW_COUNT = 3000


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        SLICE_ROWS_KEY: 36,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a third have a null key."""
    return spark.range(ROW_COUNT, numPartitions=24).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END) AS key", "id AS value"
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_with_different_key_types(spark, skewed, how):
    lookup = materialize_with_size(
        spark.range(300).selectExpr("id AS key", "-id AS found")
    )
    assert collect_sorted_rows(
        lookup_join(skewed, lookup, "key", how)
    ) == collect_sorted_rows(skewed.join(lookup.frame, "key", how))


def test_lookup_join_distributes_hot_and_null_keys(spark, skewed):
    lookup = materialize_with_size(spark.range(300).toDF("key"))
    assert (
        get_max_partition_fraction(
            checkpoint(lookup_join(skewed, lookup, "key", "left"))
        )
        < 0.25
    )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, capsys):
    narrow_lookup = materialize_with_size(
        spark.range(10).selectExpr("id AS key", "'x' AS text")
    )
    wide_lookup = materialize_with_size(
        spark.range(10).selectExpr("id AS key", "array(repeat('x', 1000)) AS texts")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        assert get_broadcast_threshold(spark) == 2048
        assert re.search(
            "BroadcastHashJoin .* Inner",
            get_query_plan(lookup_join(skewed, narrow_lookup, "key"), capsys),
        )
        assert not re.search(
            "BroadcastHashJoin .* Inner",
            get_query_plan(lookup_join(skewed, wide_lookup, "key"), capsys),
        )


def test_lookup_too_large_to_hash_uses_sort_merge_join(spark, skewed, capsys):
    lookup = materialize_with_size(spark.range(10).toDF("key"))
    assert "ShuffledHashJoin" in get_query_plan(
        lookup_join(skewed, lookup, "key"), capsys
    )
    assert "SortMergeJoin" in get_query_plan(
        lookup_join(skewed, replace(lookup, size_bytes=10**12), "key"), capsys
    )


def test_tiled_join_matches_plain_join_and_balances_partitions(skewed):
    left_df = skewed.filter("value < 600")
    right_df = skewed.filter("value > 2700").toDF("key", "other")
    joined_df = checkpoint(tiled_join(left_df, right_df, "key"))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert get_max_partition_fraction(joined_df) < 0.25


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    top_df = top_n_per_group(skewed, ["key"], [F.desc("value")], 2)
    assert re.search(r"WindowGroupLimit .* Partial", get_query_plan(top_df, capsys))
    assert collect_sorted_rows(top_df.filter("key = 0")) == [
        (0, ROW_COUNT - 6, 2),
        (0, ROW_COUNT - 3, 1),
    ]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = checkpoint(
        repeat_rows(
            spark.range(1).selectExpr(f"{ROW_COUNT}L AS times"), "times", "copy"
        )
    )
    assert collect_sorted_rows(repeated_df) == [
        (ROW_COUNT, copy) for copy in range(ROW_COUNT)
    ]
    assert get_max_partition_fraction(repeated_df) < 0.25


def test_row_numbers_and_running_totals_span_partitions(skewed):
    order = [F.desc("value")]
    descending_values = range(ROW_COUNT - 1, -1, -1)
    numbered_df = number_rows(skewed, order, "number").frame
    assert collect_sorted_rows(numbered_df.select("number", "value")) == list(
        enumerate(descending_values)
    )
    cumulative_df, totals = compute_running_totals(skewed, order, total=F.col("value"))
    assert dict(collect_sorted_rows(cumulative_df.select("value", "total"))) == dict(
        zip(descending_values, itertools.accumulate(descending_values))
    )
    assert totals == {"total": sum(descending_values)}
    assert cumulative_df.select(PARTITION_COL).distinct().count() == 8


def test_with_lag_handles_keys_spanning_partitions(skewed):
    keyed_df = skewed.fillna(-1)
    expected_df = keyed_df.withColumn(
        "previous", F.lag("value").over(Window.partitionBy("key").orderBy("value"))
    )
    actual_df = with_lag(keyed_df, "key", ["value"], "value", "previous")
    assert collect_sorted_rows(
        actual_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_concat_sorted_chunks_long_lists_and_preserves_order(skewed):
    entries = materialize_with_size(
        skewed.dropna().selectExpr(
            "key AS owner", "value AS item", "1 + value % 2 AS copies"
        )
    )
    expected = {}
    for owner, item, copies in collect_sorted_rows(entries.frame):
        expected.setdefault(owner, []).extend([str(item)] * copies)
    lists = concat_sorted(
        entries, entries.frame.select("owner").distinct(), ",", run_items=20
    )
    assert collect_sorted_rows(lists.whole()) == [
        (key, ",".join(items), len(items)) for key, items in expected.items()
    ]
    assert (
        max(
            len(set(text.split(",")))
            for _, _, text, _ in collect_sorted_rows(lists.runs())
        )
        == 20
    )


def test_hub_edges_span_partitions_and_are_traversed_once(spark, skewed):
    edges = materialize_with_size(
        skewed.selectExpr("bigint(coalesce(key, 0)) AS src", "value AS dst")
    )
    with adjacency_of(edges, ROW_COUNT, state_width=1000) as adjacency:
        assert get_max_partition_fraction(adjacency.edges) < 2 / 3
        assert collect_sorted_rows(
            adjacency.send(spark.range(500))
        ) == collect_sorted_rows(edges.frame)


def test_rank_update_shuffles_only_partial_sums(spark, capsys):
    with plain_rank_loop(make_graph(spark, "abc", ["ab", "bc"])) as loop:
        plan = get_query_plan(loop.update(checkpoint(loop.update(loop.start))), capsys)
    assert plan.count("ENSURE_REQUIREMENTS") == 1
    assert "partial_sum" in plan
    assert "InMemoryTableScan" in plan


def test_loop_recovers_from_lost_cache_and_shuffle_output(spark):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    pages, links = "abcd", ["ab", "bc", "ca", "cd"]
    with plain_rank_loop(make_graph(spark, pages, links)) as loop:
        state = loop.start
        for _ in range(3):
            state = checkpoint(loop.update(state))
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    ranks = [rank for _, rank in collect_sorted_rows(state.select("id", "rank"))]
    assert ranks == pytest.approx(list(BruteForceWiki(pages, links).ranks(3).values()))


def test_failed_loop_restores_session_config_and_unpersists_edges(spark):
    edges = materialize_with_size(spark.range(3).selectExpr("id AS src", "id AS dst"))
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), adjacency_of(edges, 3) as adjacency:
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
    assert not adjacency.edges.storageLevel.useMemory


def test_loop_partition_count_scales_with_data_size(spark):
    assert choose_partition_count(spark, 100) == 2
    assert choose_partition_count(spark, 80 * 10**9) == 10_000


def test_lineage_truncation_uses_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert write_through(checkpoint(spark.range(5))).count() == 5
    assert sorted(path.name.partition("-")[0] for path in tmp_path.glob("*/*")) == [
        "rdd",
        "table",
    ]
