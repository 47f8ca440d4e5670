"""Check that core operators stay correct and balanced under data skew, with a third of the rows on one hot key."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagequarry import limits
from pagequarry.operators.components import connected_components
from pagequarry.operators.joins import (
    lookup_join,
    lookup_join_many,
    semi_join,
    find_new_rows,
    anti_join,
)
from pagequarry.operators.radius import radius_search
from pagequarry.operators.slices import with_lag, with_row_number
from pagequarry.runtime import is_estimated_broadcastable
from pagequarry.sources.index import SearchIndex
from tests.support import (
    LARGE_PLAN_CONF,
    assert_same_table,
    physical_plan,
    sorted_rows,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def facts(spark):
    return spark.range(3000).selectExpr(
        "id", "case when id % 3 = 0 then 8 when id % 50 <> 1 then id % 400 end as key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 600, 2).selectExpr("int(id) as key", "id * 10 as value")


@pytest.mark.parametrize("how, broadcast_keys", [("inner", 1000), ("left", 0)])
def test_lookup_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, facts, table, how, broadcast_keys
):
    with settings(
        spark,
        LARGE_PLAN_CONF
        | NO_COALESCE_CONF
        | {limits.BROADCAST_KEYS.key: broadcast_keys},
    ):
        joined = (
            lookup_join(facts, table, "key", how)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert_same_table(joined.drop_columns("task"), facts.join(table, "key", how))
    hot_key_partitions = [
        partition_id
        for key, partition_id in sorted_rows(joined, "key", "task")
        if key == 8
    ]
    assert np.bincount(hot_key_partitions).max() < len(hot_key_partitions) / 4


def test_table_with_underestimated_size_is_not_broadcast(spark, tmp_path):
    spark.range(0, 4000, 1, 1).selectExpr(
        "id as key", "repeat('word ', 20000) as text"
    ).write.parquet(f"{tmp_path}/t")
    texts_df = spark.read.parquet(f"{tmp_path}/t")
    plan = physical_plan(
        lookup_join(spark.range(9).toDF("key"), texts_df, "key", "left")
    )
    assert (
        is_estimated_broadcastable(texts_df)
        and "SortMergeJoin" in plan
        and "LeftOuter, BuildRight" not in plan
    )


def test_chained_lookups_do_not_checkpoint_lookup_values(
    facts, table, large_plans, monkeypatch
):
    checkpointed_columns = []
    original_checkpoint = type(facts).checkpoint
    monkeypatch.setattr(
        type(facts),
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    other_table = table.toDF("id", "other")
    joined = lookup_join_many(
        facts, (table, "key", "inner"), (other_table, "id", "left")
    )
    assert_same_table(joined, facts.join(table, "key").join(other_table, "id", "left"))
    assert "key" in checkpointed_columns and "value" not in checkpointed_columns


def test_semi_and_anti_joins_match_native_joins(facts, table, large_plans):
    keys = table.select("key")
    unmatched = facts.join(keys, "key", "left_anti").select("id", "key").toArrow()
    assert_same_table(
        semi_join(facts, keys.union(keys)),
        facts.join(keys, "key", "left_semi").select("id", "key"),
    )
    assert_same_table(anti_join(facts, keys), unmatched)
    assert_same_table(find_new_rows(facts, table, "key"), unmatched)


def test_skew_safe_windows_match_native_window_functions(spark, facts):
    df = facts.dropna().selectExpr("key", "xxhash64(id) as place", "id as value")
    window = Window.partitionBy("key").orderBy("place")
    with settings(spark, NO_COALESCE_CONF):
        numbered = with_row_number(df, "key", ["place"], "n")
        lagged = with_lag(df, "key", "place", "value")
    assert_same_table(
        numbered, df.withColumn("n", F.row_number().over(window).cast("bigint"))
    )
    expected_columns = {
        "previous": F.lag("value").over(window),
        "is_last": F.lead("value").over(window).isNull(),
    }
    assert_same_table(lagged, df.withColumns(expected_columns))


@pytest.mark.parametrize("local_links", [1, 10_000])
def test_connected_components_on_path_star_and_cycle_graphs(spark, local_links):
    path_nodes = np.random.default_rng(3).permutation(np.arange(-10, 10)).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 130)),
        (70, 71),
        (71, 72),
        (72, 70),
        (90, 90),
    ]
    with settings(spark, {limits.LOCAL_EDGES.key: local_links}):
        roots = sorted_rows(
            connected_components(
                spark.createDataFrame(edges * 2, "node long, other long")
            )
        )
    components = [sorted(path_nodes), [70, 71, 72], [*range(100, 130), 500]]
    assert roots == [
        (node, component[0]) for component in components for node in component[1:]
    ]


def test_radius_search_counts_distinct_sources_across_blocks_and_tasks(spark):
    chunks = spark.range(30_000).selectExpr(
        "id as chunk_int_id",
        "if(id % 3 = 0, 'hot', string(id div 90)) as source",
        "array(float(id % 2)) as embedding",
    )
    index = SearchIndex(chunks.drop("source"), chunks.drop("embedding"), dimension=1)
    rows = [(1, 2, [0.0]), (2, 2, [9.0])]
    questions = spark.createDataFrame(
        rows, "query_id long, top_k int, embedding array<float>"
    )
    with settings(spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": 2}):
        assert sorted_rows(radius_search(questions, index)) == [
            (1, 15_000, 335, [0, 2]),
            (2, 0, 0, []),
        ]
