"""Tests for the scans and shuffles in physical plans."""

import re

import pytest

from pagequarry.operators.cells import train_cells
from pagequarry.operators.chunking import chunk_pages, rebuild_pages
from pagequarry.operators.results import attach_metadata
from pagequarry.queries import index, logs, steps
from pagequarry.queries.folder import Folder
from pagequarry.schemas import INDEX_METADATA
from tests.support import physical_plan, sorted_rows, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


def columns_read(plan: str, table: str) -> set[str]:
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]
    assert scans
    return {
        column
        for line in scans
        for column in re.findall(r"(\w+):", line.partition("ReadSchema: ")[2])
    }


def test_endpoint_filter_is_pushed_down_to_scan(spark, awkward):
    assert "EqualTo(endpoint,/answer)" in physical_plan(
        logs.build_prompts(spark, awkward)
    )


def test_index_integrity_check_partially_aggregates_vectors_before_shuffle(
    spark, awkward
):
    plan = physical_plan(index.index_faults(spark, awkward))
    assert "partial_count" in plan and "first(embedding" not in plan


def test_prompt_budget_applies_window_group_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit .* 400, Partial",
        physical_plan(logs.fit_prompt_budget(spark, awkward)),
    )


def test_large_metadata_table_is_semi_joined_with_hits_before_shuffle(
    spark, awkward, large_plans
):
    hits_df = spark.range(3).toDF("chunk_int_id")
    plan = physical_plan(
        attach_metadata(hits_df, Folder(spark, awkward).read(INDEX_METADATA))
    )
    plan_above_scan = plan.partition("FileScan")[0]
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi", plan_above_scan.rpartition(" Exchange ")[2]
    )


def test_million_word_page_round_trips_through_chunking(spark):
    text_expr = "array_join(cast(sequence(id, 999999) as array<string>), ' ')"
    page_df = spark.range(1).selectExpr(
        "'a.pdf' as source", "1 as page_num", f"{text_expr} as text"
    )
    rebuilt_df = rebuild_pages(chunk_pages(page_df)).selectExpr("n_chunks", "md5(text)")
    assert sorted_rows(rebuilt_df) == sorted_rows(
        page_df.selectExpr("6667", "md5(text)")
    )


def test_train_cells_evaluates_cell_assignment_udf_once(spark):
    vectors_df = spark.range(4).selectExpr(
        "id as chunk_int_id", "array(float(id), float(1)) as embedding"
    )
    assigned_df, _ = train_cells(vectors_df, 4, 2)
    assert physical_plan(assigned_df).count("nearest_cells(") == 1
    assert sorted_rows(assigned_df, "chunk_int_id", "cell", "distance") == [
        (i, i, 0) for i in range(4)
    ]
