import os
import shutil
from types import SimpleNamespace

import pytest

from pagequarry.plans.ingest import ingest_documents
from pagequarry.plans.store import bulk_load_folder
from pagequarry.runtime import (
    materialize,
    materialize_table,
    passing_tables,
    new_scratch_location,
    get_scratch_root,
    run_concurrently,
)
from pagequarry.schemas import DOC_PAGES, INDEX_METADATA, INDEX_VECTORS
from pagequarry.sources import publishing
from pagequarry.sources.filesystem import Location
from pagequarry.sources.folders import list_folder, read_folder
from pagequarry.sources.index import open_index
from pagequarry.sources.publishing import Append, Published, Remove, Replace, TableError
from tests.support import RAW_DOCUMENTS, physical_plan, sorted_rows, write_rows


def ids(published: Published, table_name: str = "numbers") -> list[int]:
    return [row_id for (row_id,) in sorted_rows(published.read(table_name))]


def test_failed_publish_leaves_all_tables_unchanged(spark, tmp_path):
    first_version = Published.open(spark, str(tmp_path)).publish(
        left=Replace(spark.range(2)), right=Replace(spark.range(2))
    )
    failing_df = spark.range(1).selectExpr("bigint(raise_error('stopped')) as id")
    with pytest.raises(Exception, match="stopped"):
        first_version.publish(left=Replace(spark.range(5)), right=Append(failing_df))
    latest = Published.open(spark, str(tmp_path))
    assert (latest.version, ids(latest, "left"), ids(latest, "right")) == (
        1,
        [0, 1],
        [0, 1],
    )


def test_old_version_stays_readable_and_conflicting_write_fails(spark, tmp_path):
    first_version = Published.open(spark, str(tmp_path)).publish(
        {"note": 1}, numbers=Replace(spark.range(2))
    )
    first_version.publish(numbers=Replace(spark.range(7, 8)))
    with pytest.raises(FileExistsError):
        first_version.publish(numbers=Append(spark.range(1)))
    assert (ids(first_version), first_version.notes) == ([0, 1], {"note": 1})
    latest = Published.open(spark, str(tmp_path))
    assert ids(latest) == [7]
    assert (
        len(latest.unused_folders()) == 2
        and first_version.folders("numbers")[0] in latest.unused_folders()
    )


def test_adopted_external_table_is_unmodified_and_cannot_replace_published_table(
    spark, tmp_path
):
    external_path = write_rows(
        tmp_path / "pages.parquet", DOC_PAGES, [("a", 1, "x"), ("b", 1, "y")]
    )
    adopted = Published.open(spark, str(tmp_path / "own")).adopt(
        {DOC_PAGES: external_path}
    )
    updated = adopted.publish(doc_pages=Remove(spark.sql("select 'a' as source")))
    assert (
        updated.read("doc_pages").count(),
        spark.read.parquet(external_path).count(),
    ) == (1, 2)
    with pytest.raises(FileExistsError):
        updated.adopt({DOC_PAGES: external_path})


def test_published_tables_are_relocatable(spark, tmp_path):
    Published.open(spark, str(tmp_path / "a")).publish(numbers=Replace(spark.range(2)))
    copy = Published.open(
        spark, str(shutil.copytree(tmp_path / "a", tmp_path / "b c%"))
    )
    assert ids(copy) == [0, 1]
    assert all("b c%" in folder for folder in copy.folders("numbers"))


def test_delete_from_large_table_rewrites_only_affected_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "REWRITE_BYTES", 0)
    table = Published.open(spark, str(tmp_path)).publish(
        numbers=Replace(spark.range(0, 12, 1, 4))
    )
    table = table.publish(
        numbers=Append(spark.range(20, 21), removing=spark.range(4, 5))
    )
    assert sorted_rows(spark.read.parquet(table.folders("numbers")[-1])) == [
        (3,),
        (5,),
        (20,),
    ]
    table = table.publish(numbers=Remove(spark.range(5, 8))).publish(
        numbers=Remove(spark.range(99, 100))
    )
    assert ids(Published.open(spark, str(tmp_path))) == [0, 1, 2, 3, 8, 9, 10, 11, 20]


def test_retired_file_list_stays_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publishing, "REWRITE_BYTES", 0)
    monkeypatch.setattr(publishing, "MOST_RETIRED", 1)
    table = Published.open(spark, str(tmp_path)).publish(
        numbers=Replace(spark.range(0, 4, 1, 4))
    )
    for row_id, expected_retired in ((0, 1), (1, 0)):
        table = table.publish(numbers=Remove(spark.range(row_id, row_id + 1)))
        assert (len(table.tables["numbers"].retired), ids(table)) == (
            expected_retired,
            list(range(row_id + 1, 4)),
        )


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publishing, "MOST_FOLDERS", 4)
    monkeypatch.setattr(publishing, "REWRITE_BYTES", 0)
    table = Published.open(spark, str(tmp_path))
    for row_id in range(8):
        delete_keys = spark.range(row_id - 4, row_id - 3) if row_id in (4, 7) else None
        table = table.publish(
            numbers=Append(spark.range(row_id, row_id + 1, 1, 1), delete_keys)
        )
    assert ids(table) == [1, 2, 4, 5, 6, 7]
    assert len(table.folders("numbers")) <= 4


def test_open_index_rejects_missing_corrupt_or_wrong_schema_table(spark, tmp_path):
    write_rows(tmp_path / "index_vectors.parquet", INDEX_VECTORS, [])
    metadata_path = tmp_path / "index_metadata.parquet"
    with pytest.raises(TableError, match="index_metadata is missing"):
        open_index(spark, str(tmp_path))
    metadata_path.write_text("made-up bytes that are not Parquet")
    with pytest.raises(TableError, match="index_metadata is unreadable"):
        open_index(spark, str(tmp_path))
    write_rows(metadata_path, DOC_PAGES, [])
    with pytest.raises(TableError, match="chunk_id should be string but is missing"):
        open_index(spark, str(tmp_path))
    write_rows(metadata_path, INDEX_METADATA, [])
    assert open_index(spark, str(tmp_path)).metadata.count() == 0


def test_ingest_reads_only_documents_from_raw_folder(spark, raw_folder, tmp_path):
    result = ingest_documents(
        spark, str(raw_folder), str(tmp_path / "out"), raw_folder=True
    )
    assert sorted_rows(result.read("embedded_chunks"), "source", "content") == [
        (name, name) for name in RAW_DOCUMENTS
    ]


def test_folder_listing_runs_on_executors(spark, raw_folder):
    listing = list_folder(spark, str(raw_folder))
    assert "MapInArrow" in physical_plan(
        listing
    ) and "LocalTableScan" not in physical_plan(listing)
    expected = sorted(
        (file.name, file.stat().st_size)
        for file in raw_folder.iterdir()
        if file.is_file()
    )
    assert sorted_rows(listing, "name", "length") == expected


def test_remote_folder_listing_is_paginated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pagequarry.sources.folders._LISTING_PAGE", 2)
    files = [
        (name, size, 1_700_000_000 + size)
        for size, name in enumerate([".a", "_b", "c d%20é.pdf", "e", "f"])
    ]
    (tmp_path / "empty").mkdir()
    for name, size, mtime in files:
        (tmp_path / name).write_bytes(b"x" * size)
        os.utime(tmp_path / name, (mtime, mtime))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./drop", tmp_path.as_uri()
    )
    listing = list_folder(spark, "viewfs://remote/drop")
    assert (
        sorted_rows(listing.selectExpr("name", "length", "unix_seconds(modified_at)"))
        == files
    )
    assert max(spark.read.parquet(page).count() for page in listing.inputFiles()) == 2
    assert list_folder(spark, "viewfs://remote/drop/empty").count() == 0


def test_bulk_load_includes_empty_and_underscore_prefixed_files_and_is_rerunnable(
    spark, raw_folder, tmp_path
):
    names = [
        "B.PDF",
        "_e.pdf",
        "a.pdf",
        "c d%20+é.pdf",
        "n.gz",
        "notes 10:30.pdf",
        "z.pdf",
    ]
    for action in ("added", "replaced"):
        store = bulk_load_folder(spark, str(raw_folder), str(tmp_path / "store"))
        contents = [
            (f"/data/{name}", (raw_folder / name).read_bytes()) for name in names
        ]
        assert sorted_rows(store.read("stored_files"), "path", "content") == contents
        assert sorted_rows(store.read("loaded_files")) == [
            (f"/data/{name}", action) for name in names
        ]


def test_read_folder_reads_content_after_repartition_and_only_when_selected(
    spark, raw_folder
):
    files_df = read_folder(spark, str(raw_folder))
    assert "Exchange" in physical_plan(files_df).partition("ArrowEvalPython")[2]
    assert "ArrowEvalPython" not in physical_plan(files_df.select("path"))


def test_intermediate_results_are_written_under_scratch_root(spark):
    scratch_root = get_scratch_root(spark)
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch_root
    assert new_scratch_location(spark, "test").startswith(scratch_root)
    checkpointed_rdd = materialize(spark.range(1))._jdf.queryExecution().logical().rdd()
    assert checkpointed_rdd.getCheckpointFile().get().startswith(scratch_root)


def test_temp_table_scope_deletes_only_tables_created_inside_it(spark):
    outer_table = materialize_table(spark.range(2))
    with passing_tables(spark):
        temp_tables = run_concurrently(
            spark,
            lambda: materialize_table(spark.range(1)),
            lambda: materialize_table(outer_table),
        )
        files = [
            Location(spark, file)
            for table in temp_tables
            for file in table.inputFiles()
        ]
        checkpoint_path = (
            materialize(spark.range(1))
            ._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        files.append(Location(spark, checkpoint_path))
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_table.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
