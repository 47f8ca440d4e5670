"""Tests for the batch jobs' side outputs, failure recovery and idempotency."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pagequarry import cli, limits
from pagequarry.models.embedders import hashing_embedder
from pagequarry.models.extractors import form_feed_pages
from pagequarry.operators import chunking
from pagequarry.operators.embedding import Embedding
from pagequarry.operators.generation import Generation
from pagequarry.operators.indexing import (
    index_faults,
    join_index_tables,
    select_metadata,
    validate_chunks,
)
from pagequarry.operators.ingestion import Ingestion
from pagequarry.plans import index as maintain
from pagequarry.plans import ingest, serving, store
from pagequarry.plans.quickstart import files_to_answers
from pagequarry.queries.folder import Folder
from pagequarry.runtime import estimated_bytes
from pagequarry.schemas import (
    API_REQUESTS,
    DOC_PAGES,
    DROP_FILES,
    EMBEDDED_CHUNKS,
    QUESTIONS,
    STORED_FILES,
    UPLOADS,
)
from pagequarry.sources.index import EmbedderMismatch, load_published_index
from pagequarry.sources.publishing import Published
from tests.support import (
    assert_same_table,
    timestamp_at,
    data_folder,
    frame,
    physical_plan,
    sorted_rows,
    settings,
)


@pytest.fixture
def data(spark, awkward) -> Folder:
    return Folder(spark, awkward)


def read_jsonl_responses(published: Published) -> dict[int, dict]:
    [folder] = published.folders("responses")
    files = Path(folder.removeprefix("file:")).glob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    return {record["request_id"]: record["response"] for record in records}


def indexed_texts(index: Published) -> list[str]:
    return [
        text
        for (text,) in sorted_rows(
            join_index_tables(load_published_index(index)), "content"
        )
    ]


def test_apply_uploads_writes_receipts_and_rejects_idempotently(spark, data):
    first_run = store.apply_uploads(spark, data.path(UPLOADS), data.writable_store())
    rerun = store.apply_uploads(spark, data.path(UPLOADS), first_run.location)
    assert_same_table(rerun.read("stored_files"), first_run.read("stored_files"))
    assert sorted_rows(rerun.read("rejected_uploads"), "upload_seq", "content") == [
        (10, b"no name"),
        (11, b"empty name"),
    ]
    assert rerun.read("upload_receipts").count() == 9


def test_build_index_overwrites_existing_index_and_quarantines_invalid_chunks(
    spark, data
):
    built = maintain.build_index(
        spark, data.path(EMBEDDED_CHUNKS), data.writable_index()
    )
    reason_counts = {
        "empty_embedding": 1,
        "id_collision": 1,
        "not_finite": 2,
        "null_embedding": 1,
        "wrong_dimension": 1,
    }
    assert built.notes["set_aside"] == reason_counts
    index = load_published_index(built)
    all_chunks_df = join_index_tables(index).unionByName(
        built.read("quarantine").drop("reason")
    )
    assert_same_table(
        all_chunks_df, data.read(EMBEDDED_CHUNKS).dropDuplicates(["chunk_id"])
    )
    assert index.sound and "Exchange" not in physical_plan(index.live_chunks())


def test_validate_chunks_avoids_shuffling_large_batch_with_few_suspect_ids(spark):
    batch_df = Folder(spark, data_folder("sf0.01")).read(EMBEDDED_CHUNKS)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": estimated_bytes(batch_df) // 2}
    ):
        valid_df, quarantined_df = validate_chunks(batch_df)
        assert "Exchange hashpartitioning" not in physical_plan(valid_df)
    for actual, expected in zip((valid_df, quarantined_df), validate_chunks(batch_df)):
        assert_same_table(actual, expected)


@pytest.mark.parametrize(
    "job, table",
    [
        (maintain.append_index, EMBEDDED_CHUNKS),
        (maintain.replace_documents, EMBEDDED_CHUNKS),
        (maintain.prune_index, STORED_FILES),
    ],
    ids=["append", "replace", "prune"],
)
def test_index_maintenance_jobs_are_idempotent(spark, data, job, table):
    first_run = job(spark, data.path(table), data.writable_index())
    rerun = job(spark, data.path(table), first_run.location)
    for name in {"index_vectors", "index_metadata", "quarantine"} & set(
        first_run.tables
    ):
        assert_same_table(rerun.read(name), first_run.read(name))
    assert not load_published_index(rerun).sound


def test_prune_index_deletes_exactly_the_reported_chunks_from_both_tables(spark, data):
    pruned = maintain.prune_index(spark, data.path(STORED_FILES), data.writable_index())
    before = data.index()
    after = load_published_index(pruned)
    deleted_df = pruned.read("pruned_chunks")
    assert_same_table(
        after.vectors, before.vectors.join(deleted_df, "chunk_int_id", "left_anti")
    )
    assert_same_table(
        after.metadata,
        select_metadata(before.metadata.join(deleted_df, "chunk_int_id", "left_anti")),
    )


def test_append_vectors_enforces_index_dimension(spark, data):
    first_run = maintain.append_vectors(
        spark, data.path(EMBEDDED_CHUNKS), data.output()
    )
    assert (first_run.read("index_vectors").count(), first_run.notes["left_out"]) == (
        7,
        6,
    )
    rerun = maintain.append_vectors(
        spark, data.path(EMBEDDED_CHUNKS), first_run.location, skip_known=True
    )
    assert rerun.read("index_vectors").count() == 7
    with pytest.raises(ValueError, match="dimension 384, not 256"):
        maintain.append_vectors(
            spark, data.path(EMBEDDED_CHUNKS), first_run.location, dimension=256
        )


def test_custom_embedding_dimension_propagates_to_index(spark, data):
    embedding = Embedding(partial(hashing_embedder, dimension=16), dimension=16)
    chunks = ingest.ingest_pages(
        spark,
        data.path(DOC_PAGES),
        data.output(),
        ingestion=Ingestion(embedding=embedding),
    )
    built = maintain.build_index(spark, chunks.location, data.output())
    assert (load_published_index(built).dimension, built.notes["set_aside"]) == (16, {})
    with pytest.raises(
        ValueError, match="embedder has dimension 384, but the index has 16"
    ):
        serving.answer_texts(spark, data.path(QUESTIONS), built.location, data.output())


def test_compaction_removes_integrity_errors_and_counts_dropped_rows(spark, data):
    compacted = maintain.compact_index(spark, data.writable_index())
    assert index_faults(load_published_index(compacted)).isEmpty()
    assert compacted.notes["dropped"] == {
        "repeated": {"vectors": 2, "metadata": 0},
        "no_metadata": {"vectors": 3, "metadata": 0},
        "no_vector": {"vectors": 0, "metadata": 1},
        "bad_vector": {"vectors": 4, "metadata": 3},
    }
    assert maintain.compact_index(spark, compacted.location).notes["dropped"] == {}


def test_migration_preserves_chunk_to_vector_mapping(spark, data):
    migrated_df = join_index_tables(
        load_published_index(maintain.migrate_chunk_ids(spark, data.writable_index()))
    )
    retained_df = (
        join_index_tables(data.index())
        .filter("chunk_id <> 'm06'")
        .dropDuplicates(["chunk_id"])
    )
    assert_same_table(migrated_df, chunking.with_chunk_ids(retained_df))


def test_migration_aborts_on_id_collision(spark, data, monkeypatch):
    original_id_to_int64 = chunking.id_to_int64
    monkeypatch.setattr(
        chunking, "id_to_int64", lambda text: original_id_to_int64(text) % 3
    )
    index_path = data.writable_index()
    with pytest.raises(ValueError, match="shared by different chunks"):
        maintain.migrate_chunk_ids(spark, index_path)
    assert Published.open(spark, index_path).version == 1


def test_incremental_ingest_matches_full_ingest_and_embeds_only_new_chunks(spark, data):
    before = ingest.ingest_documents(spark, data.path(STORED_FILES), data.output())
    existing_texts = {
        content for (content,) in sorted_rows(before.read("embedded_chunks"), "content")
    }

    def embed_new_texts_only(texts):
        if existing_texts.intersection(texts):
            raise AssertionError("an unchanged chunk was embedded again")
        return hashing_embedder(texts)

    uploaded = store.apply_uploads(spark, data.path(UPLOADS), data.writable_store())
    full_run = ingest.ingest_documents(spark, uploaded.location, data.output())
    incremental_config = Ingestion(
        embedding=Embedding(embed_new_texts_only, name=Embedding().name)
    )
    for _ in range(2):
        after = ingest.ingest_uploads(
            spark, data.path(UPLOADS), before.location, ingestion=incremental_config
        )
        for name in ("embedded_chunks", "damaged_files"):
            assert_same_table(after.read(name), full_run.read(name))
    assert after.read("chunk_changes").isEmpty()


def test_late_upload_does_not_overwrite_version_from_full_ingest(spark, data):
    uploaded = store.apply_uploads(spark, data.path(UPLOADS), data.writable_store())
    full_run = ingest.ingest_documents(spark, uploaded.location, data.output())
    late_run = ingest.ingest_uploads(
        spark, data.read(UPLOADS).filter("upload_seq in (3, 5)"), full_run.location
    )
    assert late_run.read("chunk_changes").isEmpty()


def test_failed_chunks_are_counted_or_fail_the_job(spark, data):
    def embed_short_texts_only(texts):
        if max(map(len, texts)) > 4000:
            raise ValueError("too long")
        return hashing_embedder(texts)

    def run(on_error):
        ingestion = Ingestion(
            embedding=Embedding(embed_short_texts_only, on_error=on_error)
        )
        return ingest.ingest_pages(
            spark, data.path(DOC_PAGES), data.output(), ingestion=ingestion
        )

    assert run("isolate").notes["failed_chunks"] == 1
    with pytest.raises(Exception, match="too long"):
        run("fail")


def test_reuse_embeddings_writes_backfilled_batch_and_remaining_texts(
    spark, data, awkward
):
    published = ingest.reuse_embeddings(
        spark, data.path(EMBEDDED_CHUNKS), awkward, data.output()
    )
    vectors = dict(
        sorted_rows(published.read("embedded_chunks"), "chunk_id", "embedding")
    )
    assert (vectors["e5"][:2], vectors["e7"][:2], vectors["e2"][:2], vectors["e6"]) == (
        [0, 0.5],
        [2, 2],
        [9, 0],
        None,
    )
    assert sorted_rows(published.read("texts_to_embed")) == [
        ("",),
        ("Shared text",),
        ("the smallest id, but no vector",),
    ]


def test_embed_responses_preserve_input_order(spark, data):
    published = serving.embed_requests(spark, data.path(API_REQUESTS), data.output())
    responses = read_jsonl_responses(published)
    assert responses.keys() == {7, 8} and responses[8] == {"embeddings": []}
    assert responses[7]["embeddings"] == [
        pytest.approx(vector) for vector in hashing_embedder(["b", "", "b", "a b"])
    ]
    assert sorted_rows(published.read("rejected_requests"), "body", "reason") == [
        ('{"texts": ["a", null]}', "bad_text_list")
    ]


def test_search_responses_contain_nested_results(spark, data, awkward):
    published = serving.search_requests(
        spark, data.path(API_REQUESTS), awkward, data.output(), reembed=True
    )
    expected = {request_id: {"results": []} for request_id in (0, 3, 5)}
    fields = ["rank", "score", "content", "source"]
    for request_id, *result in sorted_rows(
        published.read("results"), "request_id", *fields
    ):
        expected[request_id]["results"].append(dict(zip(fields, result)))
    assert read_jsonl_responses(published) == expected


def test_generator_instruction_and_token_limit_are_configurable(spark, data):
    generation = Generation(
        lambda prompts, limit: [f" {prompt[:limit]}\n" for prompt in prompts],
        "Be brief.",
        8,
    )
    published = serving.generate_requests(
        spark, data.path(API_REQUESTS), data.output(), generation=generation
    )
    assert read_jsonl_responses(published) == dict.fromkeys(
        [10, 11, 12], {"answer": "Be brief"}
    )


def test_search_reports_invalid_questions_and_orphan_hits(spark, data, awkward):
    published = serving.search_questions(
        spark, data.path(QUESTIONS), awkward, data.output()
    )
    expected_reasons = {
        7: "bad_top_k",
        9: "null_query",
        10: "null_embedding",
        11: "not_finite",
        12: "wrong_dimension",
    }
    assert (
        dict(sorted_rows(published.read("invalid_questions"), "query_id", "reason"))
        == expected_reasons
    )
    assert sorted_rows(published.read("orphan_hits"))[0] == (-3, 1, 70, 0)


def test_checkpointed_answers_are_not_regenerated_on_resume(
    spark, data, awkward, tmp_path
):
    def fail_after_first_checkpoint(prompts, limit):
        if list(tmp_path.glob("_versions/*.json")):
            raise RuntimeError("stopped")
        return ["before"] * len(prompts)

    def run(model):
        return serving.answer_questions(
            spark,
            data.path(QUESTIONS),
            awkward,
            str(tmp_path),
            save_every=3,
            generation=Generation(model),
        )

    with pytest.raises(Exception, match="stopped"):
        run(fail_after_first_checkpoint)
    saved_answers = dict(
        sorted_rows(
            Published.open(spark, str(tmp_path)).read("answers"), "query_id", "answer"
        )
    )
    resumed = run(lambda prompts, limit: ["after"] * len(prompts))
    assert len(saved_answers) == 3
    expected = [
        (query_id, saved_answers.get(query_id, "after"))
        for query_id in (-3, 1, 2, 5, 6, 8)
    ]
    assert sorted_rows(resumed.read("answers"), "query_id", "answer") == expected
    assert (
        sorted_rows(
            run(lambda prompts, limit: ["anew"] * len(prompts)).read("answers"),
            "answer",
        )
        == [("anew",)] * 6
    )


def test_refresh_regenerates_only_changed_prompts_and_drops_deleted_questions(
    spark, data, awkward
):
    saved = serving.answer_questions(
        spark, data.path(QUESTIONS), awkward, data.output()
    )
    edited_df = (
        data.read(QUESTIONS)
        .filter("query_id <> 5")
        .withColumn("query", F.expr("if(query_id = 2, 'other', query)"))
    )
    before = sorted_rows(saved.read("answers"), "query_id", "answer")
    expected = [
        (query_id, "anew" if query_id == 2 else answer)
        for query_id, answer in before
        if query_id != 5
    ]
    for expected_replaced in ([(2,)], []):
        generation = Generation(
            lambda prompts, limit: ["anew"] * len(expected_replaced)
        )
        refreshed = serving.refresh_answers(
            spark, edited_df, awkward, saved.location, generation=generation
        )
        assert sorted_rows(refreshed.read("answers"), "query_id", "answer") == expected
        assert (
            sorted_rows(refreshed.read("replaced_answers"), "query_id")
            == expected_replaced
        )


def test_oversized_response_fails_only_its_own_request(spark, data, awkward):
    bodies = ['{"query": "a", "top_k": 1}', '{"query": "a", "top_k": 2147483647}']
    rows = [
        (n, timestamp_at(), None, "/search" if n < 2 else "/answer", bodies[n % 2])
        for n in range(4)
    ]
    requests_df = frame(spark, API_REQUESTS, rows)
    max_content_bytes = max(
        len(content.encode())
        for (content,) in sorted_rows(data.index().metadata, "content")
    )
    with settings(spark, {limits.REPLY_BYTES.key: max_content_bytes + 200}):
        searched = serving.search_requests(
            spark, requests_df, awkward, data.output(), reembed=True
        )
        answered = serving.answer_requests(
            spark, requests_df, awkward, data.output(), reembed=True
        )
    for published, first_request_id in ((searched, 0), (answered, 2)):
        assert list(read_jsonl_responses(published)) == [first_request_id]
        assert sorted_rows(published.read("failed_requests")) == [
            (first_request_id + 1, "reply_too_large")
        ]
    assert searched.read("results").count() == 1 + data.index().metadata.count()


def test_index_retains_embedder_name_and_rejects_mismatches(spark, data):
    other_embedding = Embedding(name="other")
    questions_path = data.path(QUESTIONS)
    index_path = maintain.switch_embedder(
        spark, data.location, data.output(), embedding=other_embedding
    ).location
    assert (
        maintain.prune_index(spark, data.path(STORED_FILES), index_path).notes[
            "embedder"
        ]
        == "other"
    )
    chunks_path = ingest.ingest_pages(
        spark, data.path(DOC_PAGES), data.output()
    ).location
    for run_job in (
        lambda: serving.answer_texts(spark, questions_path, index_path, data.output()),
        lambda: serving.search_requests(
            spark, data.path(API_REQUESTS), index_path, data.output()
        ),
        lambda: serving.search_questions(
            spark, questions_path, index_path, data.output(), embedder="stand_in"
        ),
        lambda: maintain.append_index(spark, chunks_path, index_path),
        lambda: maintain.replace_documents(spark, chunks_path, index_path),
        lambda: maintain.index_uploads(spark, data.path(UPLOADS), index_path),
        lambda: maintain.sync_folder_index(spark, data.path(STORED_FILES), index_path),
    ):
        with pytest.raises(EmbedderMismatch, match="'other'.*'stand_in'"):
            run_job()
    assert Published.open(spark, index_path).version == 2


def test_folder_sync_updates_index_and_parses_only_changed_files(spark, data, tmp_path):
    def extract_changed_only(content):
        assert content != b"same"
        return form_feed_pages(content)

    # Synthetic files; the byte 0xFF simulates corruption.
    snapshots = {
        "monday": {
            "same": b"same",
            "edited": b"one\ftwo",
            "emptied": b"x",
            "gone": b"y\f\xff",
            "broken": b"z",
        },
        "tuesday": {
            "same": b"same",
            "edited": b"one\fsix",
            "emptied": b"",
            "new": b"n",
            "broken": b"\xff",
        },
    }
    for day, files in snapshots.items():
        (tmp_path / day).mkdir()
        for name, content in files.items():
            (tmp_path / day / f"{name}.pdf").write_bytes(content)
    index_path = maintain.sync_folder_index(
        spark, f"{tmp_path}/monday", data.output(), raw_folder=True
    ).location
    ingestion = Ingestion(extract_changed_only)
    for n_changes in (6, 0):
        published = maintain.sync_folder_index(
            spark,
            f"{tmp_path}/tuesday",
            index_path,
            raw_folder=True,
            ingestion=ingestion,
        )
        assert indexed_texts(published) == ["n", "one", "same", "six"]
        assert sorted_rows(published.read("damaged_files"), "source") == [
            ("broken.pdf",)
        ]
        assert published.read("chunk_changes").count() == n_changes

    file_versions = [
        ("/data/edited.pdf", timestamp_at(days=1), b"ten"),
        ("/data/edited.pdf", timestamp_at(), b"old"),
    ]
    published = maintain.index_documents(
        spark, frame(spark, STORED_FILES, file_versions), index_path
    )
    assert indexed_texts(published) == ["n", "same", "ten"]


def test_restart_skips_completed_stages(spark, data, tmp_path):
    def run(run_id, **options):
        questions_path = data.path(QUESTIONS)
        files_path = data.path(DROP_FILES)
        files_to_answers(
            spark,
            "/drop",
            questions_path,
            str(tmp_path),
            run_id,
            files=files_path,
            **options,
        )

    def get_stage_versions():
        stages = ("store", "chunks", "index", "answers")
        return [
            Published.open(spark, f"{tmp_path}/{stage}").version for stage in stages
        ]

    with pytest.raises(Exception, match="expected an answer"):
        run("monday", generation=Generation(lambda prompts, limit: []))
    assert get_stage_versions() == [1, 1, 1, 0]
    run("monday")
    assert get_stage_versions() == [1, 1, 1, 1]
    run("tuesday")
    assert get_stage_versions() == [2, 2, 2, 2]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, data):
    def fail_on_first_attempt(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the worker was lost")
        return hashing_embedder(texts)

    flaky_config = Ingestion(embedding=Embedding(fail_on_first_attempt))
    retried = ingest.ingest_documents(
        spark, data.path(STORED_FILES), data.output(), ingestion=flaky_config
    )
    baseline = ingest.ingest_documents(spark, data.path(STORED_FILES), data.output())
    assert_same_table(retried.read("embedded_chunks"), baseline.read("embedded_chunks"))


def test_cli_runs_jobs_with_options(
    spark, data, awkward, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    options = ["--extractor=stand-in", "--chunk-size=100", "--overlap=0"]
    cli.main(
        ["ingest-documents", data.path(STORED_FILES), f"{tmp_path}/chunks", *options]
    )
    cli.main(["build-index", f"{tmp_path}/chunks", f"{tmp_path}/index"])
    cli.main(["run-query", "index.index_faults", awkward, f"{tmp_path}/faults"])
    _, index_output, query_output = (
        json.loads(line) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        spark.read.parquet(*index_output["tables"]["index_metadata"]["folders"])
        .filter("source = 'a.pdf'")
        .count()
        == 5
    )
    assert spark.read.parquet(*query_output["tables"]["result"]["folders"]).count() == 8


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out
