"""Test that each streaming job matches its batch equivalent despite out-of-order data, duplicates and restarts."""

import json
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from pagequarry.operators.embedding import Embedding
from pagequarry.operators.generation import Generation
from pagequarry.operators.indexing import (
    index_faults,
    diff_inventory,
    join_index_tables,
)
from pagequarry.plans.index import append_index
from pagequarry.queries import ingest_sql, serving_sql, store_sql, streams_sql
from pagequarry.queries.folder import Folder
from pagequarry.queries.store import store_listing
from pagequarry.schemas import (
    API_REQUESTS,
    EMBEDDED_CHUNKS,
    HIT_LOG,
    QUESTIONS,
    STORED_FILES,
    UPLOADS,
    Table,
)
from pagequarry.sources.index import load_published_index
from pagequarry.sources.publishing import Published, TableError
from pagequarry.streaming import indexing, monitoring, serving
from pagequarry.streaming.running import Pace
from tests.awkward_tables import TABLES
from tests.support import (
    RAW_DOCUMENTS,
    assert_same_table,
    timestamp_at,
    sorted_rows,
    run_sql,
    padded_vector,
    write_rows,
)


class CrashAfterPublishing(Pace):
    """Fail a stream after a micro-batch is published but before Spark commits it to the checkpoint."""

    def start(self, df, output, name, process_batch, mode="append"):
        def process_and_crash(batch_df):
            process_batch(batch_df)
            raise RuntimeError("stopped on purpose")

        return super().start(df, output, name, process_and_crash, mode)


@dataclass
class Delivery:
    data: Folder
    inbox: Path

    def through(
        self, job: Callable, tables: list[Table], *locations: str, **options
    ) -> Published:
        """Run the job on the tables in two shuffled, overlapping batches, with a crash and restart in between."""
        source_paths = [str(self.inbox / table.name) for table in tables]
        for batch_number in (0, 1):
            for table in tables:
                rows = TABLES[table.name][1]
                rows = random.Random(4).sample(rows, len(rows))
                batch_rows = (
                    rows[len(rows) // 3 :] if batch_number else rows[: len(rows) // 2]
                )
                write_rows(
                    self.inbox / table.name / f"{batch_number}.parquet",
                    table,
                    batch_rows,
                )
            trigger = Pace() if batch_number else CrashAfterPublishing()
            try:
                job(
                    self.data.spark, *source_paths, *locations, pace=trigger, **options
                ).awaitTermination()
            except StreamingQueryException as error:
                assert batch_number == 0 and "stopped on purpose" in str(error), error
        return Published.open(self.data.spark, locations[-1])

    def check(self, actual_df: DataFrame, expected_sql: str) -> None:
        assert_same_table(actual_df, run_sql(self.data.location, expected_sql))


def uploads(delivery: Delivery):
    published = delivery.through(
        indexing.stream_uploads, [UPLOADS], delivery.data.writable_store()
    )
    delivery.check(store_listing(published), store_sql.STORE_AFTER_UPLOADS)
    delivery.check(published.read("upload_receipts"), store_sql.UPLOAD_RECEIPTS)
    assert published.read("rejected_uploads").count() == 2


def ingest(delivery: Delivery):
    published = delivery.through(
        indexing.stream_ingest, [STORED_FILES], delivery.data.output()
    )
    delivery.check(
        join_index_tables(load_published_index(published)), ingest_sql.EMBEDDED_STORE
    )
    delivery.check(
        published.read("damaged_files").drop("error"), ingest_sql.EXTRACTION_ERRORS
    )


def reindex(delivery: Delivery):
    published = delivery.through(
        indexing.stream_reindex_uploads, [UPLOADS], delivery.data.output()
    )
    delivery.check(
        join_index_tables(load_published_index(published)),
        streams_sql.LATEST_UPLOAD_CHUNKS,
    )
    assert sorted_rows(published.read("damaged_files"), "source", "pages_read") == [
        ("fresh.pdf", 1)
    ]


def index_append(delivery: Delivery):
    published = delivery.through(
        indexing.stream_index_append, [EMBEDDED_CHUNKS], delivery.data.writable_index()
    )
    diff_df = diff_inventory(delivery.data.index(), load_published_index(published))
    delivery.check(diff_df.drop("chunk_id", "source"), streams_sql.INDEX_GROWTH)
    assert published.read("quarantine").filter("reason <> 'id_collision'").count() == 5


def search(delivery: Delivery):
    published = delivery.through(
        serving.stream_search,
        [QUESTIONS],
        delivery.data.location,
        delivery.data.output(),
    )
    delivery.check(
        published.read("results").drop("index_version"), serving_sql.QUESTION_RESULTS
    )
    assert published.read("invalid_questions").count() == 5


def answers(delivery: Delivery):
    data = delivery.data
    published = delivery.through(
        serving.stream_answers,
        [API_REQUESTS],
        data.location,
        data.output(),
        reembed=True,
    )
    delivery.check(
        published.read("answers").drop("sources"), serving_sql.REQUEST_ANSWERS
    )
    assert published.read("rejected_requests").count() == 2


def all_routes(delivery: Delivery):
    data = delivery.data
    published = delivery.through(
        serving.stream_serve_requests,
        [API_REQUESTS],
        data.location,
        data.output(),
        reembed=True,
    )
    delivery.check(published.read("replies"), streams_sql.REPLY_ITEMS)
    for table, predicate in (
        ("responses", "accepted"),
        ("rejected_requests", "not accepted"),
    ):
        expected_sql = f"select request_id from ({serving_sql.REQUEST_VALIDATION_RESULTS}) where {predicate}"
        delivery.check(published.read(table).select("request_id"), expected_sql)


def standing_questions(delivery: Delivery):
    data = delivery.data
    published = delivery.through(
        serving.stream_standing_questions,
        [EMBEDDED_CHUNKS],
        data.path(QUESTIONS),
        data.output(),
    )
    delivery.check(
        published.read("best_passages").drop("chunk_int_id"),
        streams_sql.BEST_NEW_PASSAGES,
    )


def request_counts(delivery: Delivery):
    published = delivery.through(
        monitoring.stream_request_counts, [API_REQUESTS], delivery.data.output()
    )
    delivery.check(published.read("hourly_load"), streams_sql.HOURLY_LOAD)


def request_outcomes(delivery: Delivery):
    published = delivery.through(
        monitoring.stream_request_outcomes,
        [API_REQUESTS, HIT_LOG],
        delivery.data.output(),
    )
    delivery.check(published.read("outcomes"), streams_sql.REQUEST_OUTCOMES)


STREAMS = [
    all_routes,
    answers,
    reindex,
    index_append,
    uploads,
    ingest,
    search,
    standing_questions,
    request_counts,
    request_outcomes,
]


@pytest.fixture(scope="module")
def running(request, spark, awkward, tmp_path_factory):
    """Run the selected streams concurrently, since each leaves most cores idle on such small inputs."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected = [
        item.callspec.params["stream"]
        for item in module_items
        if "stream" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        data = Folder(spark, awkward)
        yield {
            stream: pool.submit(
                stream, Delivery(data, tmp_path_factory.mktemp("inbox"))
            )
            for stream in selected
        }


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_stream_matches_batch_despite_reordering_duplicates_and_crash(running, stream):
    running[stream].result()


def test_reindex_replaces_old_chunks_and_ignores_stale_uploads(spark, tmp_path):
    versions = [(2, b"a\fb", ["a", "b"]), (4, b"a", ["a"]), (9, b"", []), (5, b"c", [])]
    for batch_number, (upload_id, content, expected) in enumerate(versions):
        write_rows(
            tmp_path / "in" / f"{batch_number}.parquet",
            UPLOADS,
            [(upload_id, timestamp_at(), "f.pdf", content)],
        )
        indexing.stream_reindex_uploads(
            spark, f"{tmp_path}/in", f"{tmp_path}/index"
        ).awaitTermination()
        index = load_published_index(Published.open(spark, f"{tmp_path}/index"))
        assert [
            text for (text,) in sorted_rows(join_index_tables(index), "content")
        ] == expected


def test_ingest_indexes_raw_files_incrementally(spark, raw_folder, tmp_path):
    trigger = Pace(files_per_batch=4)
    indexing.stream_ingest(
        spark, str(raw_folder), f"{tmp_path}/index", raw_folder=True, pace=trigger
    ).awaitTermination()
    index = load_published_index(Published.open(spark, f"{tmp_path}/index"))
    assert sorted_rows(index.metadata, "source", "content") == [
        (name, name) for name in RAW_DOCUMENTS
    ]
    assert index.version == 2 and index.sound and index_faults(index).isEmpty()


def test_model_failure_does_not_affect_other_requests(spark, awkward, tmp_path):
    def fail_on_poison(model):
        def wrapper(texts, *options):
            assert not any("poison" in text for text in texts)
            return model(texts, *options)

        return wrapper

    bodies = {
        "/embed": '"texts": ["a", "%s"]',
        "/search": '"query": "%s"',
        "/answer": '"query": "%s"',
    }
    bodies["/generate"] = '"query": "a", "retrieved_contexts": ["%s"]'
    requests = [
        (route, "{" + body % word + "}")
        for word in ("fine", "poison")
        for route, body in bodies.items()
    ]
    input_path = write_rows(
        tmp_path / "in.parquet",
        API_REQUESTS,
        [(n, timestamp_at(), None, *row) for n, row in enumerate(requests)],
    )
    models = {
        "embedding": Embedding(fail_on_poison(Embedding().model)),
        "generation": Generation(fail_on_poison(Generation().model)),
    }
    serving.stream_serve_requests(
        spark, input_path, awkward, f"{tmp_path}/out", reembed=True, **models
    ).awaitTermination()
    published = Published.open(spark, f"{tmp_path}/out")
    response_keys = [
        (n, *json.loads(text)) for n, text in sorted_rows(published.read("responses"))
    ]
    assert response_keys == list(
        enumerate(["embeddings", "results", "answer", "answer"])
    )
    assert sorted_rows(published.read("failed_requests")) == list(
        enumerate(["embedder_failed"] * 3 + ["generator_failed"], 4)
    )
    assert (
        sorted_rows(published.read("replies").filter("request_id >= 4"), "item")
        == [(0,)] * 4
    )


def test_running_search_picks_up_new_index_versions(spark, awkward, tmp_path):
    data = Folder(spark, awkward)
    index_path = data.writable_index()

    def submit_question(query_id: int) -> None:
        staging_path = Path(
            write_rows(
                tmp_path / "in" / ".draft",
                QUESTIONS,
                [(query_id, timestamp_at(), "q", 1, padded_vector(0.3))],
            )
        )
        staging_path.rename(staging_path.with_name(f"{query_id}.parquet"))

    submit_question(1)
    trigger = Pace("50 milliseconds")
    stream = serving.stream_search(
        spark,
        f"{tmp_path}/in",
        index_path,
        f"{tmp_path}/out",
        follow=True,
        pace=trigger,
    )
    try:
        stream.processAllAvailable()
        append_index(spark, data.path(EMBEDDED_CHUNKS), index_path)
        submit_question(2)
        # Call twice: the first call may return after a directory listing that began before the new file arrived.
        stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()
    results_df = Published.open(spark, f"{tmp_path}/out").read("results")
    assert sorted_rows(results_df, "query_id", "chunk_int_id", "index_version") == [
        (1, -7, 1),
        (2, -100, 2),
    ]


def test_search_fails_to_start_when_index_is_missing(spark, awkward, tmp_path):
    with pytest.raises(TableError, match="missing"):
        serving.stream_search(
            spark,
            Folder(spark, awkward).path(QUESTIONS),
            str(tmp_path),
            f"{tmp_path}/out",
        )
