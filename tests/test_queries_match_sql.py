"""Check that each deterministic query returns the same rows as its brute-force reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pagequarry.queries import (
    evaluation,
    evaluation_sql,
    index,
    index_sql,
    ingest,
    ingest_sql,
    logs,
    logs_sql,
    serving,
    serving_sql,
    steps,
    steps_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from tests.support import (
    LARGE_PLAN_CONF,
    assert_same_table,
    data_folder,
    run_sql,
    settings,
)

SQL_BY_QUERY = {
    store.bulk_load_folder: store_sql.STORE_AFTER_LOAD,
    store.apply_uploads: store_sql.STORE_AFTER_UPLOADS,
    store.list_store: store_sql.STORE_LISTING,
    store.upload_history: store_sql.UPLOAD_HISTORY,
    store.upload_receipts: store_sql.UPLOAD_RECEIPTS,
    ingest.extract_pages: ingest_sql.STORED_PAGES,
    ingest.chunk_pages: ingest_sql.PAGE_CHUNKS,
    ingest.ingest_documents: ingest_sql.EMBEDDED_STORE,
    ingest.ingest_pages: ingest_sql.EMBEDDED_PAGES,
    ingest.incremental_ingest: ingest_sql.CHUNK_CHANGES,
    ingest.embed_texts: ingest_sql.NEW_VECTORS,
    ingest.embed_despite_failures: ingest_sql.VECTORS_OR_FAILURES,
    ingest.reuse_embeddings: ingest_sql.REUSED_VECTORS,
    ingest.rebuild_pages: ingest_sql.REBUILT_PAGES,
    ingest.ingest_report: ingest_sql.INGEST_REPORT,
    index.build_index: index_sql.FRESH_INDEX,
    index.write_vectors: index_sql.FRESH_VECTORS,
    index.write_metadata: index_sql.FRESH_METADATA,
    index.append_index: index_sql.EXTENDED_INDEX,
    index.append_vectors: index_sql.APPENDED_VECTORS,
    index.replace_documents: index_sql.UPSERTED_INDEX,
    index.prune_index: index_sql.PRUNED_CHUNKS,
    index.compact_index: index_sql.COMPACTED_INDEX,
    index.migrate_chunk_ids: index_sql.ID_MAP,
    index.sync_folder_index: index_sql.SYNCED_CHUNKS,
    index.switch_embedder: index_sql.HITS_OR_REJECTIONS,
    index.index_faults: index_sql.INDEX_INTEGRITY_ERRORS,
    index.vector_dimensions: index_sql.VECTOR_PROFILE,
    index.store_index_coverage: index_sql.STORE_COVERAGE,
    serving.parse_requests: serving_sql.REQUEST_VALIDATION_RESULTS,
    serving.embed_requests: serving_sql.REQUESTED_VECTORS,
    serving.search_requests: serving_sql.REQUEST_RESULTS,
    serving.generate_requests: serving_sql.GENERATED_ANSWERS,
    serving.answer_requests: serving_sql.REQUEST_ANSWERS,
    serving.search_questions: serving_sql.QUESTION_RESULTS,
    serving.answer_questions: serving_sql.QUESTION_ANSWERS,
    serving.refresh_answers: serving_sql.REFRESHED_ANSWERS,
    serving.search_question_texts: serving_sql.QUESTION_TEXT_RESULTS,
    serving.answer_question_texts: serving_sql.QUESTION_TEXT_ANSWERS,
    serving.files_to_answers: serving_sql.ANSWERS_FROM_FILES,
    logs.attach_metadata: logs_sql.LOGGED_RESULTS,
    logs.orphan_hits: logs_sql.ORPHAN_IDS,
    logs.build_prompts: logs_sql.LOGGED_PROMPTS,
    logs.fit_prompt_budget: logs_sql.PROMPTS_WITHIN_BUDGET,
    logs.answer_logged_prompts: logs_sql.LOGGED_ANSWERS,
    logs.expand_hit_context: logs_sql.EXPANDED_HITS,
    logs.lost_hit_report: logs_sql.DAILY_HIT_BREAKDOWN,
    logs.source_usage: logs_sql.SOURCE_USAGE,
    logs.coverage_gaps: logs_sql.COVERAGE_GAPS,
    logs.frequent_questions: logs_sql.FREQUENT_QUESTIONS,
    evaluation.retrieval_quality: evaluation_sql.RETRIEVAL_QUALITY,
    evaluation.compare_embedders: evaluation_sql.EMBEDDER_AGREEMENT,
    evaluation.refresh_impact: evaluation_sql.REFRESH_IMPACT,
    evaluation.chunking_sweep: evaluation_sql.CHUNKING_TRIALS,
    streams.stream_uploads: store_sql.STORE_AFTER_UPLOADS,
    streams.stream_ingest: ingest_sql.EMBEDDED_STORE,
    streams.stream_reindex_uploads: streams_sql.LATEST_UPLOAD_CHUNKS,
    streams.stream_index_append: streams_sql.INDEX_GROWTH,
    streams.stream_search: serving_sql.QUESTION_RESULTS,
    streams.stream_answers: serving_sql.REQUEST_ANSWERS,
    streams.stream_serve_requests: streams_sql.REPLY_ITEMS,
    streams.stream_standing_questions: streams_sql.BEST_NEW_PASSAGES,
    streams.stream_request_counts: streams_sql.HOURLY_LOAD,
    streams.stream_request_outcomes: streams_sql.REQUEST_OUTCOMES,
    steps.source_names: steps_sql.SOURCE_NAMES,
    steps.pages_with_words: steps_sql.NON_BLANK_PAGES,
    steps.page_words: steps_sql.PAGE_WORDS,
    steps.stripped_pages: steps_sql.STRIPPED_PAGES,
    steps.chunk_ordinals: steps_sql.CHUNK_ORDINALS,
    steps.page_windows: steps_sql.PAGE_WINDOWS,
    steps.flatten_chunks: steps_sql.FLAT_CHUNKS,
    steps.derived_chunk_ids: steps_sql.DERIVED_CHUNK_IDS,
    steps.index_keys: steps_sql.INDEX_KEYS,
    steps.embed_chunks: steps_sql.REEMBEDDED_BATCH,
    steps.embed_queries: steps_sql.QUESTION_VECTORS,
    steps.scan_embedded_chunks: steps_sql.STAGED_BATCH,
    steps.write_embedded_chunks: steps_sql.STAGED_BATCH,
    steps.project_vectors: steps_sql.BATCH_VECTORS,
    steps.dimension_range: steps_sql.DIMENSION_RANGE,
    steps.labelled_distances: steps_sql.LABELLED_DISTANCES,
    steps.valid_hits: steps_sql.VALID_HITS,
    steps.rank_hits: steps_sql.RANKED_HITS,
    steps.top_k: steps_sql.TOP_K_HITS,
    steps.collect_contexts: steps_sql.CONTEXTS_BY_REQUEST,
    steps.context_blocks: steps_sql.CONTEXT_BLOCKS,
    steps.supplied_prompts: steps_sql.SUPPLIED_PROMPTS,
}

# These queries have no lookup joins or vector searches, so their plan does not depend on input size.
SINGLE_PLAN_QUERIES = [
    store.list_store,
    ingest.extract_pages,
    ingest.chunk_pages,
    ingest.ingest_documents,
    ingest.ingest_pages,
    ingest.embed_texts,
    ingest.embed_despite_failures,
    ingest.ingest_report,
    index.append_vectors,
    index.migrate_chunk_ids,
    index.index_faults,
    index.vector_dimensions,
    index.store_index_coverage,
    serving.parse_requests,
    serving.embed_requests,
    serving.generate_requests,
    logs.frequent_questions,
    steps.source_names,
    steps.pages_with_words,
    steps.page_words,
    steps.stripped_pages,
    steps.chunk_ordinals,
    steps.page_windows,
    steps.flatten_chunks,
    steps.derived_chunk_ids,
    steps.index_keys,
    steps.embed_chunks,
    steps.embed_queries,
    steps.scan_embedded_chunks,
    steps.write_embedded_chunks,
    steps.project_vectors,
    steps.dimension_range,
    steps.valid_hits,
    steps.context_blocks,
    steps.supplied_prompts,
]
LARGE_PLAN_QUERIES = [
    query for query in SQL_BY_QUERY if query not in SINGLE_PLAN_QUERIES
]


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Run the class's selected queries in a thread pool, since one query on small tables leaves most cores idle."""

    def run_query_and_sql(query):
        return query(spark, folder).toArrow(), run_sql(folder, SQL_BY_QUERY[query])

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with settings(spark, request.cls.session_settings), ThreadPoolExecutor(5) as pool:
        yield {
            query: pool.submit(run_query_and_sql, query) for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def folder(request, awkward) -> str:
    return awkward if request.cls is TestOnAwkwardRows else data_folder("sf0.01")


class TestOnTheSampleTables:
    session_settings = {}

    @pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
    def test_matches_reference_sql(self, results, query):
        assert_same_table(*results[query].result())


class TestOnAwkwardRows(TestOnTheSampleTables):
    pass


class TestWithThePlansForLargeInputs:
    session_settings = LARGE_PLAN_CONF

    @pytest.mark.parametrize("query", LARGE_PLAN_QUERIES, ids=name_of)
    def test_matches_reference_sql(self, results, query):
        assert_same_table(*results[query].result())
