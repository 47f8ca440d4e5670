import pytest

from pagequarry.operators.chunking import (
    Chunking,
    chunk_pages,
    build_ingest_report,
    rebuild_pages,
    expand_chunk_context,
)
from pagequarry.schemas import DOC_PAGES
from tests.support import frame, numbered_words, physical_plan, sorted_rows

CHUNKING_CONFIGS = [
    Chunking(),
    Chunking(7, 0),
    Chunking(7, 3),
    Chunking(7, 6),
    Chunking(1, 0),
]


def make_pages_df(spark, word_counts):
    return frame(
        spark,
        DOC_PAGES,
        [
            ("a.pdf", word_count, numbered_words(word_count))
            for word_count in word_counts
        ],
    )


def test_window_lengths(spark):
    expected = {
        1: [1],
        150: [150],
        151: [151, 1],
        200: [200, 50],
        201: [200, 51],
        301: [200, 151, 1],
    }
    chunks = chunk_pages(make_pages_df(spark, [0, *expected]))
    actual = {}
    for page_num, chunk_index, content in sorted_rows(
        chunks, "page_num", "chunk_index", "content"
    ):
        assert chunk_index == len(actual.setdefault(page_num, []))
        actual[page_num].append(len(content.split()))
    assert actual == expected


@pytest.mark.parametrize("size, overlap", [(200, 200), (200, -1), (0, 0), (50, 200)])
def test_rejects_invalid_size_and_overlap(size, overlap):
    with pytest.raises(ValueError, match="overlap"):
        Chunking(size, overlap)


def test_chunk_ids_ignore_whitespace_but_depend_on_source_and_page(spark):
    rows = [
        ("a.pdf", 1, "one two"),
        ("a.pdf", 1, "\n one two\r\n"),
        ("a.pdf", 2, "one two"),
        ("b.pdf", 1, "one two"),
    ]
    assert (
        len(
            set(
                sorted_rows(
                    chunk_pages(frame(spark, DOC_PAGES, rows)),
                    "chunk_id",
                    "chunk_int_id",
                )
            )
        )
        == 3
    )


@pytest.mark.parametrize("chunking", CHUNKING_CONFIGS, ids=str)
def test_chunks_round_trip_to_pages_and_match_ingest_report(spark, chunking):
    pages = make_pages_df(spark, [*range(1, 16), 150, 151, 200, 201, 350, 351])
    chunks = chunk_pages(pages, chunking)
    assert sorted_rows(
        rebuild_pages(chunks, chunking), *DOC_PAGES.columns
    ) == sorted_rows(pages)
    word_counts = [
        len(content.split()) for (content,) in sorted_rows(chunks, "content")
    ]
    assert sorted_rows(
        build_ingest_report(pages, chunking), "n_chunks", "embedded_words"
    ) == [(len(word_counts), sum(word_counts))]


def test_expanded_chunk_is_contiguous_span_of_page(spark):
    chunks = chunk_pages(make_pages_df(spark, [520]))
    spans = [(0, 350), (0, 500), (150, 520), (300, 520)]
    expected = [
        (chunk_index, numbered_words(end - start, start))
        for chunk_index, (start, end) in enumerate(spans)
    ]
    assert (
        sorted_rows(expand_chunk_context(chunks, chunks), "chunk_index", "passage")
        == expected
    )


def test_chunking_avoids_shuffles_and_python_udfs_and_splits_each_page_once(spark):
    plan = physical_plan(
        chunk_pages(
            spark.range(3).selectExpr(
                "'a' as source", "1 as page_num", "string(id) as text"
            )
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("split(") == 1
