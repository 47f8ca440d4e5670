from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagequarry.llm.line_dedup import remove_repeated_units, find_repeated_units
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import sorted_rows

LINE = "the same five words here"


def test_keeps_only_first_occurrence_of_each_line(spark, either_plan):
    texts = [
        "\n".join([*(generate_text(seed * i % 41, 3 + i) for i in range(7)), LINE])
        for seed in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{LINE}\n" * 20_000]
    actual = collect_by_id(
        remove_repeated_units(make_documents_df(spark, texts), passage_words=None)
    )
    seen = set()
    counts = Counter(
        tuple(line.lower().split())
        for text in texts
        for line in (text or "").split("\n")
    )
    for doc_id, text in enumerate(texts):
        expected_text, removed_spans, start = "", [], 0
        for line in (text or "").split("\n"):
            end = min(start + len(line) + 1, len(text or ""))
            words = tuple(line.lower().split())
            is_short_and_rare = (
                len(words) < 5
                and len("".join(words).encode()) < 16
                and counts[words] <= 3
            )
            if words and words in seen and not is_short_and_rare:
                is_adjacent = removed_spans and removed_spans[-1]["end"] == start
                removed_spans.append(
                    {
                        "start": removed_spans.pop()["start"] if is_adjacent else start,
                        "end": end,
                    }
                )
            else:
                expected_text += (text or "")[start:end]
            seen.add(words)
            start = end
        assert (actual[doc_id]["text"], actual[doc_id]["removed"]) == (
            text and expected_text,
            removed_spans,
        )


def test_keeps_frequent_short_footer_only_in_first_document(spark, either_plan):
    bodies = [f"{generate_text(seed, 12)}\n\n" for seed in range(300)]
    texts = [f"Home\n{body}Back to top" for body in bodies]
    actual = sorted_rows(
        remove_repeated_units(make_documents_df(spark, texts)), "doc_id", "text"
    )
    assert actual == list(enumerate([texts[0], *bodies[1:]]))


@pytest.mark.parametrize("unit", ["line", "paragraph"])
def test_removes_duplicate_paragraph_without_spaces(spark, unit):
    # Synthetic Japanese text.
    paragraph = "この段落には空白がなく、二つの文書にそのまま現れます。"
    docs_df = make_documents_df(spark, [f"one\n\n{paragraph}", f"two\n\n{paragraph}"])
    assert sorted_rows(remove_repeated_units(docs_df, unit), "doc_id", "text") == [
        (0, f"one\n\n{paragraph}"),
        (1, "two\n\n"),
    ]


def test_keeps_short_duplicate_lines_only_when_rare(spark, either_plan):
    rows = [(0, "Yes.\nNo."), (1, "Yes.\nNo."), *[(2, "Yes.\nNo.")] * 200, (3, "no.")]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA)
    assert set(sorted_rows(find_repeated_units(docs_df), "doc_id", "start")) == {
        (1, 5),
        (2, 5),
        (3, 0),
    }
    all_duplicates = {(1, 0), (1, 5), (2, 0), (2, 5), (3, 0)}
    assert (
        set(sorted_rows(find_repeated_units(docs_df, min_words=1), "doc_id", "start"))
        == all_duplicates
    )


def test_removes_duplicate_passage_within_line_and_preserves_surrounding_text(spark):
    passages = [generate_text(seed, 50 + 7 * seed) for seed in range(20)]
    contexts = [
        (f"{generate_text(100 + i, i)} <{i} ", f" {i}> {generate_text(200 + i, 70)}")
        for i in range(60)
    ]
    texts = [
        prefix + passages[i % 20] + suffix
        for i, (prefix, suffix) in enumerate(contexts)
    ]
    actual = collect_by_id(
        remove_repeated_units(
            make_documents_df(spark, [*texts, "a b " * 5000, *EDGE_CASE_TEXTS])
        )
    )
    assert [actual[doc_id]["text"] for doc_id in range(20)] == texts[:20]
    for doc_id, (prefix, suffix) in list(enumerate(contexts))[20:]:
        text, [span] = texts[doc_id], actual[doc_id]["removed"]
        assert len(prefix) <= span["start"] < span["end"] <= len(text) - len(suffix) + 1
        assert (
            len(text[len(prefix) : span["start"]].split())
            <= 15
            >= len(text[span["end"] : -len(suffix)].split())
        )
        assert actual[doc_id]["text"] == text[: span["start"]] + text[span["end"] :]
    assert 35 <= len(actual[60]["text"].split()) <= 55


def test_normalizes_case_unicode_and_whitespace_and_reports_code_point_offsets(spark):
    docs_df = make_documents_df(
        spark, [f"x\n{LINE}", "🙂é\n  THE same\tﬁve words  here\r\nend"]
    )
    assert sorted_rows(find_repeated_units(docs_df)) == [(1, 3, 31, 0, 2)]


def test_rank_determines_first_occurrence(spark):
    docs_df = spark.createDataFrame(
        [(1, LINE, None), (2, LINE, 7), (3, LINE, 5), (4, LINE, 5)],
        f"{DOCS_SCHEMA}, age int",
    )
    assert sorted_rows(
        find_repeated_units(docs_df, rank=F.col("age")), "doc_id", "first_doc_id"
    ) == [(1, 3), (2, 3), (4, 3)]


def test_paragraphs_match_across_different_line_breaks(spark):
    docs_df = make_documents_df(
        spark,
        [
            f"{LINE}\n\nfirst",
            f"second\n \nthe same five\nwords here\n\n\n{LINE}\nand more",
        ],
    )
    assert (
        collect_by_id(remove_repeated_units(docs_df, "paragraph"))[1]["text"]
        == f"second\n \n{LINE}\nand more"
    )
    with pytest.raises(ValueError, match="unit"):
        find_repeated_units(docs_df, "page")


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    docs_df = spark.createDataFrame(
        [(None, LINE), (1, LINE), (1, LINE), (2, LINE), (2, LINE)], DOCS_SCHEMA
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("x") for name in ("removed", "digest", "rank", "docs")}
    )
    expected = [
        (None, LINE, "x"),
        (1, LINE, "x"),
        (1, LINE, "x"),
        (2, "", "x"),
        (2, "", "x"),
    ]
    assert (
        sorted_rows(remove_repeated_units(docs_df), "doc_id", "text", "rank")
        == expected
    )
    assert remove_repeated_units(make_documents_df(spark, [])).count() == 0
