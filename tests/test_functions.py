import json
import sys
from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from pagequarry.functions import ids, prompts, text, times, vectors
from pagequarry.operators.requests import parse_requests
from pagequarry.schemas import API_REQUESTS
from tests.support import timestamp_at, frame, physical_plan, sorted_rows


def evaluate(spark, column_fn, data_type: str, values: list) -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        value for _, value in sorted_rows(df.select("place", column_fn(F.col("value"))))
    ]


def test_split_words_matches_python_str_split(spark):
    all_chars = "x".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    [words] = evaluate(spark, text.split_words, "string", [all_chars])
    assert len(words) == 30
    assert words == all_chars.split()


def test_blank_texts_have_no_words(spark):
    texts = [None, "", " \x1f\u3000", "\u200b", " a "]
    assert evaluate(spark, text.has_words, "string", texts) == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert evaluate(spark, text.word_count, "string", texts) == [0, 0, 0, 1, 1]


def test_strip_space_trims_only_leading_and_trailing_unicode_whitespace(spark):
    texts = ["", " \n", "\xa0a \n b\x1c\n", "a" + " " * 200_000 + "b", "\u200ba"]
    assert evaluate(spark, text.strip_space, "string", texts) == [
        value.strip() for value in texts
    ]


def test_search_terms_preserve_diacritics_and_numbers(spark):
    actual = evaluate(
        spark, text.search_terms, "string", ["Café X-42_b, soft\xadhyphen ロレ"]
    )
    assert actual == [["café", "x", "42", "b", "soft", "hyphen", "ロレ"]]


def test_ids_match_known_values(spark):
    assert evaluate(spark, ids.id_to_int64, "string", ["a", "b"]) == [
        -3848465438864589366,
        4477677635727087946,
    ]
    chunk_id = ids.chunk_id(F.lit("a.pdf"), F.lit(1), F.lit(0), F.lit("hello world"))
    assert sorted_rows(spark.range(1).select(chunk_id, ids.id_to_int64(chunk_id))) == [
        (
            "12d2f5202be3eb64b126e0e64c0abc3c02810ca17bc79388e5aea5c0d55a9626",
            7606701659879514212,
        )
    ]


def test_vector_rejection_reasons(spark):
    inputs = [
        [0.0, -1.0],
        None,
        [],
        [1.0],
        [nan, 0.0],
        [0.0, inf],
        [-inf, 0.0],
        [None, 0.0],
        [None, None],
    ]
    expected_reasons = [
        None,
        "null_embedding",
        "empty_embedding",
        "wrong_dimension",
        *["not_finite"] * 5,
    ]
    assert (
        evaluate(
            spark,
            lambda v: vectors.vector_rejection_reason(v, 2),
            "array<float>",
            inputs,
        )
        == expected_reasons
    )
    assert evaluate(
        spark, lambda v: vectors.is_valid_vector(v, 2), "array<float>", inputs
    ) == [True, *[False] * 8]


def test_squared_l2_uses_double_precision_and_returns_null_on_dimension_mismatch(spark):
    origin = F.array(F.lit(0.0), F.lit(0.0)).cast("array<float>")
    inputs = [[3.0, 4.0], [2.0**100, 0.0], [4096.0, 0.5], [1.0]]
    distances = evaluate(
        spark, lambda v: vectors.squared_l2(v, origin), "array<float>", inputs
    )
    assert distances == [25, 2.0**200, 2**24 + 0.25, None]


def test_day_and_hour_truncation_uses_utc_including_before_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2025, 3, 3, 23, 0, tzinfo=UTC),
    ]
    assert evaluate(spark, times.utc_day, "timestamp", timestamps) == [
        date(1969, 12, 31),
        date(2025, 3, 3),
    ]
    hours = evaluate(spark, times.utc_hour, "timestamp", timestamps)
    assert hours == [datetime(1969, 12, 31, 23, tzinfo=UTC), timestamps[1]]


def test_prompt_layout(spark):
    actual = evaluate(
        spark,
        lambda c: prompts.build_prompt(F.lit("q"), c, "I"),
        "array<string>",
        [["a", "a"], [""], []],
    )
    assert actual == [
        "I\n\nContext:\n- a\n- a\n\nQuestion: q\nAnswer:",
        "I\n\nContext:\n- \n\nQuestion: q\nAnswer:",
        "I\n\nContext:\n\n\nQuestion: q\nAnswer:",
    ]


# Synthetic request bodies, many deliberately malformed, mapped to the expected top_k or rejection reason.
SEARCH_BODIES = {
    '{"query": "q"}': 5,
    '\n{"query": "", "Top_k": 1, "seal": 7}\t': 5,
    '{"query": 1, "query": "the last of two counts"}': 5,
    '{"query": "q", "texts": {"a": 1, "a": 2}, "top_k": 2}': 2,
    **{
        f'{{"query": "q", "top_k": {k}}}': 4
        for k in ("4", "4.0", "4e0", "40e-1", '"4"', json.dumps("0" * 60 + "4"))
    },
    '{"query": "q", "top_k": 2147483647}': 2147483647,
    **{
        f'{{"query": "q", "top_k": {k}}}': "bad_top_k"
        for k in (
            "0",
            "-1",
            "2.5",
            "2147483648",
            "1e999",
            "9" * 50,
            "null",
            "true",
            "[4]",
            '{"a": 1, "a": 1}',
        )
    },
    **{
        json.dumps({"query": "q", "top_k": k}): "bad_top_k"
        for k in ("", "4.0", "+4", " 4", "4\n", "٤", "all")
    },
    **{
        f'{{"query": {query}}}': "bad_query"
        for query in ("null", "1", "true", '["q"]', '{"query": "q"}')
    },
    '{"Query": "q"}': "bad_query",
    **dict.fromkeys(
        [
            *(
                None,
                "",
                "null",
                '"q"',
                '[{"query": "q"}]',
                '{"query": "q"',
                "{'query': 'q'}",
                '{query: "q"}',
            ),
            *(
                '{"query": "q",}',
                '{"query": "q"} x',
                '{"query": "q"}]',
                '{"query": "q"},{"query": "q"}',
            ),
            *(
                '{"query": "q", "x": NaN}',
                '{"query": "q", "x": 01}',
                '{"query": "a\nb"}',
                '{"query": "\\q"}',
            ),
        ],
        "not_a_json_object",
    ),
}


@pytest.fixture(scope="module")
def search_requests(spark):
    return frame(
        spark,
        API_REQUESTS,
        [
            (n, timestamp_at(), None, "/search", body)
            for n, body in enumerate(SEARCH_BODIES)
        ],
    )


def test_search_bodies_are_parsed_strictly(search_requests):
    actual = {
        row.body: row.top_k or row.reason
        for row in parse_requests(search_requests).collect()
    }
    assert actual == SEARCH_BODIES


def test_text_lists_must_contain_only_strings(spark):
    expected_by_json = {"[]": [], '["", "\\u00e9\\n"]': ["", "é\n"]}
    expected_by_json |= dict.fromkeys(["[1]", '["a", 1]', "[null]", '[["a"]]', '"a"'])
    requests = frame(
        spark,
        API_REQUESTS,
        [
            (n, timestamp_at(), 1, "/embed", f'{{"texts": {x}}}')
            for n, x in enumerate(expected_by_json)
        ],
    )
    assert [
        texts
        for _, texts in sorted_rows(parse_requests(requests), "request_id", "texts")
    ] == list(expected_by_json.values())


def test_body_is_parsed_once_even_with_downstream_filter(search_requests):
    assert (
        physical_plan(parse_requests(search_requests).filter("reason is null")).count(
            "from_json("
        )
        == 1
    )
