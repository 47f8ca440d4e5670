"""Tests for log queries whose output cannot be compared exactly: serialized JSON and approximate aggregates (sketches)."""

import json
import math

import pytest

from pagequarry.operators.hit_log import score_quantiles
from pagequarry.operators.traffic import distinct_traffic, frequent_questions
from pagequarry.queries import logs, logs_sql, serving_sql, steps
from tests.support import data_folder, sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else data_folder("sf0.01")


def parse_strict_json(text: str):
    return json.loads(
        text, parse_constant=lambda name: pytest.fail(f"{name} is not JSON")
    )


def logged_responses(folder: str) -> dict[int, dict]:
    responses = {
        request_id: {"results": []}
        for (request_id,) in sorted_rows(
            run_sql(folder, "select request_id from hit_log")
        )
    }
    for request_id, rank, _, score, content, source in sorted_rows(
        run_sql(folder, logs_sql.LOGGED_RESULTS)
    ):
        score = score if score is not None and math.isfinite(score) else None
        responses[request_id]["results"].append(
            {"rank": rank, "score": score, "content": content, "source": source}
        )
    return responses


def test_rendered_responses_round_trip_to_logged_results(spark, folder):
    rows = sorted_rows(logs.render_search_responses(spark, folder))
    rendered = [
        (request_id, n_results, parse_strict_json(text))
        for request_id, n_results, text in rows
    ]
    assert rendered == [
        (request_id, len(body["results"]), body)
        for request_id, body in logged_responses(folder).items()
    ]


def test_responses_json_renders_embed_search_and_answer_responses(spark, awkward):
    actual = {
        request_id: parse_strict_json(text)
        for request_id, _, text in sorted_rows(steps.responses_json(spark, awkward))
    }
    vectors = [
        pytest.approx(vector)
        for *_, vector in sorted_rows(run_sql(awkward, serving_sql.REQUESTED_VECTORS))
    ]
    expected = {7: {"embeddings": vectors}, 8: {"embeddings": []}, 5: {"results": []}}
    expected |= {
        request_id: logged_responses(awkward)[request_id] for request_id in (0, 3)
    }
    answers = sorted_rows(run_sql(awkward, serving_sql.GENERATED_ANSWERS))
    expected |= {request_id: {"answer": text} for request_id, _, text in answers}
    assert actual == expected


def test_approximate_quantiles_are_within_rank_error_bounds(spark, folder):
    scores_by_day = dict(sorted_rows(run_sql(folder, logs_sql.BEST_SCORES_BY_DAY)))
    daily_rows = sorted_rows(logs.score_quantiles(spark, folder))
    assert [row[:2] for row in daily_rows] == [
        (day, len(scores)) for day, scores in scores_by_day.items()
    ]
    for day, n, *quantiles in daily_rows:
        for level, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                value
                in scores_by_day[day][
                    max(math.floor((level - 0.005) * n) - 1, 0) : math.ceil(
                        (level + 0.005) * n
                    )
                ]
            )


def test_approximate_distinct_counts_are_within_tolerance(spark, folder):
    exact_rows = sorted_rows(run_sql(folder, logs_sql.EXACT_DISTINCT_TRAFFIC))
    for actual, expected in zip(
        sorted_rows(logs.distinct_traffic(spark, folder)), exact_rows, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_sketches_are_within_tolerance_at_high_cardinality(spark):
    log_df = spark.range(300_000).selectExpr(
        "id as request_id",
        "id as chunk_int_id",
        "id % 70000 as client_id",
        "double(id * 7 % 300000) as score",
        "if(id % 3 = 0, '', string(id)) as query",
        "'/search' as endpoint",
        "timestamp_seconds(0) as received_at",
        "timestamp_seconds(0) as logged_at",
    )
    assert sorted_rows(distinct_traffic(log_df))[0][2:] == pytest.approx(
        (300_000, 200_001, 70_000), rel=0.05
    )
    assert sorted_rows(score_quantiles(log_df))[0][2:] == pytest.approx(
        (150_000, 270_000, 297_000), abs=1500
    )
    assert sorted_rows(frequent_questions(log_df)) == [("", 100_000)]
