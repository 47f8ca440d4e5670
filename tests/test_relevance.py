import numpy as np
import pytest
from pyspark.sql import functions as F

from pagequarry.operators.logistic import fit_logistic
from pagequarry.operators.relevance import PAIR_KEY, RERANKER_FEATURES, fit_reranker
from pagequarry.plans import relevance as jobs
from pagequarry.queries import evaluation
from pagequarry.queries.evaluation_sql import JUDGED_PAIRS
from pagequarry.queries.folder import Folder
from pagequarry.queries.shared_sql import LIVE_VECTORS, VALID_QUESTIONS, nearest
from pagequarry.runtime import materialize, run_concurrently
from pagequarry.schemas import QUESTIONS, RELEVANCE_LABELS
from tests.support import assert_same_table, data_folder, sorted_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else data_folder("sf0.01")


def gradient(weights: np.ndarray, scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the L2-regularized log loss, which is zero only at the minimum (strict convexity)."""
    features = np.c_[np.ones(len(scores)), scores]
    return features.T @ ((1 + np.tanh(features @ weights / 2)) / 2 - labels) + weights


def auc(confidence: np.ndarray, relevant: np.ndarray) -> float:
    return float(
        (np.sign(confidence[relevant][:, None] - confidence[~relevant]).mean() + 1) / 2
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0.5, True)] * 40,
        [(0.1, True), (0.2, True), (900.0, False), (5000.0, False)],
    ],
    ids=["no rows", "one class", "separable"],
)
def test_fit_logistic_converges_to_minimum(spark, rows):
    training_df = spark.createDataFrame(
        rows, "score double, relevant boolean"
    ).coalesce(1)
    weights = fit_logistic(materialize(training_df), ["score"], "relevant").weights
    scores, labels = np.array(rows).reshape(-1, 2).T
    assert gradient(np.array(list(weights.values())), scores, labels) == pytest.approx(
        0, abs=1e-6
    )


def test_calibrated_probabilities_minimize_loss(spark, folder):
    pairs = evaluation.calibrate_scores(spark, folder).toArrow()
    assert_same_table(
        pairs.drop_columns("probability"),
        run_sql(folder, JUDGED_PAIRS).drop_columns("grade"),
    )
    scores, probabilities, labels = (
        pairs[name].to_numpy() for name in ("score", "probability", "relevant")
    )
    weights = np.polyfit(scores, np.log(probabilities / (1 - probabilities)), 1)[::-1]
    assert gradient(weights, scores, labels) == pytest.approx(0, abs=1e-6)


def test_held_out_pairs_are_ranked_by_probability(spark, folder):
    ranked = evaluation.train_reranker(spark, folder).toArrow()
    held_out = run_sql(
        folder,
        f"select query_id, chunk_int_id, relevant from ({JUDGED_PAIRS}) where query_id % 5 = 0",
    )
    assert_same_table(ranked.select(held_out.column_names), held_out)
    hits_by_query = {}
    for query_id, rank, probability, chunk_id in sorted_rows(
        ranked, "query_id", "rank", "probability", "chunk_int_id"
    ):
        hits_by_query.setdefault(query_id, []).append((-probability, chunk_id))
        assert 0 < probability < 1 and rank == len(hits_by_query[query_id])
    assert all(hits == sorted(hits) for hits in hits_by_query.values())


def test_reranker_outperforms_distance_baseline_without_label_leakage(spark):
    data = Folder(spark, data_folder("sf0.1"))
    labels = data.read(RELEVANCE_LABELS)
    flipped_labels = labels.withColumn(
        "grade", F.expr("if(query_id % 5 = 0, 2 - grade, grade)")
    )
    model, flipped_model = run_concurrently(
        spark,
        lambda: jobs.train_reranker(
            spark, data.path(QUESTIONS), labels, data.location, data.output()
        ),
        lambda: jobs.train_reranker(
            spark, data.path(QUESTIONS), flipped_labels, data.location, data.output()
        ),
    )
    ranked = model.read("held_out_pairs").toArrow()
    judged = run_sql(
        data.location, f"select * from ({JUDGED_PAIRS}) where query_id % 5 = 0"
    )
    model_auc = auc(ranked["probability"].to_numpy(), ranked["relevant"].to_numpy())
    distance_auc = auc(-judged["score"].to_numpy(), judged["relevant"].to_numpy())
    assert model_auc > distance_auc
    assert (model.notes["model_auc"], model.notes["distance_auc"]) == pytest.approx(
        (model_auc, distance_auc)
    )
    assert jobs.load_weights(spark, flipped_model.location) == pytest.approx(
        jobs.load_weights(spark, model.location)
    )


def test_distance_weight_dominates_when_labels_are_random(spark):
    random_features = [
        F.rand(seed).alias(name) for seed, name in enumerate(RERANKER_FEATURES)
    ]
    weights = fit_reranker(
        spark.range(0, 500, 1, 1).select(
            *random_features, (F.rand(99) < 0.3).alias("relevant")
        )
    )
    assert list(weights) == ["intercept", *RERANKER_FEATURES]
    assert -weights["score"] > 0.9 * np.linalg.norm(
        [weights[name] for name in RERANKER_FEATURES]
    )


def test_saved_reranker_reproduces_held_out_probabilities(spark, folder):
    data = Folder(spark, folder)
    model = jobs.train_reranker(
        spark, data.path(QUESTIONS), data.path(RELEVANCE_LABELS), folder, data.output()
    )
    large_k_questions = data.read(QUESTIONS).withColumn("top_k", F.lit(1000))
    hits = jobs.reranked_search(
        spark, large_k_questions, folder, model.location, data.output()
    ).read("hits")
    held_out = model.read("held_out_pairs").select(*PAIR_KEY, "probability")
    assert (
        held_out.count()
        == run_sql(folder, f"from ({JUDGED_PAIRS}) where query_id % 5 = 0").num_rows
        > 0
    )
    assert_same_table(
        hits.join(held_out, PAIR_KEY, "left_semi").select(*held_out.columns), held_out
    )


def test_reranked_results_are_complete_and_ordered_by_probability(spark, awkward):
    hits_df = evaluation.reranked_search(spark, awkward)
    hits_by_query = {}
    for query_id, rank, chunk_id, _, probability in sorted_rows(hits_df):
        hits_by_query.setdefault(query_id, []).append((-probability, chunk_id))
        assert rank == len(hits_by_query[query_id])
    assert {query_id: len(hits) for query_id, hits in hits_by_query.items()} == {
        -3: 1,
        1: 5,
        2: 21,
        5: 2,
        6: 21,
        8: 4,
    }
    assert all(hits == sorted(hits) for hits in hits_by_query.values())


def test_saved_calibration_filters_hits_below_probability_threshold(spark):
    data = Folder(spark, data_folder("sf0.01"))
    questions = data.read(QUESTIONS)
    labels = data.read(RELEVANCE_LABELS)
    model_path = jobs.calibrate_scores(
        spark, questions, labels, data.location, data.output()
    ).location
    result = jobs.reranked_search(
        spark,
        questions,
        data.location,
        model_path,
        data.output(),
        least_probability=0.5,
    )
    weights = jobs.load_weights(spark, model_path)
    threshold = -weights["intercept"] / weights["score"]
    expected = run_sql(
        data.location,
        f"from ({nearest(VALID_QUESTIONS, LIVE_VECTORS)}) where score <= {threshold}",
    )
    assert expected.num_rows
    assert_same_table(result.read("hits").drop("probability"), expected)
