"""Jobs that train models on human relevance labels. A model is saved as ``weights``: one row, one column per feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.operators.knn import nearest
from pagequarry.operators.logistic import INTERCEPT, fit_logistic, probability
from pagequarry.operators.ranking import get_max_top_k, get_max_group_size, top_k
from pagequarry.operators.relevance import (
    PAIR_KEY,
    fit_reranker,
    score_judged_pairs,
    rerank,
    roc_auc,
    with_reranker_features,
)
from pagequarry.operators.requests import to_search_queries, valid_questions
from pagequarry.runtime import job, materialize, run_concurrently
from pagequarry.schemas import QUESTIONS, RELEVANCE_LABELS
from pagequarry.sources.index import open_index
from pagequarry.sources.publishing import Published, Replace
from pagequarry.sources.tables import Input, load

# Questions whose id is a multiple of this value are held out from training as the test set.
HOLDOUT_MODULUS = 5


@job
def calibrate_scores(
    spark: SparkSession, questions: Input, labels: Input, index: str, output: str
) -> Published:
    """Fit a logistic model that maps distance to relevance probability, and apply it to the ``judged_pairs``."""
    search_index = open_index(spark, index)
    questions_df = valid_questions(
        load(spark, questions, QUESTIONS), search_index.dimension
    )
    pairs_df = materialize(
        score_judged_pairs(
            questions_df, load(spark, labels, RELEVANCE_LABELS), search_index
        )
    )
    weights = fit_logistic(pairs_df, ["score"], "relevant").weights
    return Published.open(spark, output).publish(
        weights=Replace(_weights_to_df(spark, weights)),
        judged_pairs=Replace(pairs_df.withColumn("probability", probability(weights))),
    )


@job
def train_reranker(
    spark: SparkSession, questions: Input, labels: Input, index: str, output: str
) -> Published:
    """Train a reranker to improve on distance-only ranking, and use it to rank the ``held_out_pairs``.

    If those pairs include both classes, the version metadata records the ROC AUC of the model and of the
    distance-only baseline.
    """
    search_index = open_index(spark, index)
    questions_df = valid_questions(
        load(spark, questions, QUESTIONS), search_index.dimension
    )
    pairs_df = score_judged_pairs(
        questions_df, load(spark, labels, RELEVANCE_LABELS), search_index
    )
    examples_df = materialize(
        with_reranker_features(pairs_df, questions_df, search_index.metadata)
    )
    is_holdout = F.col("query_id") % HOLDOUT_MODULUS == 0
    weights = fit_reranker(examples_df.filter(~is_holdout))

    test_df = examples_df.filter(is_holdout)
    n_pairs, n_relevant = test_df.agg(F.count("*"), F.count_if("relevant")).collect()[0]
    ranked_df = rerank(test_df, weights, get_max_group_size(test_df))
    metrics = {"held_out_pairs": n_pairs}
    if 0 < n_relevant < n_pairs:
        metrics["model_auc"], metrics["distance_auc"] = run_concurrently(
            spark,
            lambda: roc_auc(ranked_df, F.col("probability")),
            lambda: roc_auc(ranked_df, -F.col("score")),
        )
    return Published.open(spark, output).publish(
        metrics,
        weights=Replace(_weights_to_df(spark, weights)),
        held_out_pairs=Replace(
            ranked_df.select(*PAIR_KEY, "relevant", "probability", "rank")
        ),
    )


@job
def reranked_search(
    spark: SparkSession,
    questions: Input,
    index: str,
    model: str,
    output: str,
    *,
    pool: int = 20,
    least_probability: float = 0.0,
) -> Published:
    """Rerank each question's ``pool`` nearest chunks with a saved model, and publish its ``top_k`` as ``hits``.

    Hits below ``least_probability`` are filtered out. The model is either a reranker or a calibration model, which
    preserves the distance order.
    """
    search_index = open_index(spark, index)
    weights = load_weights(spark, model)
    questions_df = valid_questions(
        load(spark, questions, QUESTIONS), search_index.dimension
    )
    queries_df = to_search_queries(questions_df, F.greatest("top_k", F.lit(pool)))
    candidates_df = nearest(queries_df, search_index.live_chunks()).drop("rank")
    if weights.keys() - {INTERCEPT, *candidates_df.columns}:
        candidates_df = with_reranker_features(
            candidates_df, questions_df, search_index.metadata
        )
    ranked_df = rerank(candidates_df, weights, get_max_top_k(queries_df)).join(
        questions_df.select("query_id", "top_k"), "query_id"
    )
    hits_df = top_k(ranked_df).filter(F.col("probability") >= least_probability)
    return Published.open(spark, output).publish(
        hits=Replace(
            hits_df.select("query_id", "rank", "chunk_int_id", "score", "probability")
        )
    )


def load_weights(spark: SparkSession, model: str) -> dict[str, float]:
    """Load the weights of the model published at the given location."""
    return Published.open(spark, model).read("weights").collect()[0].asDict()


def _weights_to_df(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        *(F.lit(weight).alias(name) for name, weight in weights.items())
    )
