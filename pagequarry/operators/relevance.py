"""Retrieval evaluation and reranker training based on human relevance judgements."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagequarry.functions.lists import coalesce_to_empty_array
from pagequarry.functions.text import search_terms
from pagequarry.operators.bm25 import TermCorpus
from pagequarry.operators.distances import with_distance
from pagequarry.operators.indexing import live_ids
from pagequarry.operators.joins import lookup_join, lookup_join_many
from pagequarry.operators.knn import nearest
from pagequarry.operators.logistic import INTERCEPT, Prior, fit_logistic, probability
from pagequarry.operators.ranking import rank_hits
from pagequarry.operators.requests import to_search_queries
from pagequarry.runtime import materialize, materialize_table, ensure_parallelism
from pagequarry.sources.index import SearchIndex

PAIR_KEY = ["query_id", "chunk_int_id"]
RERANKER_FEATURES = [
    "score",
    "rare_terms_shared",
    "title_terms_shared",
    "log_length",
    "log_ordinal",
]
# Without judgements, the model ranks by distance alone. The intercept (base rate) is only weakly regularized.
_DISTANCE_PRIORS = dict.fromkeys(RERANKER_FEATURES, Prior(0, 4)) | {
    "score": Prior(-4, 4),
    INTERCEPT: Prior(3, 0.1),
}


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one row per judged pair with its highest ``grade``, marked ``relevant`` if that is at least 1."""
    graded = (
        labels.dropna(subset="grade")
        .groupBy(*PAIR_KEY)
        .agg(F.max("grade").alias("grade"))
    )
    return graded.withColumn("relevant", F.col("grade") >= 1)


def score_judged_pairs(
    questions: DataFrame, labels: DataFrame, index: SearchIndex
) -> DataFrame:
    """Return (query_id, chunk_int_id, relevant, score) for each judged pair of a valid question and a live chunk."""
    graded = ensure_parallelism(deduplicate_labels(labels), *PAIR_KEY, growth=100)
    chunk_vectors = index.live_chunks().withColumnRenamed("embedding", "stored")
    query_vectors = questions["query_id", "embedding"]
    pairs = lookup_join_many(
        graded,
        (chunk_vectors, "chunk_int_id", "inner"),
        (query_vectors, "query_id", "inner"),
    )
    return with_distance(pairs, "embedding", "stored").select(
        *PAIR_KEY, "relevant", "score"
    )


def evaluate_retrieval(
    questions: DataFrame, labels: DataFrame, index: SearchIndex, k: int = 5
) -> DataFrame:
    """Compute recall, reciprocal rank and nDCG at ``k`` for each question that has a relevant live chunk."""
    relevant = materialize(
        lookup_join(
            deduplicate_labels(labels).filter("relevant"),
            live_ids(index),
            "chunk_int_id",
        )
    )
    dcg = F.sum(F.col("grade") / F.log2(F.col("rank") + 1))
    ideal_rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("grade"))
    )
    ideal_hits = relevant.withColumn("rank", ideal_rank).filter(F.col("rank") <= k)
    ideal_dcg = ideal_hits.groupBy("query_id").agg(dcg.alias("ideal"))
    label_stats = (
        relevant.groupBy("query_id")
        .agg(F.count("*").alias("n_relevant"))
        .join(ideal_dcg, "query_id")
    )

    judged_questions = questions.join(
        relevant.select("query_id").distinct(), "query_id"
    )
    graded_hits = nearest(
        materialize(to_search_queries(judged_questions, k)), index.live_chunks()
    ).join(relevant, PAIR_KEY, "left")
    hit_stats = graded_hits.groupBy("query_id").agg(
        F.count("grade").alias("found"),
        (1 / F.min(F.when(F.col("relevant"), F.col("rank")))).alias("reciprocal_rank"),
        dcg.alias("gain"),
    )
    metrics = label_stats.join(hit_stats.fillna(0.0), "query_id")
    recall = F.col("found") / F.col("n_relevant")
    ndcg = F.col("gain") / F.col("ideal")
    return metrics.select(
        "query_id",
        "n_relevant",
        recall.alias("recall"),
        "reciprocal_rank",
        ndcg.alias("ndcg"),
    )


def with_reranker_features(
    pairs: DataFrame, questions: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Add term overlap, chunk length and chunk position features to (query_id, chunk_int_id, score) pairs.

    No feature depends on a judgement, so they can be computed for training pairs and held-out pairs together.
    """
    corpus = TermCorpus.of(metadata, "source", "chunk_index")
    chunks = corpus.chunks.withColumnRenamed("terms", "in_chunk").withColumn(
        "in_title", search_terms("source")
    )
    query_term_weights = materialize_table(corpus.weigh(questions).drop("top_k"))
    joined = lookup_join_many(
        pairs,
        (query_term_weights, "query_id", "left"),
        (chunks, "chunk_int_id", "inner"),
    )

    def sum_weights(weights: Column) -> Column:
        return F.aggregate(
            coalesce_to_empty_array(weights),
            F.lit(0.0),
            lambda acc, weight: acc + weight,
        )

    def weighted_overlap(terms_column: str) -> Column:
        matched_weights = F.zip_with(
            "terms",
            "weights",
            lambda term, weight: weight
            * F.array_contains(terms_column, term).cast("int"),
        )
        both_have_terms = (F.array_size(terms_column) > 0) & (F.array_size("terms") > 0)
        return F.when(
            both_have_terms,
            sum_weights(matched_weights) / sum_weights(F.col("weights")),
        ).otherwise(0.0)

    return joined.select(
        *pairs.columns,
        weighted_overlap("in_chunk").alias("rare_terms_shared"),
        weighted_overlap("in_title").alias("title_terms_shared"),
        F.log1p(F.array_size("in_chunk")).alias("log_length"),
        F.log1p(F.greatest("chunk_index", F.lit(0))).alias("log_ordinal"),
    )


def fit_reranker(examples: DataFrame) -> dict[str, float]:
    """Fit the feature weights, regularized toward ranking by distance so few or noisy judgements have little effect."""
    return fit_logistic(
        examples, RERANKER_FEATURES, "relevant", _DISTANCE_PRIORS
    ).weights


def rerank(
    pairs: DataFrame, weights: dict[str, float], max_group_size: int
) -> DataFrame:
    """Add the predicted ``probability`` and ``rank`` by it, descending. ``max_group_size`` bounds pairs per question."""
    scored = pairs.withColumn("probability", probability(weights)).withColumn(
        "doubt", -F.col("probability")
    )
    ranked = rank_hits(scored, ["chunk_int_id"], max_group_size, score="doubt")
    return ranked.withColumn("rank", F.col("rank").cast("int")).drop("doubt")


def roc_auc(pairs: DataFrame, confidence: Column) -> float:
    """Return the ROC AUC of ``confidence`` as a predictor of ``relevant``. Both classes must be present."""
    scored = pairs.select(
        confidence.alias("rawPrediction"),
        F.col("relevant").cast("double").alias("label"),
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(scored)
