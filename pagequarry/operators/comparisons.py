"""Preview how a different model or a new batch would affect search results before applying the change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry.operators.embedding import Embedding, embed_corpus
from pagequarry.operators.indexing import live_ids, select_vectors
from pagequarry.operators.joins import find_new_rows, union_by_name
from pagequarry.operators.knn import nearest
from pagequarry.operators.ranking import get_max_top_k, rank_hits
from pagequarry.operators.requests import to_search_queries
from pagequarry.operators.search import find_nearest_to_texts
from pagequarry.runtime import run_concurrently
from pagequarry.sources.index import SearchIndex


def compare_embedders(
    questions: DataFrame, index: SearchIndex, embedding: Embedding = Embedding()
) -> DataFrame:
    """Measure, per question, the overlap between hits from a new embedder and hits from the stored vectors."""
    live_metadata = index.metadata.join(live_ids(index), "chunk_int_id", "left_semi")
    old_hits, new_hits = run_concurrently(
        questions.sparkSession,
        lambda: nearest(to_search_queries(questions), index.live_chunks()),
        lambda: find_nearest_to_texts(
            questions, embed_corpus(live_metadata, embedding.strict()), embedding
        ),
    )
    all_hits = union_by_name(
        old_hits.withColumnRenamed("rank", "old"),
        new_hits.withColumnRenamed("rank", "new"),
    )
    ranks = all_hits.groupBy("query_id", "chunk_int_id").agg(
        F.min("old").alias("old"), F.min("new").alias("new")
    )
    return (
        questions.select("query_id")
        .join(ranks, "query_id", "left")
        .groupBy("query_id")
        .agg(
            F.count("old").cast("int").alias("n_hits"),
            F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull())
            .cast("int")
            .alias("n_shared"),
            F.min_by("chunk_int_id", "old").alias("old_first"),
            F.min_by("chunk_int_id", "new").alias("new_first"),
        )
    )


def compute_refresh_impact(
    questions: DataFrame, index: SearchIndex, batch: DataFrame
) -> DataFrame:
    """Compute how adding the validated ``batch`` would change each question's top-k. Searches the index only once."""
    queries = to_search_queries(questions)
    old_hits, batch_hits, max_k = run_concurrently(
        questions.sparkSession,
        lambda: nearest(queries, index.live_chunks()),
        lambda: nearest(
            queries,
            find_new_rows(select_vectors(batch), live_ids(index), "chunk_int_id"),
        ),
        lambda: get_max_top_k(queries),
    )
    all_hits = old_hits.withColumn("old", F.lit(True)).unionByName(
        batch_hits.withColumn("old", F.lit(False))
    )
    ranked = queries.drop("embedding").join(
        rank_hits(all_hits, ["chunk_int_id"], 2 * max_k), "query_id", "left"
    )
    was_in_top_k = F.col("old")
    is_in_top_k = F.col("rank") <= F.col("top_k")
    return ranked.groupBy("query_id").agg(
        F.count_if(~was_in_top_k & is_in_top_k).cast("int").alias("n_entered"),
        F.count_if(was_in_top_k & ~is_in_top_k).cast("int").alias("n_left"),
        F.min(F.when(was_in_top_k, F.col("score"))).alias("old_best"),
        F.min("score").alias("new_best"),
    )
