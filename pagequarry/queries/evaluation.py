"""Queries for retrieval evaluation, training on relevance labels and offline analysis of proposed changes."""

from pyspark.sql import DataFrame, SparkSession

from pagequarry.operators import comparisons, relevance, sweep
from pagequarry.operators.chunking import documents_to_pages
from pagequarry.operators.indexing import validate_chunks
from pagequarry.plans import relevance as jobs
from pagequarry.queries.folder import Folder
from pagequarry.schemas import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDED_CHUNKS,
    QUESTIONS,
    RELEVANCE_LABELS,
)


def retrieval_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recall, reciprocal rank and nDCG over the top five hits of each labeled question."""
    tables = Folder(spark, folder)
    return relevance.evaluate_retrieval(
        tables.questions(), tables.read(RELEVANCE_LABELS), tables.index()
    )


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distance and calibrated relevance probability of each labeled pair."""
    tables = Folder(spark, folder)
    published = jobs.calibrate_scores(
        spark,
        tables.path(QUESTIONS),
        tables.path(RELEVANCE_LABELS),
        folder,
        tables.output(),
    )
    return published.read("judged_pairs")


def train_reranker(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labeled pairs of the held-out questions, ranked by a model trained on the remaining questions."""
    tables = Folder(spark, folder)
    published = jobs.train_reranker(
        spark,
        tables.path(QUESTIONS),
        tables.path(RELEVANCE_LABELS),
        folder,
        tables.output(),
    )
    return published.read("held_out_pairs")


def reranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Train a reranker and return the top hits among the 20 nearest chunks of every question, labeled or not."""
    tables = Folder(spark, folder)
    questions_df = tables.read(QUESTIONS)
    model = jobs.train_reranker(
        spark, questions_df, tables.path(RELEVANCE_LABELS), folder, tables.output()
    )
    return jobs.reranked_search(
        spark, questions_df, folder, model.location, tables.output()
    ).read("hits")


def compare_embedders(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each question's hits from a new embedder with its hits from the stored vectors."""
    tables = Folder(spark, folder)
    return comparisons.compare_embedders(tables.questions(), tables.index())


def refresh_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report how publishing the pending batch would change each question's hits."""
    tables = Folder(spark, folder)
    valid_df, _ = validate_chunks(tables.read(EMBEDDED_CHUNKS))
    return comparisons.compute_refresh_impact(
        tables.questions(), tables.index(), valid_df
    )


def chunking_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report the embedding cost and the benchmark items retrieved for five chunk size and overlap settings."""
    tables = Folder(spark, folder)
    benchmark_df = tables.read(BENCHMARK).toDF("query_id", "query")
    return sweep.chunking_sweep(
        documents_to_pages(tables.read(DOCUMENTS)), benchmark_df
    )
