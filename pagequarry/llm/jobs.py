"""Batch jobs that run the corpus operators on an input path and publish to an output path.

An input is a Parquet file or directory, or the output of another job. Every job that transforms documents publishes
them as ``documents``, so jobs can be chained in any order. A job's intermediate tables are removed when it ends.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.llm import simhash, suffix_dedup
from pagequarry.llm.adaptive_scan import (
    RotatedIndex,
    build_rotated_index,
    nearest_neighbours,
)
from pagequarry.llm.frames import materialize_to_storage
from pagequarry.llm.katz import KatzModel, fit_katz, score_texts
from pagequarry.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from pagequarry.llm.line_dedup import remove_repeated_units
from pagequarry.llm.main_text import extract_main_text
from pagequarry.llm.packing import (
    DEFAULT_SEQUENCE_LENGTH,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from pagequarry.llm.saving import load_model, save_model
from pagequarry.llm.sentence_pieces import encode_texts
from pagequarry.llm.va_file import VaFile, build_va_file, exact_top_k
from pagequarry.runtime import job
from pagequarry.sources.publishing import Published, Replace


@job
def extract_articles(spark: SparkSession, pages: str, output: str) -> Published:
    """Extract the main text of web pages (page_id, url, html) into ``documents`` (doc_id, url, text)."""
    articles = extract_main_text(
        _read_table(spark, pages, "pages").select("page_id", "url", "html"),
        ["page_id", "url"],
    )
    return _publish_tables(
        spark, output, documents=articles.withColumnRenamed("page_id", "doc_id")
    )


@job
def train_language_model(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    sample_docs: int = 1000,
    sample_bytes: int = 500_000,
) -> Published:
    """Train a language identification model on a bounded per-language sample of the documents that have a ``lang``."""
    return save_model(
        spark,
        fit_language_model(_read_table(spark, documents), sample_docs, sample_bytes),
        output,
    )


@job
def filter_languages(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    *,
    min_score: float = 0.5,
    only: str | None = None,
) -> Published:
    """Label documents by language. Publish those mainly in one language as ``documents`` and the rest as ``rejected``.

    ``only`` is a comma-separated list of languages to keep (default: all).
    """
    classifier = load_model(spark, model, LanguageModel)
    allowed_languages = only.split(",") if only else list(classifier.languages)
    if unknown := set(allowed_languages) - set(classifier.languages):
        raise ValueError(
            f"the model knows {list(classifier.languages)}, but not {sorted(unknown)}"
        )
    labelled_df = materialize_to_storage(
        identify_languages(_read_table(spark, documents), classifier)
    )
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    return _publish_tables(
        spark,
        output,
        documents=labelled_df.filter(is_accepted),
        rejected=labelled_df.filter(~is_accepted),
    )


@job
def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> Published:
    """Deduplicate ``documents`` by SimHash fingerprint, keeping the first in each near-duplicate cluster."""
    deduplicated_df = simhash.drop_near_duplicates(
        _read_table(spark, documents), shingle_words, max_distance
    )
    return _publish_tables(spark, output, documents=deduplicated_df)


@job
def remove_repeated_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    unit: str = "line",
    min_words: int = 5,
    passage_words: int = 50,
) -> Published:
    """Remove lines or paragraphs, and long passages, from ``documents`` if they occur earlier in the corpus."""
    deduplicated_df = remove_repeated_units(
        _read_table(spark, documents), unit, min_words, passage_words
    )
    return _publish_tables(spark, output, documents=deduplicated_df)


@job
def remove_repeated_bytes(
    spark: SparkSession, documents: str, output: str, *, min_bytes: int = 100
) -> Published:
    """Remove long byte strings from ``documents`` if they occur earlier. A split UTF-8 character becomes U+FFFD."""
    deduplicated_df = suffix_dedup.remove_repeated_bytes(
        _read_table(spark, documents), min_bytes
    )
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return _publish_tables(
        spark, output, documents=deduplicated_df.withColumn("text", text).drop("kept")
    )


@job
def train_ngram_model(
    spark: SparkSession, documents: str, output: str, *, order: int = 2
) -> Published:
    """Train an n-gram model with Katz backoff on all documents."""
    return save_model(spark, fit_katz(_read_table(spark, documents), order), output)


@job
def score_documents(
    spark: SparkSession, documents: str, model: str, output: str
) -> Published:
    """Publish each document's log10 probability and perplexity under a saved n-gram model as ``scores``."""
    scores = score_texts(
        _read_table(spark, documents), load_model(spark, model, KatzModel)
    )
    return _publish_tables(
        spark,
        output,
        scores=scores.selectExpr("*", "power(10, -score / n_tokens) as perplexity"),
    )


@job
def index_vectors(
    spark: SparkSession, embeddings: str, output: str, *, exact: bool = False
) -> Published:
    """Index rows (vec_id, embedding) for approximate cosine search, or for ``exact`` inner product search."""
    build_index = build_va_file if exact else build_rotated_index
    return save_model(
        spark, build_index(_read_table(spark, embeddings, "embeddings")), output
    )


@job
def search_vectors(
    spark: SparkSession,
    queries: str,
    index: str,
    output: str,
    *,
    k: int = 5,
    skip_own: bool = False,
) -> Published:
    """Find the nearest ``neighbours`` of rows (query_id, embedding) in a saved exact or approximate index."""
    vector_index = load_model(spark, index, VaFile, RotatedIndex)
    search = exact_top_k if isinstance(vector_index, VaFile) else nearest_neighbours
    return _publish_tables(
        spark,
        output,
        neighbours=search(
            _read_table(spark, queries, "queries"), vector_index, k, skip_own=skip_own
        ),
    )


@job
def encode_documents(
    spark: SparkSession, documents: str, output: str, *, model: str | None = None
) -> Published:
    """Tokenize ``documents`` with a SentencePiece BPE model and add the token IDs as an ``ids`` column."""
    return _publish_tables(
        spark, output, documents=encode_texts(_read_table(spark, documents), model)
    )


@job
def pack_sequences(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    tokenizer: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> Published:
    """Tokenize the documents and pack them into training ``sequences`` of at most ``capacity`` tokens."""
    pieces = tokenize_into_pieces(
        _read_table(spark, documents), tokenizer, capacity, end_id
    )
    return _publish_tables(
        spark, output, sequences=assemble_sequences(pack_pieces(pieces, capacity))
    )


def _read_table(
    spark: SparkSession, location: str, table: str = "documents"
) -> DataFrame:
    published = Published.open(spark, location)
    return published.read(table) if published.version else spark.read.parquet(location)


def _publish_tables(
    spark: SparkSession, location: str, **tables: DataFrame
) -> Published:
    return (
        Published.open(spark, location)
        .cleared()
        .publish(**{name: Replace(df) for name, df in tables.items()})
    )


JOBS = (
    extract_articles,
    train_language_model,
    filter_languages,
    drop_near_duplicates,
    remove_repeated_lines,
    remove_repeated_bytes,
    train_ngram_model,
    score_documents,
    index_vectors,
    search_vectors,
    encode_documents,
    pack_sequences,
)
