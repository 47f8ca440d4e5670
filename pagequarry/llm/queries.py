"""Full-table queries that run each corpus operator with its production parameters. Each takes (spark, folder)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.llm.adaptive_scan import build_rotated_index, nearest_neighbours
from pagequarry.llm.katz import fit_katz, score_texts
from pagequarry.llm.language_id import fit_language_model, identify_languages
from pagequarry.llm.line_dedup import remove_repeated_units
from pagequarry.llm.main_text import extract_main_text
from pagequarry.llm.packing import tokenize_into_pieces, pack_pieces
from pagequarry.llm.sentence_pieces import round_trip
from pagequarry.llm.simhash import cluster_near_duplicates
from pagequarry.llm.suffix_dedup import remove_repeated_bytes
from pagequarry.llm.va_file import build_va_file, exact_top_k

_NUM_NEIGHBOURS = 5
_QUERY_SAMPLE_INTERVAL = 50


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third of the corpus."""
    docs = _read_table(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = _is_in_fold(1, of=3)
    predictions = identify_languages(
        docs.drop("lang"), fit_language_model(docs.filter(~held_out)), keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", F.size("lang_spans").alias("n_spans")
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th vector, with components quantised to 1/256."""

    def to_fixed_point(value: Column) -> Column:
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value.cast("double")))

    vectors = _read_table(
        spark,
        folder,
        "embeddings",
        "vec_id",
        F.transform("embedding", to_fixed_point).alias("embedding"),
    )
    return exact_top_k(
        _sample_search_queries(vectors),
        build_va_file(vectors),
        _NUM_NEIGHBOURS,
        skip_own=True,
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(_read_texts(spark, folder))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained without the ``held_out`` seventh."""
    docs = _read_texts(spark, folder)
    held_out = _is_in_fold(2, of=7)
    model = fit_katz(docs.filter(~held_out), order=3)
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    base_score = F.col("unigram_score").alias("base_score")
    return score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, base_score, "score"
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(_read_texts(spark, folder))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(
        _read_table(spark, folder, "pages", "page_id", "url", "html"),
        keep=["page_id", "url"],
    )
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines and long passages that occur earlier in the corpus, returning the text and the removed spans."""
    docs = remove_repeated_units(_read_texts(spark, folder))
    return docs.select("doc_id", "text", *_removal_stats_columns(), "removed")


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier, returning per-document removal stats and a hash of the rest."""
    docs = remove_repeated_bytes(_read_texts(spark, folder))
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    return docs.select(
        "doc_id",
        n_bytes,
        *_removal_stats_columns(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def approximate_cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top five other vectors by cosine for every 50th vector, using an adaptive scan."""
    vectors = _read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(
        _sample_search_queries(vectors),
        build_rotated_index(vectors),
        _NUM_NEIGHBOURS,
        skip_own=True,
    )


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and of the text they decode to."""
    return round_trip(_read_texts(spark, folder), keep=["doc_id"]).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 as n_tokens",
        "sha2(ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def _read_table(
    spark: SparkSession, folder: str, table: str, *columns: str | Column
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return _read_table(spark, folder, "documents", "doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _sample_search_queries(vectors: DataFrame) -> DataFrame:
    return vectors.filter(
        F.col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0
    ).withColumnRenamed("vec_id", "query_id")


def _removal_stats_columns() -> list[Column]:
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return [
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
    ]
