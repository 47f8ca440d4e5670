"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). Every stage except the last preserves the schema of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.llm.frames import materialize_to_storage
from pagequarry.llm.language_id import fit_language_model, filter_by_language_score
from pagequarry.llm.line_dedup import remove_repeated_units
from pagequarry.llm.packing import tokenize_into_pieces, pack_pieces
from pagequarry.llm.simhash import drop_near_duplicates


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the documents' labels and drop documents not mainly in one of those languages."""
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster of SimHash fingerprints linked by a Hamming distance of at most 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier lines and long passages, and drop documents left blank as a result."""
    deduped_df = remove_repeated_units(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    deduped_df = deduped_df.filter(
        (F.size("removed") == 0) | F.col("text").rlike(r"(?U)\S")
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return deduped_df.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the pieces, with their token ids, into sequences of at most 2,048 tokens."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_lines),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing each stage's output for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs
