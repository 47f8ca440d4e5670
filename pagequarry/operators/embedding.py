"""Batch inference of text embeddings on the workers."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry.models.embedders import (
    SENTENCE_MODEL_MAX_TOKENS,
    Embedder,
    embedder_name,
    hashing_embedder,
)
from pagequarry.models.loading import WORKER_ERRORS
from pagequarry.models.tokenizers import Tokenizer, four_letter_pieces
from pagequarry.operators.arrays import matrix_to_list_array
from pagequarry.runtime import (
    repartition_by_row_count,
    ship_package,
    ensure_parallelism,
)
from pagequarry.schemas import DIMENSION

ERROR_POLICIES = ("fail", "isolate", "empty")
# Reserve two positions for the model's start and end tokens.
MAX_TEXT_TOKENS = SENTENCE_MODEL_MAX_TOKENS - 2
_TOKENIZER_BATCH_SIZE = 256
_LEAST_TASK_TEXTS, _MOST_TASK_TEXTS = 256, 100_000


@dataclass(frozen=True)
class Embedding:
    """An embedding model and its inference settings.

    ``on_error`` controls what happens when a call raises or does not return one finite vector per text:

    * ``fail``: the task fails, and Spark retries it.
    * ``isolate``: the batch is bisected to find the texts that fail individually. Only those get an empty vector.
    * ``empty``: the whole batch gets empty vectors, with no retries.

    ``name`` is stored in the index so it can reject vectors from other models. It defaults to the model's name.
    """

    model: Embedder = hashing_embedder
    dimension: int = DIMENSION
    batch_size: int = 2048
    on_error: str = "fail"
    name: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "name", self.name or embedder_name(self.model))
        if self.on_error not in ERROR_POLICIES:
            raise ValueError(
                f"on_error must be one of {ERROR_POLICIES}, not {self.on_error!r}"
            )
        if self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")

    def strict(self) -> "Embedding":
        """Return a copy that fails on any error, for texts that require a vector, such as questions."""
        return replace(self, on_error="fail")

    def vectors(self, texts: list[str]) -> pa.Array:
        """Return one vector per text, applying the ``on_error`` policy."""
        try:
            matrix = np.asarray(self.model(texts), np.float32)
            if (
                matrix.shape != (len(texts), self.dimension)
                or not np.isfinite(matrix).all()
            ):
                raise ValueError(
                    f"expected {len(texts)} finite vectors of dimension {self.dimension}: {matrix.shape}"
                )
            return matrix_to_list_array(matrix)
        except Exception as error:
            if self.on_error == "fail" or isinstance(error, WORKER_ERRORS):
                raise
        if self.on_error == "empty" or len(texts) == 1:
            return matrix_to_list_array(np.empty((len(texts), 0), np.float32))
        mid = len(texts) // 2
        return pa.concat_arrays([self.vectors(texts[:mid]), self.vectors(texts[mid:])])


def with_embedding(
    df: DataFrame, text_col: str, embedding: Embedding = Embedding()
) -> DataFrame:
    """Add an ``embedding`` column computed from the non-null ``text_col``. Only that column is sent to Python."""
    ship_package(df.sparkSession)

    @F.arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        offsets = range(0, len(texts), embedding.batch_size)
        return pa.concat_arrays(
            [
                embedding.vectors(texts.slice(i, embedding.batch_size).to_pylist())
                for i in offsets
            ]
        )

    # Spark inlines a deterministic UDF into any filter on its result, which would run the model twice.
    return df.withColumn("embedding", embed.asNondeterministic()(text_col))


def repartition_and_embed(
    df: DataFrame, text_col: str, embedding: Embedding = Embedding()
) -> DataFrame:
    """Repartition by row count, then apply ``with_embedding``. Stored size is a poor proxy for inference cost."""
    return with_embedding(
        repartition_by_row_count(df, _LEAST_TASK_TEXTS, _MOST_TASK_TEXTS),
        text_col,
        embedding,
    )


def embed_corpus(
    chunks: DataFrame, embedding: Embedding = Embedding(), *extra_cols: str
) -> DataFrame:
    """Embed the chunks' text into a new vector table of (``extra_cols``, chunk_int_id, embedding)."""
    return repartition_and_embed(
        chunks.select(*extra_cols, "chunk_int_id", "content"), "content", embedding
    ).drop("content")


def truncation_report(
    chunks: DataFrame,
    tokenizer: Tokenizer = four_letter_pieces,
    max_tokens: int = MAX_TEXT_TOKENS,
) -> DataFrame:
    """Count, per document, the chunks over ``max_tokens`` and the tokens and characters lost to truncation."""
    ship_package(chunks.sparkSession)

    @F.arrow_udf("struct<tokens: bigint, lost_chars: bigint>")
    def measure_truncation(contents: pa.Array) -> pa.Array:
        stats = []
        for offset in range(0, len(contents), _TOKENIZER_BATCH_SIZE):
            texts = contents.slice(offset, _TOKENIZER_BATCH_SIZE).to_pylist()
            for text, token_starts in zip(texts, tokenizer(texts), strict=True):
                lost_chars = (
                    len(text) - token_starts[max_tokens]
                    if len(token_starts) > max_tokens
                    else 0
                )
                stats.append({"tokens": len(token_starts), "lost_chars": lost_chars})
        return pa.array(
            stats, pa.struct({"tokens": pa.int64(), "lost_chars": pa.int64()})
        )

    chunk_stats = (
        ensure_parallelism(chunks.select("source", "content"))
        .select(
            "source",
            F.length("content").alias("chars"),
            measure_truncation("content").alias("measure"),
        )
        .select("source", "chars", "measure.*")
    )
    return chunk_stats.groupBy("source").agg(
        F.count("*").alias("n_chunks"),
        F.count_if(F.col("tokens") > max_tokens).alias("n_truncated"),
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.greatest(F.col("tokens") - max_tokens, F.lit(0))).alias("lost_tokens"),
        F.sum("chars").alias("n_chars"),
        F.sum("lost_chars").alias("lost_chars"),
    )
