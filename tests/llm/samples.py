"""Synthetic documents and vectors for the corpus operator tests."""

import os
import random

from pyspark.sql import DataFrame, SparkSession

DOCS_SCHEMA = "doc_id bigint, text string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"
# Synthetic edge cases for tokenization, case folding and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    " leading and trailing  ",
    "ÉCOLE école\u00a0no\x0bbreak\x1cx \u2003 \n\n\n y",
    "日本語のテキスト、句読点。 🙂🙂 a\x00b ▁x",
    "it's 12,345.6!? 'll <|endoftext|>  <s> end.\n\n<|endoftext|>",
    "a" * 700,
    "ab " * 300,
    " " * 75 + "x" + " " * 19,
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi ra lu sen do pa"
) -> str:
    """Generate seeded random text from syllables, in which shorter words repeat more often."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).coalesce(
        num_partitions
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.toArrow().to_pylist()}
