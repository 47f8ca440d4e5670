"""Prompt construction and batch answer generation."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagequarry.functions.prompts import INSTRUCTION, build_prompt
from pagequarry.functions.text import strip_space, word_count
from pagequarry.models.generators import (
    MAX_NEW_TOKENS,
    Generator,
    first_context_generator,
)
from pagequarry.models.loading import WORKER_ERRORS
from pagequarry.operators.results import with_contexts
from pagequarry.runtime import repartition_by_row_count, ship_package

PROMPT_BUDGET_WORDS = 400
_MAX_PROMPTS_PER_TASK = 5000


@dataclass(frozen=True)
class Generation:
    """A generator model and its inference settings. A failed call fails the task, and Spark retries it."""

    model: Generator = first_context_generator
    instruction: str = INSTRUCTION
    max_new_tokens: int = MAX_NEW_TOKENS
    batch_size: int = 16

    def answers(self, prompts: list[str]) -> pa.Array:
        """Call the generator once and validate that it returns one non-null answer per prompt."""
        answers = pa.array(self.model(prompts, self.max_new_tokens), pa.string())
        if len(answers) != len(prompts) or answers.null_count:
            raise ValueError(f"expected an answer to each of {len(prompts)} prompts")
        return answers

    def answers_or_nulls(self, prompts: list[str]) -> pa.Array:
        """Like ``answers``, but bisect a failing batch and return null for the prompts that fail individually."""
        try:
            return self.answers(prompts)
        except WORKER_ERRORS:
            raise
        except Exception:
            if len(prompts) == 1:
                return pa.nulls(1, pa.string())
        mid = len(prompts) // 2
        return pa.concat_arrays(
            [self.answers_or_nulls(prompts[:mid]), self.answers_or_nulls(prompts[mid:])]
        )


def with_prompt(questions: DataFrame, instruction: str = INSTRUCTION) -> DataFrame:
    """Add ``n_contexts`` and ``prompt`` to rows with a ``query`` and ``contexts``."""
    prompt = build_prompt("query", "contexts", instruction)
    return questions.withColumns(
        {"n_contexts": F.array_size("contexts"), "prompt": prompt}
    )


def with_answer(
    prompts: DataFrame, config: Generation = Generation(), tolerant: bool = False
) -> DataFrame:
    """Add the generated ``answer`` for each ``prompt``, with surrounding whitespace stripped.

    Prompts are repartitioned evenly by row count. If ``tolerant``, a prompt that fails gets a null answer.
    """
    ship_package(prompts.sparkSession)
    predict = config.answers_or_nulls if tolerant else config.answers
    batch_size = config.batch_size

    @F.arrow_udf("string")
    def generate(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                predict(texts.slice(i, batch_size).to_pylist())
                for i in range(0, len(texts), batch_size)
            ]
        )

    # Spark inlines a deterministic UDF into any filter on its result, which would run the model twice.
    answer = strip_space(generate.asNondeterministic()("prompt"))
    return repartition_by_row_count(
        prompts, batch_size, _MAX_PROMPTS_PER_TASK
    ).withColumn("answer", answer)


def fit_prompts_to_budget(
    questions: DataFrame,
    results: DataFrame,
    key: str = "query_id",
    budget: int = PROMPT_BUDGET_WORDS,
    instruction: str = INSTRUCTION,
) -> DataFrame:
    """Build each question's prompt from as many top-ranked results as fit in ``budget`` words.

    Adds ``n_contexts``, ``n_kept``, ``prompt`` and ``prompt_words``. Text is never truncated, so a long question can
    exceed the budget.
    """
    # Each context costs at least one word (its bullet), so at most ``budget`` results per question need collecting.
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("rank"))
    top_results = results.withColumn("place", row_number).filter(
        F.col("place") <= budget
    )
    context_counts = results.groupBy(key).agg(
        F.count("*").cast("int").alias("n_contexts")
    )
    joined = (
        with_contexts(questions, top_results, key)
        .join(context_counts, key, "left")
        .fillna({"n_contexts": 0})
    )

    def add_context(acc: Column, context: Column) -> Column:
        words = acc["words"] + word_count(context) + 1
        return F.struct(
            words.alias("words"),
            (acc["kept"] + (words <= budget).cast("int")).alias("kept"),
        )

    base_words = word_count(
        build_prompt("query", F.array().cast("array<string>"), instruction)
    )
    n_kept = F.aggregate(
        "contexts",
        F.struct(base_words.alias("words"), F.lit(0).alias("kept")),
        add_context,
    )["kept"]
    counted = joined.withColumn("n_kept", n_kept)
    prompts = counted.withColumn(
        "prompt",
        build_prompt("query", F.slice("contexts", 1, F.col("n_kept")), instruction),
    )
    return prompts.withColumn("prompt_words", word_count("prompt")).drop("contexts")
