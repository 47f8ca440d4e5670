"""Prompt construction for the generator model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Static parts of the prompt template, in order of appearance.
INSTRUCTION = "Answer the question based on the context below."
CONTEXT_LABEL = "\n\nContext:\n"
BULLET = "- "
QUESTION_LABEL = "\n\nQuestion: "
ANSWER_LABEL = "\nAnswer:"


def format_contexts(contexts: Column | str) -> Column:
    """Format the contexts as a bulleted list, or return an empty string if there are none."""
    lines = F.concat(F.lit(BULLET), F.array_join(contexts, "\n" + BULLET))
    return F.when(F.array_size(contexts) > 0, lines).otherwise("")


def build_prompt(
    query: Column | str, contexts: Column | str, instruction: str = INSTRUCTION
) -> Column:
    """Concatenate the instruction, contexts, question and answer label, without escaping or truncation."""
    return F.concat(
        F.lit(instruction + CONTEXT_LABEL),
        format_contexts(contexts),
        F.lit(QUESTION_LABEL),
        query,
        F.lit(ANSWER_LABEL),
    )
