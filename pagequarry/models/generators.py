"""Text generators, which take a list of prompts and a token limit and return one answer per prompt."""

from collections.abc import Callable

from pagequarry.functions.prompts import BULLET, CONTEXT_LABEL
from pagequarry.models.loading import LazyWorkerModel

Generator = Callable[[list[str], int], list[str]]

# The pretrained model that the prompt template is designed for, and the maximum answer length in tokens.
LANGUAGE_MODEL = "google/flan-t5-large"
MAX_NEW_TOKENS = 256


def first_context_generator(prompts: list[str], max_new_tokens: int) -> list[str]:
    """Stub generator that returns the first line of the top-ranked context, or an empty string if there is none.

    The line is truncated to ``max_new_tokens``, counting each word as one token.
    """
    lines = (
        prompt.partition(CONTEXT_LABEL)[2].partition("\n")[0].removeprefix(BULLET)
        for prompt in prompts
    )
    return [" ".join(line.split()[:max_new_tokens]) for line in lines]


def language_model(model: str = LANGUAGE_MODEL, device: str = "cpu") -> Generator:
    """Return a generator backed by a transformers seq2seq model, using greedy decoding for reproducible answers."""
    return LazyWorkerModel(_load_language_model, model, device)


def _load_language_model(model: str, device: str) -> Generator:
    import transformers

    tokenizer = transformers.AutoTokenizer.from_pretrained(model)
    seq2seq_model = transformers.AutoModelForSeq2SeqLM.from_pretrained(model).to(device)

    def generate(prompts: list[str], max_new_tokens: int) -> list[str]:
        inputs = tokenizer(prompts, padding=True, return_tensors="pt").to(device)
        output_ids = seq2seq_model.generate(
            **inputs, max_new_tokens=max_new_tokens, do_sample=False
        )
        return tokenizer.batch_decode(output_ids, skip_special_tokens=True)

    return generate
