"""Tokenizers, which take a list of texts and return the starting character offset of each token in each text."""

import re
from collections.abc import Callable

from pagequarry.models.loading import LazyWorkerModel

Tokenizer = Callable[[list[str]], list[list[int]]]

_TOKEN_PATTERN = re.compile(r"\w{1,4}|\S")


def four_letter_pieces(texts: list[str]) -> list[list[int]]:
    """Stub tokenizer using a common heuristic: a token is up to four word characters or one other non-space one."""
    return [
        [match.start() for match in _TOKEN_PATTERN.finditer(text)] for text in texts
    ]


def model_tokenizer(file: str) -> Tokenizer:
    """A model's own ``tokenizer.json``."""
    return LazyWorkerModel(_load_tokenizer, file)


def _load_tokenizer(file: str) -> Tokenizer:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_offsets(texts: list[str]) -> list[list[int]]:
        encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        return [[start for start, _ in encoding.offsets] for encoding in encodings]

    return get_token_offsets
