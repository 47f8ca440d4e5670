"""Word-level language identification with a linear-chain conditional random field (Lafferty et al., 2001).

A word's features are its affixes, its character n-grams and its lexicon entry. Documents have only one label each,
so the model is trained on synthetic code-switched sequences built by concatenating runs of their words.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagequarry.llm.frames import add_columns, materialize_to_storage
from pagequarry.llm.parcels import splitmix64
from pagequarry.llm.texts import (
    to_utf8_bytes,
    to_code_points,
    changes,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from pagequarry.operators.arrays import to_list_array
from pagequarry.runtime import ensure_parallelism

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
_NGRAM, _PREFIX, _SUFFIX, _LEXICON = np.array(
    [0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32
)
_LEXICON_MIN_COUNT = 4
_LEXICON_PURITIES = (0.6, 0.9)
_SEQUENCE_WORDS = 32
_SEQUENCES_PER_STEP = 96
_MEAN_RUN_WORDS = 16
_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: per-language feature weights, transition weights and a lexicon keyed by sorted word hashes."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon_words: np.ndarray
    lexicon_entries: np.ndarray


def fit_language_model(
    docs: DataFrame,
    sample_docs: int = 1000,
    sample_bytes: int = 500_000,
    steps_per_language: int = 20,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows where either is null and languages with no words.

    The training sample is bounded: for each language, distinct full texts are selected in hash order until either
    ``sample_docs`` or ``sample_bytes`` is reached. The result does not depend on row order.
    """
    labelled = docs.select("lang", "text", F.xxhash64("text").alias("draw")).dropna()
    window = Window.partitionBy("lang").orderBy("draw")
    sizes = materialize_to_storage(
        labelled.groupBy("lang", "draw").agg(
            F.max(F.octet_length("text")).alias("size")
        )
    )
    counts = docs.sparkSession.createDataFrame(
        sizes.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    )
    if counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    # Prefilter to hashes low enough to plausibly be sampled, so that no single task has to sort an entire language.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = sizes.join(F.broadcast(counts), "lang").filter(
        expected_rank <= 2 * sample_docs
    )
    keys = candidates.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= sample_docs
    )
    keys = keys.withColumn("before", F.sum("size").over(window) - F.col("size")).filter(
        F.col("before") < sample_bytes
    )
    sample = (
        labelled.join(F.broadcast(keys), ["lang", "draw"], "left_semi")
        .distinct()
        .toArrow()
    )
    return _train(
        sample.sort_by([("lang", "ascending"), ("draw", "ascending")]),
        steps_per_language,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Label every word in ``text`` with the forward-backward algorithm and add three prediction columns.

    ``lang_pred`` is the language with the largest expected fraction of the words (ties are broken alphabetically) and
    ``score`` is that fraction. ``lang_spans`` lists runs of same-language words as (start, end, lang), with offsets in
    code points. Null texts and texts without letters get "und", a score of 0 and no spans, as does every text if the
    model has no languages. Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Existing columns with these names are replaced. ``keep`` selects the input columns to return (default: all).
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"
    return add_columns(
        ensure_parallelism(docs),
        lambda batch: _predict_languages(batch["text"], model_bc.value),
        schema,
        keep=keep,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows where a single language accounts for at least ``min_score`` of the words."""
    wrapped = docs.select(
        "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    filtered = identify_languages(wrapped, model).filter(
        (F.size("lang_spans") > 0) & (F.col("score") >= min_score)
    )
    return filtered.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's posterior label distribution and the expected transition counts.

    ``emissions`` (words x labels) and ``transitions`` (labels x labels) are potentials. Sequences are concatenated in
    ``emissions`` and delimited by ``lengths``. Each time step is vectorised across all sequences, longest first.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    order = lengths_to_offsets(lengths)[longest_first][
        concat_ranges(0, n_active)
    ] + np.repeat(np.arange(len(n_active)), n_active)
    step_offsets = lengths_to_offsets(n_active).tolist()
    steps = list(zip(step_offsets, step_offsets[1:], n_active[1:].tolist()))
    emissions = emissions.take(order, axis=0)
    ones = np.ones_like(transitions)

    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for prev, curr, count in steps:
        alpha = forward[curr : curr + count]
        alpha *= forward[prev : prev + count].dot(transitions)
        alpha /= alpha.dot(ones)
    for prev, curr, count in reversed(steps):
        beta = (emissions[curr : curr + count] * backward[curr : curr + count]).dot(
            transitions.T
        )
        backward[prev : prev + count] = beta / beta.dot(ones)

    sources = forward.take(
        concat_ranges(np.array(step_offsets[:-2], np.int64), n_active[1:]), axis=0
    )
    targets = (emissions * backward)[len(order) - len(sources) :]
    expected_counts = transitions * sources.T.dot(
        targets / (sources.dot(transitions) * targets).dot(ones)
    )
    forward *= backward
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (forward / forward.dot(ones)).take(inverse_order, axis=0), expected_counts


@dataclass(frozen=True)
class _TokenizedWords:
    """Dictionary-encoded words from a batch of texts: each word's row, start offset and index into ``spellings``."""

    rows: np.ndarray
    starts: np.ndarray
    indices: np.ndarray
    spellings: pa.Array


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Return a lookup table from code point to lowercase letter, with zero for non-letters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = list(filter(str.isalpha, map(chr, range(len(table)))))
    table[list(map(ord, letters))] = [
        ord(unicodedata.normalize("NFKC", letter).lower()[0]) for letter in letters
    ]
    return table


def _split_words(texts: pa.Array) -> _TokenizedWords:
    code_points, offsets, _ = to_code_points(texts)
    letters = _lowercase_letter_table().take(code_points)
    is_letter = letters != 0
    starts = np.flatnonzero(is_letter[1:] > is_letter[:-1]) + 1
    rows = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(starts, offsets), append=len(starts)),
    )
    # Each slice extends to the start of the next word, so it has trailing zeros.
    words = from_bytes(letters, np.r_[starts, len(letters)]).dictionary_encode()
    return _TokenizedWords(
        rows, starts - offsets[rows], words.indices.to_numpy(), words.dictionary
    )


class _Features:
    """Hashed features for an array of words. N-grams are stored per starting letter, all other features per word."""

    def __init__(self, words: pa.Array):
        data, offsets = to_utf8_bytes(words)
        letters = data.view(np.uint32)
        self.lengths = np.diff(lengths_to_offsets(letters != 0)[offsets // 4])
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        letters = letters[letters != 0]
        positions = concat_ranges(0, self.lengths)
        remaining = np.repeat(self.lengths, self.lengths) - positions
        self.hashes = np.add.reduceat(
            splitmix64(positions << 32 | letters), self._starts
        )
        self._by_letter = []
        self._by_word = []
        ngrams = np.zeros_like(letters)
        for size in range(1, _MAX_NGRAM_LENGTH + 1):
            ngrams = (ngrams * np.uint32(0x01000193) + np.roll(letters, 1 - size)) * (
                remaining >= size
            )
            suffix_starts = self._starts + np.maximum(self.lengths - size, 0)
            self._by_letter.append(self._slots(ngrams, _NGRAM))
            self._by_word += [
                self._slots(ngrams[self._starts], _PREFIX),
                self._slots(ngrams[suffix_starts], _SUFFIX),
            ]

    def with_lexicon(self, model: LanguageModel) -> "_Features":
        entries = np.zeros(len(self.hashes), np.uint32)
        if len(model.lexicon_words):
            indices = np.searchsorted(model.lexicon_words, self.hashes) % len(
                model.lexicon_words
            )
            entries = model.lexicon_entries[indices] * (
                model.lexicon_words[indices] == self.hashes
            )
        self._by_word.append(self._slots(entries, _LEXICON))
        return self

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return emission potentials (words x languages). N-gram scores are scaled down so long words don't dominate."""
        scores = np.empty((len(weights), len(self.lengths)), np.float32)
        for lang_scores, lang_weights in zip(scores, weights):
            ngram_scores = np.add.reduceat(
                sum(map(lang_weights.take, self._by_letter)), self._starts
            ) / np.sqrt(self.lengths)
            lang_scores[:] = ngram_scores + sum(map(lang_weights.take, self._by_word))
        return np.ascontiguousarray(
            np.exp(np.maximum(scores - scores.max(axis=0), -30)).T
        )

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Return the gradient (languages x features) for ``errors`` (words x languages). Bucket 0 means no feature."""
        buckets = np.concatenate(self._by_letter + self._by_word)
        gradient = np.empty((errors.shape[1], 1 << _FEATURE_BITS), np.float32)
        for lang_gradient, lang_errors in zip(gradient, errors.T):
            letter_errors = np.repeat(lang_errors / np.sqrt(self.lengths), self.lengths)
            feature_errors = np.concatenate(
                [letter_errors] * len(self._by_letter)
                + [lang_errors] * len(self._by_word)
            )
            lang_gradient[:] = np.bincount(buckets, feature_errors, len(lang_gradient))
        gradient[:, 0] = 0
        return gradient

    @staticmethod
    def _slots(values: np.ndarray, multiplier: np.uint32) -> np.ndarray:
        return (values * multiplier >> np.uint32(32 - _FEATURE_BITS)).astype(np.intp)


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of frequent words and, for each, an entry encoding its dominant language and purity bucket."""
    words, word_indices, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    best_lang = np.zeros(len(words), np.int64)
    max_freq = np.zeros(len(words))
    total_freq = np.zeros(len(words))
    for language in range(n_languages):
        lang_words = word_indices[labels == language]
        freq = np.bincount(lang_words, minlength=len(words)) / len(lang_words)
        best_lang[freq > max_freq] = language
        max_freq = np.maximum(max_freq, freq)
        total_freq = total_freq + freq
    entries = (
        1
        + best_lang * (len(_LEXICON_PURITIES) + 1)
        + np.searchsorted(_LEXICON_PURITIES, max_freq / total_freq)
    )
    is_frequent = counts >= _LEXICON_MIN_COUNT
    return words[is_frequent], entries[is_frequent].astype(np.uint32)


def _train(sample: pa.Table, steps_per_language: int) -> LanguageModel:
    """Maximise the conditional likelihood with AdaGrad. ``sample`` must be sorted by language."""
    words = _split_words(sample["text"].combine_chunks())
    rows_with_words = np.unique(words.rows)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object)[rows_with_words],
        return_inverse=True,
    )
    labels = labels[np.searchsorted(rows_with_words, words.rows)]
    n_languages = len(languages)
    model = LanguageModel(
        tuple(languages),
        np.zeros((n_languages, 1 << _FEATURE_BITS), np.float32),
        np.zeros((n_languages, n_languages), np.float32),
        *_build_lexicon(
            _Features(words.spellings).hashes[words.indices], labels, n_languages
        ),
    )
    rng = np.random.default_rng(0)
    word_counts = np.bincount(labels, minlength=n_languages)
    accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    for _ in range(steps_per_language * n_languages):
        positions = _sample_training_positions(rng, word_counts)
        features = _Features(
            words.spellings.take(words.indices[positions])
        ).with_lexicon(model)
        lengths = np.full(_SEQUENCES_PER_STEP, _SEQUENCE_WORDS)
        posterior, expected = forward_backward(
            features.potentials(model.weights), lengths, np.exp(model.transitions)
        )
        targets = labels[positions].reshape(-1, _SEQUENCE_WORDS)
        observed = np.zeros_like(expected)
        np.add.at(observed, (targets[:, :-1], targets[:, 1:]), 1)
        gradients = [
            features.gradient(np.eye(n_languages)[targets.ravel()] - posterior),
            observed - expected,
        ]
        for params, accumulator, gradient, learning_rate in zip(
            (model.weights, model.transitions),
            accumulators,
            gradients,
            (_LEARNING_RATE, _TRANSITION_LEARNING_RATE),
        ):
            accumulator += gradient * gradient
            params += learning_rate * gradient / np.sqrt(accumulator)
    return model


def _sample_training_positions(
    rng: np.random.Generator, word_counts: np.ndarray
) -> np.ndarray:
    """Sample the word positions for one training step, as runs with a random length, language and start offset."""
    n_words = _SEQUENCES_PER_STEP * _SEQUENCE_WORDS
    run_ids = np.cumsum(rng.random(n_words) < 1 / _MEAN_RUN_WORDS)
    language = rng.integers(len(word_counts), size=run_ids[-1] + 1)[run_ids]
    offsets = rng.integers(1 << 40, size=run_ids[-1] + 1)[run_ids] + np.arange(n_words)
    return lengths_to_offsets(word_counts)[language] + offsets % word_counts[language]


def _predict_languages(texts: pa.Array, model: LanguageModel) -> list:
    words = _split_words(texts)
    if not model.languages or not len(words.rows):
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)]
    features = _Features(words.spellings).with_lexicon(model)
    counts = np.bincount(words.rows, minlength=len(texts))
    potentials = features.potentials(model.weights).take(words.indices, axis=0)
    posterior, _ = forward_backward(potentials, counts, np.exp(model.transitions))
    scores = np.array(
        [np.bincount(words.rows, probs, len(texts)) for probs in posterior.T]
    ) / np.maximum(counts, 1)
    lang_codes = pa.array([*model.languages, UNDETERMINED])

    labels = posterior.argmax(axis=1)
    first_words = np.flatnonzero(changes(words.rows, labels))
    last_words = np.r_[first_words[1:], len(labels)] - 1
    ends = words.starts[last_words] + features.lengths[words.indices[last_words]]
    spans = pa.record_batch(
        {
            "start": words.starts[first_words],
            "end": ends,
            "lang": lang_codes.take(labels[first_words]),
        }
    )
    return [
        lang_codes.take(
            np.where(counts > 0, scores.argmax(axis=0), len(model.languages))
        ),
        np.minimum(scores.max(axis=0), 1.0),
        to_list_array(
            spans.to_struct_array(),
            np.bincount(words.rows[first_words], minlength=len(texts)),
        ),
    ]
