"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987), stored in sharded tables.

Words are encoded as integers: a bounded number of the most frequent use their rank, and all others a 62-bit hash.
N-grams are sharded by their last two words and stored with all their suffixes (Brants et al., 2007), so no history is
ever collected into a single task. An n-gram ending in a rare word is co-located with that word's unigram entry; the
entries of frequent words are broadcast. To score a block of texts, the counts of each distinct n-gram are looked up
once, followed by the weights of only those histories from which a token has to back off. With very many shards, counts
and requests are merged in intermediate shuffle stages (see ``relays``), routed by the ``station`` column.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pagequarry.llm.frames import (
    select_id_and_text,
    map_blocks,
    shard_count,
    materialize_to_storage,
)
from pagequarry.llm.gram_tables import (
    PrefixIndex,
    deduplicate_columns,
    pack,
    expand_run_sums,
    segment_sums,
    unpack,
    unpack_tables,
)
from pagequarry.llm.parcels import splitmix64
from pagequarry.llm.relays import ShuffleStage, plan_shuffle_stages
from pagequarry.llm.texts import BLOCK_BYTES, to_utf8_bytes, changes, lengths_to_offsets
from pagequarry.operators.joins import union_by_name
from pagequarry.runtime import ensure_parallelism

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(9)], np.uint64
).view(np.int64)
_HASHED_FLAG = 1 << 62
# The end-of-text token is the empty word, which doubles as the start token. Earlier positions are padded.
_END_TOKEN_HASH = xxh3_64_intdigest(b"") >> 2 | _HASHED_FLAG
_PAD_TOKEN = -1
_RECORDS_SCHEMA = "station int, records binary"
_REQUESTS_SCHEMA = "station int, sender bigint, request binary"
_REPLIES_SCHEMA = "station int, sender bigint, reply binary"
_SCORE_COLUMN_TYPES = {
    "doc_id": "bigint",
    "n_tokens": "bigint",
    "n_known": "bigint",
    "unigram_score": "double",
    "score": "double",
}

# Takes a shard's data and returns a handler that maps the rows of a request to the rows of its reply.
LookupHandlerFactory = Callable[[pa.Table], Callable[[np.ndarray], list]]


@dataclass(frozen=True)
class Layout:
    """The n-gram order, shard count, shuffle fan-out per sender, and the frequent words' hashes and counts by rank."""

    order: int
    shards: int
    fan_out: int
    hashes: np.ndarray
    counts: np.ndarray

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.hashes)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self._ranks.get_indexer(hashes)
        return np.where(ranks < 0, hashes, ranks)

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard ID of each column of ``ngrams``, whose first row holds each n-gram's last word."""
        previous_words = ngrams[1] if len(ngrams) > 1 else _PAD_TOKEN
        hashes = splitmix64(
            np.where(
                ngrams[0] >= _HASHED_FLAG, ngrams[0], ngrams[0] << 32 ^ previous_words
            )
        )
        return (hashes & 0xFFFFFFFF) * self.shards >> 32


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model.

    ``ngrams`` has one row per shard with its n-gram counts. ``histories`` has one row per shard with the ``sums`` used
    to derive backoff weights, and the ``intact`` histories, which lost no probability mass to discounting.
    Totals and log10 backoff weights for histories of a single frequent word are in ``frequent_histories`` instead.
    ``discounts[n - 1, count]`` is the fraction of its count that an n-gram retains.
    """

    layout: Broadcast
    ngrams: DataFrame
    histories: DataFrame
    frequent_histories: Broadcast
    discounts: np.ndarray
    n_tokens: int
    n_distinct: int
    unknown_count: float
    unigram_total: int


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    frequent_words: int = 1 << 19,
    shard_tokens: int = 1_500_000,
    fan_out: int = 1024,
) -> KatzModel:
    """Fit a model on all n-grams up to ``order`` (at least 2) in the full ``text`` of every row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended; null is treated as empty.
    Duplicate rows are counted each time, and other columns are ignored. The mass discounted from unigrams goes to a
    single unknown word. A history with no discounted mass has its total incremented by one, so that no token has zero
    probability and every distribution sums to one. ``frequent_words``, ``shard_tokens`` and ``fan_out`` only affect how
    the counts are partitioned and looked up.
    """
    if order < 2:
        raise ValueError("a backoff model has an order of at least 2")
    texts = ensure_parallelism(docs.select("text"))
    sc = docs.sparkSession.sparkContext
    word_counts = map_blocks(
        texts, _count_words, "hash bigint, count bigint", block_bytes=3 * BLOCK_BYTES
    )
    vocabulary = materialize_to_storage(
        word_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    spectrum = sorted(
        map(tuple, vocabulary.groupBy("count").agg(F.count("*")).collect()),
        reverse=True,
    )
    counts, n_words = np.array(spectrum, np.int64).reshape(-1, 2).T
    n_tokens = int(counts @ n_words)
    max_rare_count = int(counts[np.cumsum(n_words) > frequent_words].max(initial=0))
    frequent_vocab = vocabulary.where(F.col("count") > max_rare_count).toArrow()
    frequent_vocab = frequent_vocab.sort_by(
        [("count", "descending"), ("hash", "ascending")]
    )
    n_shards = shard_count(docs, n_tokens, shard_tokens)
    hashes = frequent_vocab["hash"].to_numpy()
    frequent_counts = frequent_vocab["count"].to_numpy()
    layout = sc.broadcast(Layout(order, n_shards, fan_out, hashes, frequent_counts))

    ngrams = materialize_to_storage(_count_ngrams(texts, layout))
    spectra = np.zeros((order, MAX_DISCOUNTED_COUNT + 2), np.int64)
    spectra[0] = [
        n_words[counts == count].sum() for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    for pos, n_ngrams in (
        ngrams.select(F.posexplode("spectra")).groupBy("pos").sum("col").collect()
    ):
        spectra[1:].flat[pos] = n_ngrams
    discounts = np.array([good_turing_discounts(row) for row in spectra])
    leftover_mass = float((counts - _apply_discounts(counts, discounts[0])) @ n_words)
    unigram_total = n_tokens + (not leftover_mass)

    histories = materialize_to_storage(_sum_histories(ngrams, layout, discounts))
    frequent_sums = unpack_tables(
        histories.select("frequent").toArrow()["frequent"].to_pylist(), order + 2
    )
    stats_by_rank = np.zeros((2, len(frequent_vocab)))
    stats_by_rank[:, frequent_sums[0]] = _history_totals(
        frequent_sums
    ), _backoff_weights(frequent_sums, unigram_total)
    return KatzModel(
        layout,
        ngrams.select("shard", "counts"),
        histories.drop("frequent"),
        sc.broadcast(stats_by_rank),
        discounts,
        n_tokens,
        int(n_words.sum()),
        leftover_mass or 1.0,
        unigram_total,
    )


def good_turing_discounts(spectrum: np.ndarray) -> np.ndarray:
    """Compute the Katz discount for each count from the counts of counts. Values outside (0, 1] fall back to 1."""
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(all="ignore"):
        cutoff_term = (MAX_DISCOUNTED_COUNT + 1) * spectrum[-1] / spectrum[1]
        ratios = (
            (counts + 1) * spectrum[counts + 1] / (counts * spectrum[counts])
            - cutoff_term
        ) / (1 - cutoff_term)
    return np.r_[1.0, np.where((ratios > 0) & (ratios <= 1), ratios, 1.0), 1.0]


def score_texts(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, unigram_score, score) for every row.

    ``score`` is the model's log10 probability of the whole text, and ``unigram_score`` is an add-one smoothed unigram
    baseline. ``n_known`` counts the tokens seen in training. A null or empty text consists of the end token alone.
    Each row is scored independently, even if its ID is null or duplicated. Other columns are ignored, empty input
    returns no rows, and a model trained on no data scores every text as 0.
    """
    layout = model.layout
    frequent_histories = model.frequent_histories
    n_shards = model.layout.value.shards
    discounts = model.discounts
    unknown_count = model.unknown_count
    unigram_total = model.unigram_total
    order = model.layout.value.order
    smoothed_total = model.n_tokens + model.n_distinct + 1

    def encode_block(block: pa.RecordBatch) -> Iterator[list]:
        codes, lengths = _encode(block["text"], layout.value)
        yield [[block["doc_id"].to_pylist()], [lengths], [len(codes)], [pack([codes])]]

    def request_counts(
        stage: ShuffleStage, n_passes: int, pass_idx: int, batch: pa.RecordBatch
    ) -> Iterator[list]:
        for block in batch.to_pylist():
            ngrams = _build_ngrams(
                unpack(block["codes"])[0], np.array(block["lengths"]), layout.value
            )
            in_pass = np.arange(n_shards) // stage.width % n_passes == pass_idx
            yield _build_lookup_requests(
                stage,
                block["block"],
                ngrams.compress(in_pass[layout.value.shard_of(ngrams)], axis=1),
                layout.value,
            )

    def compute_partial_scores(group: pa.Table) -> pa.Table:
        [block] = group.filter(group["codes"].is_valid()).to_pylist()
        [codes], lengths = unpack(block["codes"]), np.array(block["lengths"])
        distinct, _, inverse = _assign_shards(
            _build_ngrams(codes, lengths, layout.value), layout.value
        )
        counts, is_undiscounted = np.split(
            _unpack_ordered_replies(group, 2 * order - 1), [order]
        )
        totals = counts[:-1] + is_undiscounted
        frequent_idx = np.flatnonzero(distinct[0] < _HASHED_FLAG)
        word_totals, word_weights = frequent_histories.value
        counts[0, frequent_idx] = layout.value.counts[distinct[0, frequent_idx]]
        totals[0, frequent_idx] = word_totals[distinct[0, frequent_idx]]

        # The last column is the start-of-text history. All other tokens use the preceding n-gram as their history.
        starts = lengths_to_offsets(lengths)[:-1]
        ngram_idx = inverse[:-1]
        history_idx = np.roll(inverse, 1)[:-1]
        history_idx[starts] = inverse[-1]
        scores = np.zeros(len(codes))
        unmatched = np.arange(len(codes))
        pending_backoffs = []
        for n in range(order - 1, 0, -1):
            count = counts[n][ngram_idx[unmatched]]
            total = totals[n - 1][history_idx[unmatched]]
            hit = count > 0
            scores[unmatched[hit]] = np.log10(
                _apply_discounts(count[hit], discounts[n]) / total[hit]
            )
            unmatched, backoff_idx = unmatched[~hit], unmatched[~hit & (total > 0)]
            histories = _pad_ngrams(
                distinct[:n].take(history_idx[backoff_idx], axis=1), order - 1
            )
            is_broadcast = _is_frequent_word(histories)
            scores[backoff_idx[is_broadcast]] = word_weights[histories[0, is_broadcast]]
            pending_backoffs.append(
                np.vstack(
                    [histories, np.searchsorted(starts, backoff_idx, "right") - 1]
                )[:, ~is_broadcast]
            )
        unigram_counts = counts[0][ngram_idx]
        discounted = np.where(
            unigram_counts[unmatched] > 0,
            _apply_discounts(unigram_counts[unmatched], discounts[0]),
            unknown_count,
        )
        scores[unmatched] += np.log10(discounted / unigram_total)
        token_metrics = {
            "n_known": np.sign(unigram_counts),
            "unigram_score": np.log10((unigram_counts + 1) / smoothed_total),
            "score": scores,
        }
        doc_metrics = {
            name: [np.add.reduceat(values, starts)]
            for name, values in token_metrics.items()
        }
        doc_columns = {
            "doc_id": pa.array([block["doc_ids"]], pa.list_(pa.int64())),
            "n_tokens": [lengths],
            **doc_metrics,
        }
        return pa.table(
            {
                "block": [block["block"]],
                "owed": [pack(np.hstack(pending_backoffs))],
                **doc_columns,
            }
        )

    def request_backoff_weights(
        stage: ShuffleStage, batch: pa.RecordBatch
    ) -> Iterator[list]:
        for block in batch.to_pylist():
            yield _build_lookup_requests(
                stage, block["block"], unpack(block["owed"])[:-1], layout.value
            )

    def add_backoff_weights(group: pa.Table) -> pa.Table:
        block = group.filter(group["owed"].is_valid())
        pending_backoffs, [weights] = unpack(
            block["owed"][0].as_py()
        ), _unpack_ordered_replies(group, 1).view(np.float64)
        doc_columns = {
            name: pc.list_flatten(block[name]) for name in _SCORE_COLUMN_TYPES
        }
        doc_weights = np.bincount(
            pending_backoffs[-1],
            weights[_assign_shards(pending_backoffs[:-1], layout.value)[2]],
            len(doc_columns["score"]),
        )
        return pa.table(
            doc_columns | {"score": doc_columns["score"].to_numpy() + doc_weights}
        )

    schema = (
        "doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, codes binary"
    )
    blocks = map_blocks(
        ensure_parallelism(select_id_and_text(docs)), encode_block, schema
    )
    blocks = materialize_to_storage(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )
    n_blocks, n_tokens = blocks.agg(F.count("*"), F.sum("n_tokens")).first()

    # Replicate each shard to spread the load when the corpus is far larger than the training data.
    n_replicas = math.ceil(
        (n_tokens or 1) / max(2 * model.n_tokens, n_shards * BLOCK_BYTES)
    )
    stages = plan_shuffle_stages(n_shards, layout.value.fan_out, n_replicas)
    n_partitions = shard_count(docs, n_blocks, 4)

    # Requests and tables are far larger than replies, so process the shards in passes, with one pass on disk at a time.
    n_passes = (
        2 * len(stages)
        if n_shards > docs.sparkSession.sparkContext.defaultParallelism
        else 1
    )
    count_replies = []
    for pass_idx in range(n_passes):
        requests = map_blocks(
            blocks.drop("doc_ids"),
            partial(request_counts, stages[0], n_passes, pass_idx),
            _REQUESTS_SCHEMA,
            "codes",
        )
        pass_filter = f"shard div {stages[0].width} % {n_passes} = {pass_idx}"
        shard_tables = union_by_name(model.ngrams, model.histories.drop("sums")).where(
            pass_filter
        )
        count_replies.append(
            materialize_to_storage(
                _look_up(
                    requests,
                    shard_tables,
                    partial(_make_count_lookup, order),
                    layout,
                    stages,
                )
            )
        )
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _SCORE_COLUMN_TYPES.items()
    )
    with_replies = union_by_name(
        blocks, union_by_name(*count_replies).withColumnRenamed("sender", "block")
    ).repartition(n_partitions, "block")
    partial_scores = materialize_to_storage(
        with_replies.groupBy("block").applyInArrow(
            compute_partial_scores, f"block bigint, owed binary, {array_fields}"
        )
    )

    requests = map_blocks(
        partial_scores.select("block", "owed"),
        partial(request_backoff_weights, stages[0]),
        _REQUESTS_SCHEMA,
        "owed",
    )
    make_handler = partial(_make_backoff_lookup, frequent_histories, unigram_total)
    weight_replies = materialize_to_storage(
        _look_up(requests, model.histories.drop("intact"), make_handler, layout, stages)
    )
    with_replies = union_by_name(
        partial_scores, weight_replies.withColumnRenamed("sender", "block")
    ).repartition(n_partitions, "block")
    return with_replies.groupBy("block").applyInArrow(
        add_backoff_weights, ", ".join(map(" ".join, _SCORE_COLUMN_TYPES.items()))
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every token and the token count of each text."""
    data, offsets = to_utf8_bytes(texts)
    delimited = np.insert(data, offsets, ord(" "))
    is_space = (delimited == ord(" ")) | (
        (delimited >= ord("\t")) & (delimited <= ord("\r"))
    )
    starts, ends = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    hashes = _hash_words(
        delimited.tobytes().translate(_LOWERCASE_TABLE), starts, ends - starts
    )
    token_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return (
        np.insert(hashes, token_offsets[1:], _END_TOKEN_HASH),
        np.diff(token_offsets) + 1,
    )


def _hash_words(text: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each word. A word under 16 bytes fits in two integers along with its size, so that case is vectorized."""
    int64_windows = np.ndarray(len(text), "<i8", text + bytes(8), strides=1)
    heads = int64_windows[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip")
    tails = sizes << 56
    tail_idx = np.flatnonzero(sizes > 8)
    tails[tail_idx] |= int64_windows[starts[tail_idx] + 8] & _BYTE_PREFIX_MASKS.take(
        sizes[tail_idx] - 8, mode="clip"
    )
    hashes = splitmix64(splitmix64(heads) ^ tails)
    long_idx = np.flatnonzero(sizes >= 16)
    long_words = (
        text[start : start + size]
        for start, size in zip(starts[long_idx].tolist(), sizes[long_idx].tolist())
    )
    hashes[long_idx] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64).view(
        np.int64
    )
    return hashes & (_HASHED_FLAG - 1) | _HASHED_FLAG


def _count_words(block: pa.RecordBatch) -> Iterator[list]:
    yield np.unique(_tokenize(block["text"])[0], return_counts=True)


def _encode(texts: pa.Array, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    hashes, lengths = _tokenize(texts)
    return layout.codes(hashes), lengths


def _build_ngrams(codes: np.ndarray, lengths: np.ndarray, layout: Layout) -> np.ndarray:
    """Build one column per token, holding its code and the preceding codes, plus a final start-of-text column."""
    ngrams = np.empty((layout.order, len(codes) + 1), np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    ngrams[0, :-1], ngrams[0, -1], ngrams[1:, -1] = codes, codes[-1], _PAD_TOKEN
    for lag in range(1, layout.order):
        ngrams[lag, 1:-1] = ngrams[lag - 1, :-2]
        ngrams[lag, starts] = ngrams[lag - 1, -1]
    return ngrams


def _pad_ngrams(ngrams: np.ndarray, width: int) -> np.ndarray:
    return np.vstack(
        [ngrams, np.full((width - len(ngrams), ngrams.shape[1]), _PAD_TOKEN)]
    )


def _is_frequent_word(histories: np.ndarray) -> np.ndarray:
    return (histories[0] < _HASHED_FLAG) & (histories[1:] == _PAD_TOKEN).all(axis=0)


def _assign_shards(
    ngrams: np.ndarray, layout: Layout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct columns sorted by shard and last words, their shard IDs, and the inverse index."""
    shard_ids = layout.shard_of(ngrams)
    unique_idx, inverse = deduplicate_columns(ngrams, shard_ids)
    return ngrams.take(unique_idx, axis=1), shard_ids[unique_idx], inverse


def _sum_records_by_group(
    records: np.ndarray, width: int, unique_idx: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Sum records per group. A record is ``width`` word codes, a count, and any number of doubles bit-cast to int64."""
    sums = np.empty((len(records), len(unique_idx)), np.int64)
    sums[:width], sums[width] = records[:width].take(unique_idx, axis=1), np.bincount(
        group_ids, records[width]
    )
    for row in range(width + 1, len(records)):
        sums[row].view(np.float64)[:] = np.bincount(
            group_ids, records[row].view(np.float64)
        )
    return sums


def _ngrams_of_order(table: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of ``order`` and their counts from a sorted shard table. Lower orders roll up the highest."""
    if order == len(table) - 1:
        table = table.compress(table[-2] != _PAD_TOKEN, axis=1)
        return table[:-1], table[-1]
    starts = np.flatnonzero(changes(*table[:order]))
    is_complete = table[order - 1][starts] != _PAD_TOKEN
    return (
        table[:order].take(starts[is_complete], axis=1),
        segment_sums(table[-1], starts)[is_complete],
    )


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def _combine_and_partition(
    stage: ShuffleStage,
    records: np.ndarray,
    width: int,
    layout: Layout,
    sender: int | None = None,
) -> list:
    """Pre-aggregate ``records`` by their first ``width`` words and return the destinations and packed payloads."""
    # Route by partition ID so that a retried task sends every count to the same destination, regardless of row order.
    sender = TaskContext.get().partitionId() if sender is None else sender
    shard_ids = layout.shard_of(records[:width])
    unique_idx, group_ids = deduplicate_columns(records[:width], shard_ids)
    sums = _sum_records_by_group(records, width, unique_idx, group_ids)
    return list(
        stage.send(sender, shard_ids[unique_idx], sums, partial(pack, in_order=True))
    )


def _reduce_by_shard(
    payloads: DataFrame,
    width: int,
    layout: Broadcast,
    finalize: Callable[[np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Sum the records sent to each shard and return one row per shard by applying ``finalize`` to the sorted sums."""
    stages = plan_shuffle_stages(layout.value.shards, layout.value.fan_out)

    def unpack_records(group: pa.Table) -> np.ndarray:
        return np.hstack(list(map(unpack, group["records"].to_pylist())))

    def combine_and_forward(stage: ShuffleStage, group: pa.Table) -> pa.Table:
        return pa.table(
            _combine_and_partition(
                stage,
                unpack_records(group),
                width,
                layout.value,
                group["station"][0].as_py(),
            ),
            group.column_names,
        )

    def aggregate_shard(group: pa.Table) -> pa.Table:
        records = unpack_records(group)
        records = _sum_records_by_group(
            records, width, *deduplicate_columns(records[:width])
        )
        return pa.table(
            {
                "shard": group["station"][:1],
                **{name: [value] for name, value in finalize(records).items()},
            }
        )

    for stage, next_stage in pairwise(stages):
        payloads = stage.receive(
            payloads, partial(combine_and_forward, next_stage), _RECORDS_SCHEMA
        )
    return stages[-1].receive(payloads, aggregate_shard, f"shard int, {schema}")


def _count_ngrams(texts: DataFrame, layout: Broadcast) -> DataFrame:
    """Return (shard, counts, spectra): each shard's n-gram table and, per order, a histogram of its small counts."""
    order = layout.value.order
    stage = plan_shuffle_stages(layout.value.shards, layout.value.fan_out)[0]

    def count_block(block: pa.RecordBatch) -> Iterator[list]:
        ngrams = _build_ngrams(*_encode(block["text"], layout.value), layout.value)[
            :, :-1
        ]
        yield _combine_and_partition(
            stage, np.vstack([ngrams, np.ones_like(ngrams[0])]), order, layout.value
        )

    def finalize(table: np.ndarray) -> dict:
        n_bins = MAX_DISCOUNTED_COUNT + 2
        clipped_counts = [
            np.minimum(_ngrams_of_order(table, n)[1], n_bins)
            for n in range(2, order + 1)
        ]
        spectra = np.concatenate(
            [
                np.bincount(counts, minlength=n_bins)[:n_bins]
                for counts in clipped_counts
            ]
        )
        return {"counts": pack(table, in_order=True), "spectra": spectra}

    payloads = map_blocks(texts, count_block, _RECORDS_SCHEMA)
    return _reduce_by_shard(
        payloads, order, layout, finalize, "counts binary, spectra array<bigint>"
    )


def _sum_histories(
    ngrams_df: DataFrame, layout: Broadcast, discounts: np.ndarray
) -> DataFrame:
    """Return (shard, sums, frequent, intact). Single frequent words go in ``frequent``, other histories in ``sums``.

    Each history has three sums over the words that followed it: their counts, the mass removed by discounting, and
    their discounted counts under the lower-order history.
    """
    width = layout.value.order - 1
    stage = plan_shuffle_stages(layout.value.shards, layout.value.fan_out)[0]

    def sum_continuations(batch: pa.RecordBatch) -> Iterator[list]:
        for shard in batch.to_pylist():
            table = unpack(shard["counts"])
            for n in range(2, width + 2):
                ngrams, counts = _ngrams_of_order(table, n)
                lower_order_counts = expand_run_sums(counts, changes(*ngrams[:-1]))
                if n == 2:
                    is_frequent = ngrams[0] < _HASHED_FLAG
                    lower_order_counts[is_frequent] = layout.value.counts[
                        ngrams[0, is_frequent]
                    ]
                masses = counts - _apply_discounts(
                    counts, discounts[n - 1]
                ), _apply_discounts(lower_order_counts, discounts[n - 2])
                records = np.vstack(
                    [
                        _pad_ngrams(ngrams[1:], width),
                        counts,
                        *(mass.view(np.int64) for mass in masses),
                    ]
                )
                yield _combine_and_partition(
                    stage, records, width, layout.value, shard["shard"]
                )

    def finalize(sums: np.ndarray) -> dict:
        is_frequent = _is_frequent_word(sums[:width])
        parts = {
            "sums": sums.compress(~is_frequent, axis=1),
            "frequent": sums.compress(is_frequent, axis=1),
        }
        parts["intact"] = sums[:width].compress(~is_frequent & (sums[-2] == 0), axis=1)
        return {name: pack(part, in_order=True) for name, part in parts.items()}

    payloads = map_blocks(
        ngrams_df.select("shard", "counts"),
        sum_continuations,
        _RECORDS_SCHEMA,
        "counts",
    )
    return _reduce_by_shard(
        payloads, width, layout, finalize, "sums binary, frequent binary, intact binary"
    )


def _history_totals(sums: np.ndarray) -> np.ndarray:
    """Return each history's count, plus one if it lost no mass to discounting."""
    return sums[-3] + (sums[-2] == 0)


def _backoff_weights(
    sums: np.ndarray, lower_order_totals: np.ndarray | int
) -> np.ndarray:
    """Return log10 of each history's leftover mass divided by the lower-order mass of the words unseen after it."""
    leftover_mass, lower_order_mass = sums[-2:].view(np.float64)
    return np.log10(
        np.where(leftover_mass > 0, leftover_mass, 1.0)
        / _history_totals(sums)
        / (1 - lower_order_mass / lower_order_totals)
    )


def _build_lookup_requests(
    stage: ShuffleStage, block: int, ngrams: np.ndarray, layout: Layout
) -> list:
    """Build a block's lookup requests for the distinct columns of ``ngrams``."""
    distinct, shard_ids, _ = _assign_shards(ngrams, layout)
    destinations, payloads = stage.send(
        splitmix64(np.array([block])).item(),
        shard_ids,
        distinct,
        partial(pack, in_order=True),
    )
    return [destinations, [block] * len(payloads), payloads]


def _unpack_ordered_replies(group: pa.Table, width: int) -> np.ndarray:
    return unpack_tables(
        group.sort_by("station")["reply"].drop_null().to_pylist(), width
    )


def _look_up(
    requests: DataFrame,
    shard_tables: DataFrame,
    make_handler: LookupHandlerFactory,
    layout: Broadcast,
    stages: list[ShuffleStage],
) -> DataFrame:
    """Return one reply per request sent to the first stage. Intermediate stages deduplicate keys across senders.

    With multiple stages, ``requests`` is read twice, so it must be materialized or derived from materialized data
    without a shuffle.
    """
    stage, *next_stages = stages

    def unpack_requests(group: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
        request_rows = group.filter(group["request"].is_valid()).sort_by("sender")
        return request_rows.select(["station", "sender"]), list(
            map(unpack, request_rows["request"].to_pylist())
        )

    def handle_requests(group: pa.Table) -> pa.Table:
        request_rows = group.select(["station", "sender", "request"]).drop_null()
        handler = make_handler(group)
        replies = [
            pack(handler(unpack(request)))
            for request in request_rows["request"].to_pylist()
        ]
        return request_rows.drop_columns("request").append_column(
            "reply", pa.array(replies, pa.binary())
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        sender, (_, queries) = group["station"][0].as_py(), unpack_requests(group)
        distinct, shard_ids, _ = _assign_shards(np.hstack(queries), layout.value)
        destinations, payloads = next_stages[0].send(
            sender, shard_ids, distinct, partial(pack, in_order=True)
        )
        return pa.table(
            {
                "station": destinations,
                "sender": [sender] * len(payloads),
                "request": payloads,
            }
        )

    def scatter_replies(group: pa.Table) -> pa.Table:
        senders, queries = unpack_requests(group)
        inverse = _assign_shards(np.hstack(queries), layout.value)[2]
        results = np.hstack(
            list(map(unpack, group.sort_by("sender")["reply"].drop_null().to_pylist()))
        )
        idx_by_sender = np.split(
            inverse, np.cumsum([query.shape[1] for query in queries])[:-1]
        )
        return senders.append_column(
            "reply",
            pa.array([pack(results.take(idx, axis=1)) for idx in idx_by_sender]),
        )

    if not next_stages:
        first_replica = F.col("shard") * stage.lanes
        replicas = shard_tables.withColumn(
            "station",
            F.explode(F.sequence(first_replica, first_replica + stage.lanes - 1)),
        ).drop("shard")
        return stage.receive(
            union_by_name(replicas, requests), handle_requests, _REPLIES_SCHEMA
        )
    merged_requests = stage.receive(requests, forward_requests, _REQUESTS_SCHEMA)
    replies = _look_up(
        (
            materialize_to_storage(merged_requests)
            if len(next_stages) > 1
            else merged_requests
        ),
        shard_tables,
        make_handler,
        layout,
        next_stages,
    )
    routed_replies = materialize_to_storage(
        replies.toDF("sender", "station", "reply").withColumn(
            "station", F.col("station").cast("int")
        )
    )
    return stage.receive(
        union_by_name(requests, routed_replies), scatter_replies, _REPLIES_SCHEMA
    )


def _make_count_lookup(order: int, shard: pa.Table) -> Callable[[np.ndarray], list]:
    """Build a handler that returns each n-gram's suffix counts and whether each suffix is an undiscounted history."""
    table = unpack_tables(shard["counts"].drop_null().to_pylist(), order + 1)
    undiscounted = unpack_tables(shard["intact"].drop_null().to_pylist(), order - 1)
    index = PrefixIndex(table[:-1])
    counts = []
    flags = []
    for n, starts in enumerate(index.starts):
        # A shard holds only a partial count for a frequent word.
        is_complete = (
            table[n][starts] != _PAD_TOKEN if n else table[0][starts] >= _HASHED_FLAG
        )
        counts.append(np.r_[segment_sums(table[-1], starts) * is_complete, 0])
    for n, prefix_ids in enumerate(index.find(undiscounted)):
        flags.append(np.zeros(len(counts[n]), bool))
        flags[n][prefix_ids[(undiscounted != _PAD_TOKEN).sum(axis=0) == n + 1]] = True

    def look_up_counts(ngrams: np.ndarray) -> list:
        prefix_ids = index.find(ngrams)
        return [
            values[ids]
            for values, ids in [*zip(counts, prefix_ids), *zip(flags, prefix_ids)]
        ]

    return look_up_counts


def _make_backoff_lookup(
    frequent: Broadcast, unigram_total: int, shard: pa.Table
) -> Callable[[np.ndarray], list]:
    """Build a handler that returns backoff weights bit-cast to int64. Every history must have been seen in training."""
    sums = unpack(shard["sums"].drop_null()[0].as_py())
    index = PrefixIndex(sums[:-3])
    totals = _history_totals(sums)

    def look_up_weights(histories: np.ndarray) -> list:
        lower_order = histories.copy()
        lengths = (histories != _PAD_TOKEN).sum(axis=0)
        lower_order[lengths - 1, np.arange(len(lengths))] = _PAD_TOKEN
        lower_order_totals = np.where(
            lengths == 1, unigram_total, totals[index.find(lower_order)[-1]]
        )
        is_broadcast = (lengths > 1) & _is_frequent_word(lower_order)
        lower_order_totals[is_broadcast] = frequent.value[
            0, lower_order[0, is_broadcast]
        ]
        return [
            _backoff_weights(
                sums.take(index.find(histories)[-1], axis=1), lower_order_totals
            ).view(np.int64)
        ]

    return look_up_weights
