"""Near-duplicate detection with SimHash (Charikar, 2002) and meet-in-the-middle Hamming ball hashing.

Two fingerprints within a given Hamming distance share a variant within half that distance of both, so each fingerprint
emits all such variants and equal variants are grouped. The shuffle key, called a cell, is a variant's leading bits:
one row represents all of a fingerprint's variants in a cell, and the receiving task enumerates them. To handle skew,
a hot cell is split on additional bits until it fits in a task.
"""

import math
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pagequarry.llm.frames import (
    add_columns,
    select_id_and_text,
    shard_count,
    materialize_to_storage,
)
from pagequarry.llm.texts import changes
from pagequarry.operators.components import (
    EDGE_SCHEMA,
    SpanningForest,
    connected_components,
)
from pagequarry.operators.joins import join_summary, union_by_name
from pagequarry.runtime import ensure_parallelism

_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_BITS_PER_SPLIT = 8
_MAX_HOT_CELLS = 1_000_000


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint) per row, setting each bit that is set in over half the word shingles' XXH64 hashes.

    A-Z are lower-cased and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle. A text that is null or has no words gets fingerprint zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
        return [
            np.frombuffer(
                b"".join(_compute_simhash(text, shingle_words) for text in texts), "<i8"
            )
        ]

    return add_columns(
        ensure_parallelism(select_id_and_text(docs)),
        fingerprint_batch,
        "fingerprint bigint",
        keep=["doc_id"],
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_variants: int = 4_000_000,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, linking fingerprints up to ``max_distance`` bits apart.

    component_id is the smallest doc_id in the connected component. Rows with a null doc_id are clustered too, but never
    supply the component_id, which is null if the component has only such rows. Duplicate rows get identical results,
    other columns are ignored, and empty input gives empty output. ``max_cell_variants`` limits how many variants a task
    sorts at once and does not affect the result.
    """
    fingerprints = materialize_to_storage(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize_to_storage(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints, max_distance, max_cell_variants
        )
    ).toDF("fingerprint", "root")
    with_roots = materialize_to_storage(
        distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = join_summary(with_roots, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return join_summary(fingerprints, clusters, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Among rows that share an id, the one with the smallest text hash is kept. Rows with a null id are always kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = clusters.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    hashed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("digest"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
    deduplicated = (
        hashed_docs.join(canonical_ids, "doc_id", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, max_cell_variants: int
) -> DataFrame:
    """Return (node, other) edges that give the same connected components as all pairs within ``max_distance``."""
    radius = (max_distance + 1) // 2
    n_variants = distinct_fingerprints.count() * _hamming_ball_size(64, radius)
    n_partitions = shard_count(distinct_fingerprints, n_variants, 8 * max_cell_variants)
    cell_rows = distinct_fingerprints.select(
        "fingerprint", F.col("fingerprint").alias("stem")
    )
    remaining_flips = radius - F.bit_count(
        F.col("stem").bitwiseXOR(F.col("fingerprint"))
    )
    finalized_dfs = []
    for free_bits in range(64 - _BITS_PER_SPLIT, -1, -_BITS_PER_SPLIT):
        masks_by_flips = F.array(
            *(
                F.lit(_hamming_ball_masks(_BITS_PER_SPLIT, flips))
                for flips in range(radius + 1)
            )
        )
        cell_rows = cell_rows.select(
            "fingerprint",
            "stem",
            F.explode(masks_by_flips[remaining_flips]).alias("flipped"),
        )
        stem = F.col("stem").bitwiseXOR(F.shiftleft("flipped", free_bits))
        cell = F.shiftrightunsigned(stem, free_bits)
        cell_rows = cell_rows.select(
            "fingerprint",
            stem.alias("stem"),
            cell.alias("cell"),
            F.lit(free_bits).alias("free_bits"),
        )
        if free_bits and n_variants >> (64 - free_bits) > max_cell_variants:
            continue
        variants_per_row = F.lit(
            np.array(
                [_hamming_ball_size(free_bits, flips) for flips in range(radius + 1)]
            )
        )[remaining_flips]
        hot_cells = (
            cell_rows.groupBy("cell")
            .agg(F.sum(variants_per_row).alias("load"))
            .filter(F.col("load") > max_cell_variants)
        )
        hot_cells = materialize_to_storage(hot_cells.select("cell"))
        n_hot_cells = hot_cells.count()
        if not n_hot_cells or not free_bits:
            break
        # Split only the hot cells, unless there are too many to broadcast, in which case all cells are split.
        if n_hot_cells <= _MAX_HOT_CELLS:
            finalized_dfs.append(
                cell_rows.join(F.broadcast(hot_cells), "cell", "left_anti")
            )
            cell_rows = cell_rows.join(F.broadcast(hot_cells), "cell", "left_semi")

    cell_groups = (
        union_by_name(*finalized_dfs, cell_rows)
        .repartition(n_partitions, "free_bits", "cell")
        .groupBy("free_bits", "cell")
    )
    return cell_groups.applyInArrow(
        lambda group: _find_collision_edges(group, radius, max_distance), EDGE_SCHEMA
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _hamming_ball_size(bits: int, flips: int) -> int:
    return sum(math.comb(bits, count) for count in range(flips + 1))


@cache
def _hamming_ball_masks(bits: int, flips: int) -> np.ndarray:
    """Return every bit mask with at most ``flips`` of the lowest ``bits`` bits set."""
    position_sets = (
        positions
        for count in range(flips + 1)
        for positions in combinations(range(bits), count)
    )
    return np.array(
        [sum(1 << position for position in positions) for positions in position_sets],
        np.int64,
    )


def _find_collision_edges(group: pa.Table, radius: int, max_distance: int) -> pa.Table:
    """Enumerate one cell's variants and return edges between near-duplicate fingerprints that share a variant.

    Each fingerprint is paired only with the one nearest to the variant. This preserves connectivity: any pair within
    ``max_distance`` shares a midpoint variant, and the fingerprint nearest to it is within ``max_distance`` of both.
    """
    fingerprints = group["fingerprint"].to_numpy()
    stems = group["stem"].to_numpy()
    remaining_flips = radius - np.bitwise_count((fingerprints ^ stems).view(np.uint64))
    variants, source_rows = [], []
    for flips in range(radius + 1):
        row_indices = np.flatnonzero(remaining_flips == flips)
        masks = _hamming_ball_masks(group["free_bits"][0].as_py(), flips)
        variants.append((stems[row_indices, None] ^ masks).ravel())
        source_rows.append(np.repeat(row_indices.astype(np.int32), len(masks)))
    variants = np.concatenate(variants)
    source_rows = np.concatenate(source_rows)
    order = np.argsort(variants)
    is_run_start = changes(variants[order])
    collision_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    variants = variants[collision_indices]
    source_rows = source_rows[collision_indices]

    is_run_start = changes(variants)
    distance_keys = (
        np.bitwise_count((fingerprints[source_rows] ^ variants).view(np.uint64)).astype(
            np.int64
        )
        * len(fingerprints)
        + source_rows
    )
    nearest_rows = np.minimum.reduceat(distance_keys, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ] % len(fingerprints)
    pair_keys = np.sort(nearest_rows * len(fingerprints) + source_rows)
    left, right = (
        fingerprints[indices]
        for indices in np.divmod(pair_keys[changes(pair_keys)], len(fingerprints))
    )
    within_distance = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    forest = SpanningForest(left[within_distance], right[within_distance])
    forest.connect(
        forest.places(left[within_distance]), forest.places(right[within_distance])
    )
    return forest.links()
