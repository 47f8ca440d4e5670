import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pagequarry.llm import queries
from pagequarry.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from tests.support import sorted_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def connected_component_labels(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def reference_clusters(fingerprints: list[int], max_distance: int) -> list[int]:
    pairs = [
        (i, j)
        for i in range(len(fingerprints))
        for j in range(i)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]
    return connected_component_labels(len(fingerprints), pairs)


def test_query_matches_brute_force(spark, tmp_path, either_plan):
    long_text = generate_text(0, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        *(f"{long_text} {generate_text(seed, seed)}" for seed in range(1, 60)),
        "x y " * 40_000,
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(plain_fingerprint, texts))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in enumerate(reference_clusters(fingerprints, 3))
    ]
    assert len({label for _, _, label in expected}) < len(set(fingerprints))
    assert sorted_rows(queries.simhash_classes(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "distance, cell_variants",
    [(3, 4_000_000), (3, 30_000), (3, 1500), (4, 4_000_000), (1, 1000), (0, 10)],
)
def test_edge_components_match_brute_force_hamming_clusters(
    spark, distance, cell_variants
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(12):
        variants = [rng.getrandbits(64)]
        for _ in range(25):
            variants.append(
                rng.choice(variants)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
        fingerprints.update(variants)
    fingerprints = sorted(fingerprints)
    df = spark.createDataFrame(
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
        "fingerprint bigint",
    )
    edges = [
        [node % 2**64 for node in edge]
        for edge in sorted_rows(
            find_near_duplicate_edges(df.coalesce(2), distance, cell_variants)
        )
    ]
    actual = connected_component_labels(
        len(fingerprints), [tuple(map(fingerprints.index, edge)) for edge in edges]
    )
    assert actual == reference_clusters(fingerprints, distance)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    duplicate_text = generate_text(1, 50)
    unique_text = generate_text(2, 50)
    docs = spark.createDataFrame(
        [
            (4, duplicate_text),
            (2, duplicate_text),
            (2, duplicate_text),
            (None, duplicate_text),
            (7, unique_text),
            (9, None),
            (8, ""),
        ],
        DOCS_SCHEMA,
    )
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("fingerprint", "component_id", "row", "copy")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated, "doc_id", "copy") == [
        (None, "copy"),
        (2, "copy"),
        (7, "copy"),
        (8, "copy"),
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0
