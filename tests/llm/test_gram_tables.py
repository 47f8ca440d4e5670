import numpy as np
import pytest

from pagequarry.llm.gram_tables import PrefixIndex, deduplicate_columns, pack, unpack

SAMPLE_VALUES = np.array(
    [0, 1, 7, 300, 70_000, -1, 2**30, 2**62 + 5, 2**63 - 1, -(2**63)]
)


def random_table(
    width: int, length: int, values: np.ndarray = SAMPLE_VALUES
) -> np.ndarray:
    return np.random.default_rng(length).choice(values, (width, length))


@pytest.mark.parametrize("in_order", [False, True])
@pytest.mark.parametrize("width, length", [(1, 0), (3, 0), (1, 50), (2, 1), (4, 3000)])
def test_pack_unpack_round_trip(width, length, in_order):
    table = random_table(width, length)
    for original in (
        table,
        table[:, deduplicate_columns(table)[0]],
        np.zeros_like(table),
    ):
        assert np.array_equal(unpack(pack(original, in_order)), original)


def test_deduplicate_columns_groups_duplicates_in_consistent_order_across_subsets():
    table = random_table(4, 3000)
    unique_indices, group_ids = deduplicate_columns(table)
    assert np.array_equal(table[:, unique_indices[group_ids]], table) and len(
        unique_indices
    ) == len(set(zip(*table)))
    assert (np.diff(group_ids[:20][deduplicate_columns(table[:, :20])[0]]) > 0).all()


@pytest.mark.parametrize("length", [0, 1, 150])
def test_prefix_index_finds_exactly_the_indexed_prefixes(length):
    table, lookups = random_table(3, length, SAMPLE_VALUES[1:-1]), random_table(3, 2000)
    table = table[:, deduplicate_columns(table)[0]]
    index = PrefixIndex(table)
    for prefix_length, (starts, actual_ids) in enumerate(
        zip(index.starts, index.find(lookups), strict=True), 1
    ):
        prefix_ids = {
            prefix: prefix_id
            for prefix_id, prefix in enumerate(zip(*table[:prefix_length, starts]))
        }
        assert set(prefix_ids) == set(zip(*table[:prefix_length]))
        assert actual_ids.tolist() == [
            prefix_ids.get(prefix, -1) for prefix in zip(*lookups[:prefix_length])
        ]
