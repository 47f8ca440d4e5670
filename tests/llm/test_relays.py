from collections import defaultdict

import numpy as np
import pytest

from pagequarry.llm.parcels import unpack
from pagequarry.llm.relays import plan_shuffle_stages


@pytest.mark.parametrize(
    "shards, fan_out, copies, n_hops",
    [(1, 2, 1, 1), (8, 8, 3, 1), (27, 3, 2, 3), (50, 8, 1, 2)],
)
def test_routes_records_to_shards_with_bounded_fan_out_and_skew(
    shards, fan_out, copies, n_hops
):
    stages = plan_shuffle_stages(shards, fan_out, copies)
    records_by_partition = {
        sender: list(range(shards)) for sender in range(shards * copies)
    }
    for stage in stages:
        stage_input = records_by_partition
        records_by_partition = defaultdict(list)
        for sender, records in stage_input.items():
            target_partitions, payloads = stage.send(
                sender, np.sort(records), np.sort(records)[None]
            )
            assert len(payloads) <= fan_out
            for partition, payload in zip(
                target_partitions.to_pylist(), payloads.to_pylist()
            ):
                records_by_partition[partition] += unpack(payload)[0].tolist()
        assert (
            max(records_by_partition) < stage.stations
            and max(map(len, records_by_partition.values())) <= 2 * shards
        )
    assert len(stages) == n_hops
    assert records_by_partition == {
        partition: [partition // copies] * shards
        for partition in range(shards * copies)
    }


def test_ten_million_shards_need_three_shuffle_stages():
    assert [stage.width for stage in plan_shuffle_stages(10_000_000, 1024)] == [
        216 * 216,
        216,
        1,
    ]
    with pytest.raises(ValueError, match="fan_out"):
        plan_shuffle_stages(10, 1)
