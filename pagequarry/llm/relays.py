"""Multi-stage shuffle that routes payloads to any number of shards while keeping the payloads large.

A batch written directly to a million shards would put about one record in each payload, so each sender's fan-out is
bounded. An intermediate partition (``station``) merges the payloads for a range of shards and forwards them to
narrower ranges, as in a butterfly network. The partitions of the last stage are the shards themselves.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagequarry.llm.frames import repartition_evenly
from pagequarry.llm.parcels import pack, iter_key_slices


@dataclass(frozen=True)
class ShuffleStage:
    """One shuffle into ``stations`` partitions.

    Each range of ``width`` consecutive shards is spread over ``lanes`` partitions, and a sender writes to one of them.
    """

    width: int
    lanes: int
    stations: int

    def send(
        self,
        sender_id: int,
        shard_ids: np.ndarray,
        records: np.ndarray,
        serializer: Callable[[np.ndarray], bytes] = pack,
    ) -> tuple[pa.Array, pa.Array]:
        """Return partition ids and payloads for ``records`` (one record per column, sorted by ``shard_ids``).

        Partition ids are ascending, so responses sorted by partition id are in the same order as the records.
        """
        partition_slices = dict(
            iter_key_slices(
                shard_ids // self.width * self.lanes + sender_id % self.lanes
            )
        )
        payloads = [
            serializer(records[:, record_slice])
            for record_slice in partition_slices.values()
        ]
        return pa.array(list(partition_slices), pa.int32()), pa.array(
            payloads, pa.binary()
        )

    def receive(
        self, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Repartition ``df`` by its ``station`` column and apply ``func`` to each group."""
        return (
            repartition_evenly(df, "station", self.stations)
            .groupBy("station")
            .applyInArrow(lambda group: func(group), schema)
        )


def plan_shuffle_stages(
    n_shards: int, fan_out: int, n_replicas: int = 1
) -> list[ShuffleStage]:
    """Plan the fewest stages that reach ``n_replicas`` of each shard with at most ``fan_out`` payloads per sender."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    n_stages = next(depth for depth in count(1) if fan_out**depth >= n_shards)
    radix = next(radix for radix in count(1) if radix**n_stages >= n_shards)
    widths = (radix**remaining for remaining in reversed(range(n_stages)))
    return [
        ShuffleStage(
            width, width * n_replicas, -(-n_shards // width) * width * n_replicas
        )
        for width in widths
    ]
