"""Size thresholds that select an operator's execution plan without affecting results, and the maximum response size.

Each can be set per session as ``spark.pagequarry.<name>``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A threshold whose default can be overridden in the session config."""

    name: str
    default: int

    @property
    def key(self) -> str:
        return f"spark.pagequarry.{self.name}"

    def of(self, df: DataFrame) -> int:
        """Return the effective value in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum decoded size for broadcasting questions, cell centroids and join inputs.
BROADCAST_BYTES = Limit("broadcastBytes", 64 << 20)
# Maximum number of key hashes (about 64 MB as a hash table) broadcast to prefilter a large table before a join.
BROADCAST_KEYS = Limit("broadcastKeys", 1_000_000)
# A join key is salted only if it has more rows than this.
HOT_KEY_ROWS = Limit("hotKeyRows", 20_000)
# Maximum number of questions and corpus rows along each side of a tile.
TILE_QUERIES = Limit("tileQueries", 16_384)
TILE_ROWS = Limit("tileRows", 32_768)
# Approximate cap on the total hits requested by the questions in one task.
LIST_ROWS = Limit("listRows", 1 << 19)
# Lists that may exceed this many rows are ranked in slices instead of in a single task each.
WINDOW_ROWS = Limit("windowRows", 5_000_000)
# Maximum number of edges (16 bytes each) for which connected components are computed in a single task.
LOCAL_EDGES = Limit("localLinks", 2_000_000)
# A response or prompt is a single value. A request whose passages exceed this is recorded as failed; others proceed.
REPLY_BYTES = Limit("replyBytes", 256 << 20)
