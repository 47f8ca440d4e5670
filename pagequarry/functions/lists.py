"""Helpers for aggregating the rows of a request or page into an array."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_ordered_list(value: Column | str, order_by: Column | str) -> Column:
    """Collect a group's non-null values into an array sorted by ``order_by``. For groups that become one output row."""
    entry = F.named_struct(F.lit("place"), order_by, F.lit("value"), value)
    return F.sort_array(F.collect_list(F.when(F.isnotnull(value), entry)))["value"]


def coalesce_to_empty_array(values: Column | str) -> Column:
    """Replace null with an empty array, e.g. for unmatched rows after a left join."""
    return F.coalesce(values, F.array())
