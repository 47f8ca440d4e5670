"""UTC time buckets, computed from epoch time so they are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket_index(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the ``duration``-wide bucket containing the instant, from the Unix epoch (negative before it)."""
    micros = F.unix_micros(instant)
    bucket_micros = F.lit(to_microseconds(duration))
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        time_bucket_index(instant, timedelta(days=1)).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    hour = timedelta(hours=1)
    return F.timestamp_micros(time_bucket_index(instant, hour) * to_microseconds(hour))
