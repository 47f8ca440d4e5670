"""Skew-aware equi-joins, for inputs in which one key may account for a large share of the rows.

Each join broadcasts the other side if its measured size is small enough. Otherwise the keys are counted first: a
bounded key set is broadcast to prefilter the other side before the shuffle, and hot keys are salted.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pagequarry import limits
from pagequarry.runtime import (
    fits_broadcast,
    is_estimated_broadcastable,
    materialize_table,
    materialize_if_needed,
)

_MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df``, whose keys may be skewed, with a ``lookup_df`` that has few rows per key."""
    return lookup_join_many(df, (lookup_df, on, how))


def lookup_join_many(
    df: DataFrame, *joins: tuple[DataFrame, str | list[str], str]
) -> DataFrame:
    """Apply a ``lookup_join`` for each (lookup_df, on, how). Keys are counted on ``df`` before any join widens it."""
    broadcast_flags = [fits_broadcast(lookup_df) for lookup_df, _, _ in joins]
    joined = base_df = df if all(broadcast_flags) else materialize_if_needed(df)
    for (lookup_df, on, how), can_broadcast in zip(joins, broadcast_flags):
        join_keys = [on] if isinstance(on, str) else on
        joined = (
            joined.join(F.broadcast(lookup_df), on, how)
            if can_broadcast
            else _join_large(joined, lookup_df, base_df[join_keys], how)
        )
    return joined


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: str | list[str]
) -> DataFrame:
    """Inner join ``df`` with a per-key summary derived from it, which therefore needs no prefiltering."""
    df = materialize_if_needed(df)
    on = [on] if isinstance(on, str) else on
    key_hash = _key_hash(df[on])
    return _salted_join(
        df,
        summary_df,
        on,
        "inner",
        key_hash,
        find_hot_keys(df.select(key_hash.alias("_key"))),
    )


def find_hot_keys(keys_df: DataFrame) -> DataFrame:
    """Return the keys in a materialized ``keys_df`` that are too frequent for one task, with salt counts in ``_ways``."""
    key_counts = keys_df.groupBy(keys_df.columns).agg(F.count("*").alias("_rows"))
    return materialize_table(
        _select_hot_keys(
            key_counts, _hot_key_threshold(keys_df, keys_df.count())
        ).repartition(1)
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a materialized ``df`` that have a match in ``keys_df``, joining on all its columns."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a materialized ``df`` that have no match in ``keys_df``, joining on all its columns."""
    return _filter_by_keys(df, keys_df, "left_anti")


def find_new_rows(batch_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``. For a small batch, a large table is scanned but not shuffled."""
    existing_keys = existing_df.select(key)
    batch_keys = batch_df.select(key)
    return anti_join(
        batch_df,
        (
            existing_keys
            if is_estimated_broadcastable(existing_keys)
            else semi_join(filter_by_key_range(existing_keys, batch_keys), batch_keys)
        ),
    )


def filter_by_key_range(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the min/max range of the single column in ``keys_df``.

    When ids increase over time, Parquet statistics let a batch skip all but the recent files of a long history.
    """
    [key] = keys_df.columns
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).collect()[0]
    return df.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, filling missing columns with nulls. Grouping the result can replace an outer join."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    if not fits_broadcast(keys_df):
        keys_df = materialize_table(keys_df.distinct())
        if not fits_broadcast(keys_df):
            return _join_large(df, keys_df, df[keys_df.columns], how).select(
                *df.columns
            )
    return df.join(F.broadcast(keys_df), keys_df.columns, how).select(*df.columns)


def _join_large(
    df: DataFrame, lookup_df: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    """Join with a table too large to broadcast. ``keys_df`` must hold the join keys of at least every row in ``df``."""
    key_hash = _key_hash(keys_df)
    key_counts = materialize_table(
        keys_df.groupBy(key_hash.alias("_key")).agg(F.count("*").alias("_rows"))
    )
    n_keys, n_rows, max_rows_per_key = key_counts.agg(
        F.count("*"), F.sum("_rows"), F.max("_rows")
    ).collect()[0]
    if n_keys <= limits.BROADCAST_KEYS.of(df):
        lookup_df = lookup_df.join(
            F.broadcast(key_counts.select("_key")),
            key_hash == F.col("_key"),
            "left_semi",
        )
    threshold = _hot_key_threshold(df, n_rows or 0)
    if (max_rows_per_key or 0) <= threshold:
        return df.join(_prevent_broadcast(lookup_df), keys_df.columns, how)
    return _salted_join(
        df,
        lookup_df,
        keys_df.columns,
        how,
        key_hash,
        _select_hot_keys(key_counts, threshold),
    )


def _key_hash(keys_df: DataFrame) -> Column:
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in keys_df.schema)
    )


def _hot_key_threshold(df: DataFrame, n_rows: int) -> int:
    """Return the row count above which a key is hot. At most ``_MAX_HOT_KEYS`` exceed it, bounding their broadcast."""
    return max(limits.HOT_KEY_ROWS.of(df), n_rows // _MAX_HOT_KEYS)


def _select_hot_keys(key_counts: DataFrame, threshold: int) -> DataFrame:
    return (
        key_counts.withColumn("_ways", F.ceil(F.col("_rows") / threshold))
        .filter("_ways > 1")
        .drop("_rows")
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    key_hash: Column,
    hot_keys: DataFrame,
) -> DataFrame:
    hot_keys = F.broadcast(hot_keys)
    key_matches = key_hash == F.col("_key")
    n_salts = F.coalesce("_ways", F.lit(1))
    # The salt is deterministic, so a retried task sends each row to the same partition as the failed attempt.
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *numeric_columns), n_salts)
    salted_df = df.join(hot_keys, key_matches, "left").select(
        *df.columns, salt.alias("_salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    replicated_df = lookup_df.join(hot_keys, key_matches, "left").select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted_df.join(_prevent_broadcast(replicated_df), [*on, "_salt"], how).drop(
        "_salt"
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a table that it estimates to be small but was measured to be large."""
    return df.hint("merge") if is_estimated_broadcastable(df) else df
