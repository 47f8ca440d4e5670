"""Validation and arithmetic for vectors stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagequarry.schemas import DIMENSION


def is_finite(number: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def all_finite(vector: Column | str) -> Column:
    """Check that the vector is non-empty and has no null, NaN or infinite elements.

    ``array_contains`` returns null if the array has a null element and no match. Relying on that avoids a higher-order
    function, which would disable codegen for every vector scan.
    """
    infinity = F.lit(float("inf")).cast("float")
    return F.coalesce(
        (F.array_max(vector) < infinity) & ~F.array_contains(vector, -infinity),
        F.lit(False),
    )


def is_valid_vector(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Check that the vector has exactly ``dimension`` elements, all finite. Never returns null."""
    return F.array_size(vector).eqNullSafe(dimension) & all_finite(vector)


def vector_rejection_reason(vector: Column | str, dimension: int = DIMENSION) -> Column:
    """Return the reason the vector is invalid, or null if it is valid."""
    size = F.array_size(vector)
    return (
        F.when(size.isNull(), "null_embedding")
        .when(size == 0, "empty_embedding")
        .when(size != dimension, "wrong_dimension")
        .when(~all_finite(vector), "not_finite")
    )


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm in double precision."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def squared_l2(left: Column | str, right: Column | str) -> Column:
    """Return the squared L2 distance in double precision, or null if the dimensions differ."""
    return squared_norm(F.zip_with(left, right, lambda a, b: a.cast("double") - b))


def fingerprint(vector: Column | str) -> Column:
    """Return a 128-bit hash used as a grouping key for identical vectors, about a hundredth of the vector's size."""
    return F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
