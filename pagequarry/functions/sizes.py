"""Size estimation for decoded, in-memory rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size in bytes: one fixed-width slot per column plus its variable-width data."""
    variable_sizes = [
        _estimate_variable_bytes(F.col(f"`{field.name}`"), field.dataType)
        for field in schema
        if _is_variable_width(field.dataType)
    ]
    return sum(variable_sizes, F.lit(_SLOT_BYTES * len(schema)).cast("bigint"))


def _is_variable_width(data_type: DataType) -> bool:
    return isinstance(
        data_type, (StringType, BinaryType, ArrayType, StructType, MapType)
    )


def _estimate_variable_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType) and not _is_variable_width(
        data_type.elementType
    ):
        is_32_bit = isinstance(data_type.elementType, (FloatType, IntegerType))
        size = F.array_size(value).cast("bigint") * (4 if is_32_bit else _SLOT_BYTES)
    elif isinstance(data_type, ArrayType):
        size = F.array_size(value).cast("bigint") * _SLOT_BYTES + F.octet_length(
            value.cast("string")
        )
    else:
        size = F.octet_length(
            value if isinstance(data_type, BinaryType) else value.cast("string")
        )
    return F.coalesce(size, F.lit(0))
