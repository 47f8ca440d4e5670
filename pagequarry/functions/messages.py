"""Strict parsing of JSON request bodies, and response construction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagequarry.functions.vectors import is_finite

_REQUEST_BODY_SCHEMA = "query variant, top_k variant, texts variant, retrieved_contexts variant, seal string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_INT32 = 2**31 - 1


def parse_body_fields(body: Column | str) -> Column:
    """Parse a body's known fields as variants, preserving JSON types. Return null unless it is a single JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the body is wrapped in an array
    that ends with a sentinel holding the body's hash. The sentinel is second only if the body was exactly one value.
    """
    sentinel = F.md5(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{_REQUEST_BODY_SCHEMA}>>", _STRICT_JSON_OPTIONS
    )
    # Bind the parsed array to a lambda variable so Spark does not re-parse it for each reference.
    return F.transform(
        F.array(parsed),
        lambda values: F.when(F.get(values, 1)["seal"] == sentinel, F.get(values, 0)),
    )[0]


def is_field_missing(field: str, fields: Column, body: Column | str) -> Column:
    """Check whether a valid body lacks a field. An object with duplicate keys parses to null but counts as present."""
    maybe_nested = F.rlike(body, F.lit(r":\s*[{\[]")) & F.array_contains(
        F.json_object_keys(body), field
    )
    return fields[field].isNull() & ~maybe_nested


def as_string(value: Column) -> Column:
    """Cast a JSON string variant to string. Return null for any other type, including numbers."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_string_list(value: Column) -> Column:
    """Cast a possibly empty JSON array of strings. Return null for other types or if any element is not a string."""
    strings = value.try_cast("array<string>")
    is_string_array = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_string_array & F.forall(strings, F.isnotnull), strings)


def as_positive_int(value: Column) -> Column:
    """Cast an integral JSON number or ASCII digit string between 1 and the int32 maximum. Return null otherwise."""
    variant_type = F.schema_of_variant(value)
    number = value.try_cast("decimal(38, 28)")
    # Variants strip trailing zeros from decimals, so a nonzero scale means the value is not integral, however close.
    is_numeric = variant_type.rlike(r"^(BIGINT|DOUBLE|DECIMAL\(\d+,0\))") | as_string(
        value
    ).rlike(r"\A[0-9]+\z")
    return F.when(
        is_numeric & number.between(1, _MAX_INT32) & (number == F.floor(number)),
        number.try_cast("int"),
    )


def build_search_result() -> Column:
    """Build one search response entry from a result row. Non-finite scores become null, as JSON cannot encode them."""
    return F.struct(
        "rank",
        F.when(is_finite("score"), F.col("score")).alias("score"),
        "content",
        "source",
    )


def build_response(field: str) -> Column:
    """Build a response struct whose only field is the ``results``, ``answer`` or ``embeddings`` column."""
    return F.struct(field).alias("response")


def serialize_response(body: Column | str) -> Column:
    """Serialize a response body to JSON, including null fields."""
    return F.to_json(body, {"ignoreNullFields": "false"})
