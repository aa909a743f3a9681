"""Expressions for semi-structured JSON, stored as ``VARIANT`` to preserve each value's type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    get,
    length,
    lit,
    raise_error,
    rlike,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from fieldlore.functions import ColumnOrName

_END_SENTINEL = "end of document 5f0c"
# Spark can parse any document up to this length. Longer ones fail only if a value is this long.
MAX_SAFE_JSON_CHARS = 20_000_000


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def members(value: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON object at ``path`` as a map, or null if it is not an object."""
    return try_variant_get(value, path, "map<string, variant>")


def elements(value: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON array at ``path``, or null if it is not an array."""
    return try_variant_get(value, path, "array<variant>")


def get_json_string(value: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON string at ``path``; other types return null instead of being cast."""
    extracted = try_variant_get(value, path, "variant")
    return when(schema_of_variant(extracted) == "STRING", extracted.cast("string"))


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse text as a ``VARIANT``; return null unless it is exactly one valid JSON object.

    Spark's parsers stop after the first value and ignore the rest. To detect trailing content,
    the text is parsed as the first element of an array that must end with a sentinel.

    Calls ``allow_duplicate_json_keys`` on the active session as a side effect. Raises an error if
    parsing may have failed only because the document is too large.
    """
    allow_duplicate_json_keys(SparkSession.active())
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    size = length(text)
    size_error = raise_error(
        format_string("JSON of %s characters is too large to parse", size)
    )
    validated = transform(
        array(wrapped),
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
            try_variant_get(parsed, "$[0]", "variant"),
        ).when(parsed.isNull() & (size > MAX_SAFE_JSON_CHARS), size_error),
    )
    return when(rlike(text, lit(r"\A\s*\{")), get(validated, 0))
