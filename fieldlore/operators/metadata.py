"""Flatten schemaless metadata with arbitrary keys and nesting depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count_if,
    explode_outer,
    from_json,
    json_array_length,
    lit,
    regexp_replace,
    substr,
    when,
)

from fieldlore.functions import quoted
from fieldlore.functions.documents import parse_json_object
from fieldlore.functions.text import strip
from fieldlore.operators.frames import flatten_structs, union_all
from fieldlore.operators.harvest import get_latest_hits
from fieldlore.scratch import write_snapshot

# Nesting levels flattened per pass over the data; deeper documents need more passes.
LEVELS_PER_PASS = 3

# When parsing JSON as a map of strings, the string "{}" looks like an empty object, so every JSON
# string is first prefixed with a marker. Unlike VARIANT, this preserves each number's source text.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"


def _explode_objects(nodes: DataFrame) -> DataFrame:
    """Explode each object into one row per member, passing leaves through unchanged."""
    is_object = col("value").startswith("{")
    entries = when(is_object, from_json("value", "map<string, string>"))
    exploded = nodes.select("*", explode_outer(entries).alias("key", "member"))
    return exploded.select(
        "id",
        concat_ws(".", "path", substr("key", lit(2))).alias("path"),
        when(is_object, col("member")).otherwise(col("value")).alias("value"),
    )


def flatten_json(documents: DataFrame, key: str, column: str) -> DataFrame:
    """Flatten the JSON objects in ``column`` to one row per leaf, with paths rooted at its name.

    Arrays are treated as leaves and report only their length. Nulls, empty objects and inputs
    that are not valid JSON objects produce no rows.
    """
    raw_json = col(quoted(column))
    marked_json = regexp_replace(
        strip(raw_json), _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    nodes = documents.where(parse_json_object(raw_json).isNotNull()).select(
        col(key).alias("id"), lit(column).alias("path"), marked_json.alias("value")
    )
    value, leaves = col("value"), []
    is_object = value.startswith("{")
    is_array = value.startswith("[")
    while True:
        for _ in range(LEVELS_PER_PASS):
            nodes = _explode_objects(nodes)
        snapshot = write_snapshot(nodes, objects=count_if(is_object))
        leaves.append(snapshot.rows.where(~is_object))
        if not snapshot.metrics["objects"]:
            break
        nodes = snapshot.rows.where(is_object)
    return union_all(leaves).select(
        col("id").alias(key),
        col("path").alias("attribute_path"),
        when(value.startswith(_STRING_MARKER), substr(value, lit(2)))
        .when(~is_array, value)
        .alias("attribute_value"),
        when(is_array, json_array_length(value)).alias("element_count"),
    )


def extract_metadata_attributes(catalog: DataFrame) -> DataFrame:
    """Extract every metadata attribute from each view's latest hit, keyed by dotted path."""
    attachment_counts = get_latest_hits(
        catalog, array_size("metadata.attachments").alias("element_count")
    )
    attachments = attachment_counts.dropna(subset="element_count").selectExpr(
        "view_id", "'metadata.attachments' AS attribute_path", "element_count"
    )
    custom_fields = get_latest_hits(
        flatten_structs(catalog), "`metadata.custom_fields`"
    )
    return union_all(
        [flatten_json(custom_fields, "view_id", "metadata.custom_fields"), attachments]
    )
