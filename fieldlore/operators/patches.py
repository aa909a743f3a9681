"""Sparse patches: partial rows that update only the values they supply.

In a patch, null keeps the stored value and ``''`` clears it. Timestamps may be passed as strings
so that they can be cleared too.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when
from pyspark.sql.types import StringType, TimestampType

from fieldlore.functions import quoted
from fieldlore.functions.text import is_not_blank
from fieldlore.functions.times import parse_time
from fieldlore.operators.frames import union_all
from fieldlore.operators.joins import lookup_join, split_by_keys
from fieldlore.schemas import PATCH_VALUE_COLUMNS

# Optional ``upsert`` output column that holds each row's change type.
CHANGE_COLUMN = "_change"
CREATED, UPDATED = "created", "updated"
# Tombstone flag in full-row change batches: marks rows that only delete their key.
DELETED_COLUMN = "_deleted"
# Up to this many keys, rely on Spark to broadcast the changes.
SMALL_KEY_SET_THRESHOLD = 10_000


def union_patches(*patches: DataFrame, order: str = "patch_no") -> DataFrame:
    """Union patches with different columns, numbered in ``order`` so later ones take precedence."""
    return union_all(
        patch.withColumn(order, lit(index)) for index, patch in enumerate(patches)
    )


def collapse_patches(
    patches: DataFrame, key: str, order: str, value_columns: Sequence[str] | None = None
) -> DataFrame:
    """Merge patches into one per key, taking each column's last non-null value by ``order``.

    The result's ``order`` column holds the maximum value for the key.
    """
    value_columns = value_columns or [
        name for name in patches.columns if name not in (key, order)
    ]
    order_column = quoted(order)
    latest_values = [
        expr(
            f"max_by({column}, if({column} IS NULL, NULL, {order_column})) AS {column}"
        )
        for column in map(quoted, value_columns)
    ]
    return patches.groupBy(key).agg(
        *latest_values, expr(f"max({order_column}) AS {order_column}")
    )


def upsert(
    target: DataFrame,
    patch: DataFrame,
    key: str = "columnid",
    *,
    insert: bool = True,
    tell_change: bool = False,
) -> DataFrame:
    """Merge ``patch`` into ``target``. Both must have one row per key.

    Args:
        insert: Whether to insert keys missing from the target or ignore them. Without inserts, a
            small patch can be broadcast and the target is not shuffled.
        tell_change: Add ``CHANGE_COLUMN`` with ``CREATED``, ``UPDATED`` or null.
    """
    target_types = {field.name: field.dataType for field in target.schema}
    patch_types = {
        field.name: field.dataType for field in patch.schema if field.name != key
    }
    if unknown_columns := sorted(set(patch_types) - set(target_types)):
        raise ValueError(
            f"the patch sets columns that the table lacks: {unknown_columns}"
        )

    patch_structs = patch.selectExpr(
        quoted(key), f"struct({', '.join(map(quoted, patch_types))}) AS _patch"
    )
    joined = target.selectExpr("*", "true AS _stored").join(
        patch_structs, key, "full" if insert else "left"
    )
    timestamp_string_columns = [
        name
        for name in patch_types
        if (patch_types[name], target_types[name]) == (StringType(), TimestampType())
    ]
    for name in timestamp_string_columns:
        patch_value = col("_patch")[name]
        existing_if_unset = when(patch_value.isNull(), col(quoted(name)))
        joined = joined.withColumn(
            name, existing_if_unset.otherwise(parse_time(patch_value))
        )

    def build_merge_expr(name: str) -> str:
        column = quoted(name)
        needs_merge = name in patch_types and name not in timestamp_string_columns
        return (
            f"coalesce(_patch.{column}, {column}) AS {column}"
            if needs_merge
            else column
        )

    change_expr = f"if(_patch IS NULL, NULL, if(_stored, '{UPDATED}', '{CREATED}')) AS {CHANGE_COLUMN}"
    return joined.selectExpr(
        *map(build_merge_expr, target_types), *([change_expr] if tell_change else [])
    )


def delete_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the rows that match ``keys``, using all of its columns as the join key."""
    return table.join(keys, keys.columns, "left_anti").selectExpr(
        *map(quoted, table.columns)
    )


def transform_matching_rows(
    table: DataFrame,
    keys: DataFrame,
    key_count: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``transform(table)`` for a transform that affects only rows matching ``keys``.

    For large key sets, nearly all other rows bypass ``transform``, so its joins don't shuffle them.
    """
    if key_count <= SMALL_KEY_SET_THRESHOLD:
        return transform(table)
    candidates, unmatched = split_by_keys(table, keys, key_count)
    return union_all([transform(candidates), unmatched])


def apply_changes(
    table: DataFrame,
    batches: Sequence[DataFrame],
    keys: Sequence[str],
    insert: bool = True,
) -> DataFrame:
    """Apply change batches, which must all have the same columns, to the table.

    Batches with ``DELETED_COLUMN`` hold full rows: each key, which must not be null, gets the rows
    of the last batch that contains it. Other batches are sparse patches with one row per key,
    merged with ``upsert``. In both cases, a table bucketed by the key is not shuffled.
    """
    changes = union_patches(*batches, order="_batch")
    if DELETED_COLUMN not in changes.columns:
        (key,) = keys
        patch = (
            collapse_patches(changes, key, "_batch") if len(batches) > 1 else changes
        )
        return upsert(table, patch.drop("_batch"), key, insert=insert)
    changed_keys = changes.groupBy(*keys).agg(F.max("_batch").alias("_batch"))
    if len(batches) > 1:
        changes = lookup_join(changes, changed_keys, [*keys, "_batch"], "left_semi")
    rows = union_all(
        [
            delete_keys(table, changed_keys.drop("_batch")),
            changes.where(~col(DELETED_COLUMN)),
        ]
    )
    return rows.selectExpr(*map(quoted, table.columns))


def diff_rows(old: DataFrame, new: DataFrame, key: str, gone: str) -> DataFrame:
    """Return inserted, updated and deleted rows, flagging deletes in the column named by ``gone``."""
    row = struct(*map(quoted, new.columns))
    joined = old.select(key, row.alias("was")).join(
        new.select(key, row.alias("now")), key, "full"
    )
    changed = joined.where("NOT was <=> now").withColumn("row", coalesce("now", "was"))
    return changed.select("row.*", isnull("now").alias(gone))


def keyless_patches(queue: DataFrame) -> DataFrame:
    """Return the queued patches that cannot be applied because ``columnid`` is blank."""
    return queue.where(~is_not_blank("columnid"))


def collapse_queue(queue: DataFrame) -> DataFrame:
    """Reduce the patch queue to one master patch per field, with its highest ``patch_no``.

    An unparseable timestamp is treated as null, so it does not overwrite an earlier valid one.
    Also supports streaming DataFrames.
    """
    raw_timestamp = col("date_last_changed")
    valid_timestamp = when(
        (raw_timestamp == "") | parse_time(raw_timestamp).isNotNull(), raw_timestamp
    )
    keyed = queue.where(is_not_blank("columnid")).withColumn(
        "date_last_changed", valid_timestamp
    )
    return collapse_patches(keyed, "columnid", "patch_no", PATCH_VALUE_COLUMNS)
