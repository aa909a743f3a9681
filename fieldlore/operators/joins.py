"""Equi-joins that handle skewed join keys.

Neither join uses a broadcast hint. Spark broadcasts a side only when its estimated or measured size
is under the session's threshold, and shuffles it otherwise. ``split_by_keys`` avoids that shuffle
for most rows by broadcasting a Bloom filter of bounded size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fieldlore.functions import quoted
from fieldlore.operators.frames import rename, repartition_by_keys, union_all
from fieldlore.scratch import materialize, write_snapshot
from fieldlore.session import get_shuffle_partitions

# Tiles (salt buckets) are hash-partitioned, so several per task are needed to balance the load.
TILES_PER_TASK = 8
# The Bloom filter uses one 64-bit word per four keys, up to this limit.
MAX_FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``lookup`` table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from a shuffle. A table that was just grouped by the key does not: a plain join would reuse its
    partitioning and leave the hot key in one task. Null-safe equality partitions on a different
    expression, so the lookup table is reshuffled and AQE can still split the partition.

    As in ``groupBy``, null keys match each other.
    """
    key_names = [keys] if isinstance(keys, str) else keys
    key_aliases = {name: f"_their_{name}" for name in key_names}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    return rows.join(rename(lookup, key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def split_by_keys(
    table: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows that may match ``keys`` and rows that definitely do not.

    Uses a Bloom filter sized for about ``count`` keys to avoid shuffling the table. Exceeding the
    filter's capacity only adds false positives to the first result.
    """
    num_words = min(count // 4 + 1, MAX_FILTER_WORDS)
    key_hash = xxhash64(
        *[col(quoted(name)).cast(table.schema[name].dataType) for name in keys.columns]
    )
    word_index = pmod(key_hash, lit(num_words))
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (46, 52, 58)
    )
    bloom = keys.select(word_index.alias("_word"), key_hash.alias("_hash")).groupBy(
        "_word"
    )
    bloom = materialize(bloom.agg(expr(f"bit_or({bitmask}) AS _bits")))
    probed = table.withColumn("_hash", key_hash).join(
        broadcast(bloom), word_index == col("_word"), "left"
    )
    may_match = expr(f"(({bitmask}) & ~zeroifnull(_bits)) = 0")
    temp_columns = "_hash", "_word", "_bits"
    return probed.where(may_match).drop(*temp_columns), probed.where(~may_match).drop(
        *temp_columns
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_pairs: int
) -> DataFrame:
    """Find keys that produce over ``tile_pairs`` rows, with their tile count and larger side."""
    key_rows = union_all(
        side.select(*keys, lit(is_left).alias("_left"))
        for side, is_left in ((left, True), (right, False))
    )
    counts = (
        key_rows.dropna()
        .groupBy(*keys)
        .agg(expr("count_if(_left) AS _lefts"), expr("count_if(NOT _left) AS _rights"))
    )
    required_tiles = col("_lefts") / tile_pairs * col("_rights")
    max_tiles = lit(TILES_PER_TASK * get_shuffle_partitions(left.sparkSession))
    return counts.where(required_tiles > 1).select(
        *keys,
        ceil(least(required_tiles, max_tiles)).alias("_tiles"),
        expr("_lefts >= _rights AS _left_is_larger"),
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_pairs: int = 10_000
) -> DataFrame:
    """Perform a many-to-many inner join, salting keys with a large fan-out.

    AQE detects skew from input size and would miss skew in the output, so the keys are counted
    first. If a key produces over ``tile_pairs`` rows, its larger side is split into tiles (salt
    buckets) by row hash, its smaller side is replicated to every tile, and the tiles are
    distributed across all tasks. The result equals that of a plain join.
    """
    skewed_keys = write_snapshot(_find_skewed_keys(left, right, keys, tile_pairs))
    if not skewed_keys.count:
        return left.join(right, list(keys))

    salted_keys = [*keys, "_tile"]
    num_tiles = coalesce("_tiles", lit(1))

    def add_salt(side: DataFrame, is_larger: Column) -> DataFrame:
        hashed_salt = array(pmod(xxhash64(*side.columns), num_tiles))
        salt = explode(
            when(is_larger, hashed_salt).otherwise(sequence(lit(0), num_tiles - 1))
        )
        salted = lookup_join(side, skewed_keys.rows, keys).select(
            *side.columns, salt.alias("_tile")
        )
        return repartition_by_keys(salted, *salted_keys)

    left_is_larger = col("_left_is_larger")
    return (
        add_salt(left, left_is_larger)
        .join(add_salt(right, ~left_is_larger), salted_keys)
        .drop("_tile")
    )
