"""Order-dependent operations that scale to groups of any size.

A window function processes a whole group in one task. These operators instead sort rows across
the cluster and split them into small *blocks*. Each block is processed independently, and results
for a group that spans several blocks are merged using one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from fieldlore.functions import ColumnOrName
from fieldlore.operators.joins import lookup_join
from fieldlore.scratch import materialize

BLOCK, SLOT = "_block", "_slot"
# Must be a power of two so that no block spans the row ids of two partitions.
BLOCK_ROWS = 8_192


def sort_into_blocks(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort rows into numbered blocks (``BLOCK``), with consecutive row ids (``SLOT``) in each.

    Range partition boundaries are sampled, so the result is materialised to ensure that every
    reader sees the same blocks.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(ordered.withColumn(SLOT, monotonically_increasing_id()))
    return numbered.withColumn(BLOCK, expr(f"{SLOT} div {BLOCK_ROWS}"))


def _sum_preceding_blocks(amount: ColumnOrName, keys: Sequence[str]) -> Column:
    """Sum ``amount`` over a group's preceding blocks. Expects one row per group and block."""
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(amount).over(preceding_blocks), lit(0))


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group by ``order``, and ``group_size``."""
    rows = sort_into_blocks(df, [*keys, *order])
    blocks = rows.groupBy(*keys, BLOCK).agg(
        count("*").alias("_rows"), F.min(SLOT).alias("_first")
    )
    offsets = blocks.select(
        *keys,
        BLOCK,
        (_sum_preceding_blocks("_rows", keys) - col("_first") + 1).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("group_size"),
    )
    with_offsets = lookup_join(rows, offsets, [*keys, BLOCK], "inner")
    return with_offsets.select(
        *df.columns, (col(SLOT) + col("_shift")).alias("place"), "group_size"
    )


def with_running_total(
    df: DataFrame, order: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Add the running total of ``amount`` by ``order`` as ``name``, excluding the current row."""
    rows = sort_into_blocks(df, order)
    blocks = rows.groupBy(BLOCK).agg(F.sum(amount).alias("_amount"))
    offsets = blocks.select(BLOCK, _sum_preceding_blocks("_amount", []).alias("_shift"))
    preceding_rows = (
        Window.partitionBy(BLOCK)
        .orderBy(SLOT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_sums = rows.withColumn(
        "_in_block", coalesce(F.sum(amount).over(preceding_rows), lit(0))
    )
    return lookup_join(partial_sums, offsets, BLOCK, "inner").select(
        *df.columns, (col("_shift") + col("_in_block")).alias(name)
    )


def ranked_median(value: str) -> Column:
    """Return an aggregate for the median of ``value`` in groups already ranked by it."""
    is_middle_row = (2 * col("place") - col("group_size")).between(0, 2)
    return avg(when(is_middle_row, col(value)))


def find_consecutive_runs(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with the same ``value`` (gaps and islands).

    ``order`` must be unique within a key. Returns the key, ``run_no`` (1-based), ``row_count``,
    ``last_order``, and two structs of all non-key input columns: ``head``, the run's first row, and
    ``next_head``, the first row of the next run or null.
    """
    block_window = Window.partitionBy(key, BLOCK).orderBy(order)
    value_struct = struct(value)
    is_segment_start = ~value_struct.eqNullSafe(lag(value_struct).over(block_window))
    row = struct(*[name for name in df.columns if name != key])
    segments = (
        sort_into_blocks(df, [key, order])
        .withColumn("_piece", count_if(is_segment_start).over(block_window))
        .groupBy(key, BLOCK, "_piece")
        .agg(
            min_by(row, order).alias("head"),
            count("*").alias("row_count"),
            F.max(order).alias("last_order"),
        )
    )

    segment_value = struct(col("head")[value].alias(value))
    blocks = segments.groupBy(key, BLOCK).agg(
        min_by(segment_value, "_piece").alias("_opens"),
        max_by(segment_value, "_piece").alias("_closes"),
        F.max("_piece").alias("_pieces"),
    )
    previous_last_value = lag("_closes").over(Window.partitionBy(key).orderBy(BLOCK))
    continues_run = col("_carried")
    offsets = blocks.withColumn(
        "_carried", col("_opens").eqNullSafe(previous_last_value).cast("int")
    ).select(
        key,
        BLOCK,
        (
            _sum_preceding_blocks(col("_pieces") - continues_run, [key]) - continues_run
        ).alias("_shift"),
    )

    # Emit each segment for both its own run and the previous run, which needs it for ``next_head``.
    is_own_run = col("_back") == 0
    return (
        lookup_join(segments, offsets, [key, BLOCK], "inner")
        .withColumn("_back", explode(lit([0, 1])))
        .groupBy(key, (col("_shift") + col("_piece") - col("_back")).alias("run_no"))
        .agg(
            F.sum(when(is_own_run, col("row_count"))).alias("row_count"),
            F.max(when(is_own_run, col("last_order"))).alias("last_order"),
            min_by("head", when(is_own_run, col("last_order"))).alias("head"),
            min_by("head", when(~is_own_run, col("last_order"))).alias("next_head"),
        )
        .where(col("run_no") > 0)
    )
