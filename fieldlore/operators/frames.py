"""Generic DataFrame helpers for projection, renaming, null handling, filtering and counting."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnan,
    least,
    lit,
    max_by,
    min_by,
    nullif,
    sequence,
    stack,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from fieldlore.functions import ColumnOrName, quoted
from fieldlore.session import get_shuffle_partitions


def project(
    df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = ()
) -> DataFrame:
    """Keep or drop columns by name, ignoring names that are not in ``df``."""
    available = set(df.columns) - set(drop)
    requested = df.columns if keep is None else keep
    return df.selectExpr(*[quoted(name) for name in requested if name in available])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so a name can be both a source and a target."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def fill_blanks(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default) and replace null strings with ``''``."""
    return (df.selectExpr(*map(quoted, columns)) if columns else df).na.fill("")


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Conform ``df`` to ``schema``, adding missing columns and filling null strings with ``''``."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return fill_blanks(df.to(target_schema.toNullable()))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).where("false")


def filter_values(
    df: DataFrame, column: str, values: Sequence[Any], negate: bool = False
) -> DataFrame:
    """Keep rows whose ``column`` is in ``values``; ``negate`` keeps the rest, including nulls."""
    in_values = col(column).isin(*values)
    return df.where(col(column).isNull() | ~in_values if negate else in_values)


def blanks_to_null(df: DataFrame, blanks: Sequence[str] = ("",)) -> DataFrame:
    """Replace NaN and the strings in ``blanks`` with null, which sparse writers omit."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    nan_to_null = {
        name: when(~isnan(quoted(name)), col(quoted(name))) for name in float_columns
    }
    return df.replace(dict.fromkeys(blanks)).withColumns(nan_to_null)


def count_non_null(columns: Iterable[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return expr(" + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns))


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested structs into columns with dotted names, leaving arrays and maps unchanged."""

    def iter_leaf_paths(
        struct: StructType, prefix: tuple[str, ...]
    ) -> Iterator[tuple[str, ...]]:
        for field in struct:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*prefix, field.name))
            else:
                yield (*prefix, field.name)

    paths = iter_leaf_paths(df.schema, ())
    return df.selectExpr(
        *[f"{'.'.join(map(quoted, p))} AS {quoted('.'.join(p))}" for p in paths]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    return union_all(
        df.select(lit(name).alias("table_name"), expr("count(1) AS row_count"))
        for name, df in tables.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the rows, non-blank values and distinct non-blank values per ``column_name``.

    ``char_count`` totals the code points of a string column. All columns are counted in one scan.
    """
    stack_args = []
    for name, dtype in df.dtypes:
        column = col(quoted(name))
        value = (unix_micros(column) if dtype == "timestamp" else column).cast("string")
        stack_args += [lit(name), lit(dtype == "string"), nullif(value, lit(""))]
    stacked = stack(lit(len(df.columns)), *stack_args).alias(
        "column_name", "is_text", "value"
    )
    value_counts = df.select(stacked).groupBy("column_name", "is_text", "value").count()
    column_names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    return (
        union_all([value_counts, column_names])
        .groupBy("column_name")
        .agg(
            expr("zeroifnull(sum(count)) AS row_count"),
            expr(
                "zeroifnull(sum(count) FILTER (WHERE value IS NOT NULL)) AS filled_count"
            ),
            expr("count(value) AS distinct_count"),
            expr(
                "zeroifnull(sum(count * length(value)) FILTER (WHERE is_text)) AS char_count"
            ),
        )
    )


def count_by(
    df: DataFrame, keys: Sequence[str], count_column: str = "count"
) -> DataFrame:
    """Count the rows per key, excluding rows with a null in any key column."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(expr(f"count(1) AS {quoted(count_column)}"))
    )


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys, excluding rows with a null in any key column."""
    return df.select(*keys).dropna().distinct()


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Uses an aggregate rather than a window, so a skewed key is partially aggregated in each task
    before the shuffle. Select only the needed columns first, as all of them are shuffled.
    """
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest_row = max_by(expr(f"struct({value_columns})"), order_by).alias("_last")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_last.*")


def get_mode_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per key, or the smallest on a tie."""
    value_counts = count_by(df, [*keys, column], "_votes")
    return value_counts.groupBy(*keys).agg(
        min_by(column, F.struct(-col("_votes"), column)).alias(column)
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key ahead of work that is expensive relative to the input size.

    The partition count is explicit, so adaptive query execution does not coalesce the partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repeat_rows(df: DataFrame, count_column: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, and drop that column.

    Large counts are split into chunks, which are repartitioned across tasks before being exploded.
    """
    count = col(count_column)
    chunks = df.where(count > 0).withColumn(
        "_start", explode(sequence(lit(0), count - 1, lit(chunk)))
    )
    chunk_size = least(count - col("_start"), lit(chunk))
    copies = repartition_by_keys(chunks, *chunks.columns).withColumn(
        "_copy", explode(sequence(lit(1), chunk_size))
    )
    return copies.drop(count_column, "_start", "_copy")
