"""Read and write Parquet folders bucketed by a key, so that joins on that key do not shuffle them.

Spark gets bucketing metadata only from its catalog, so each read or write registers the folder as
a uniquely named external table and then drops it. Dropping the table leaves the files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from fieldlore.functions import quoted


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"fieldlore_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_parquet(
    df: DataFrame, path: str, key: str = "", buckets: int | None = None
) -> None:
    """Write a new Parquet folder. If ``buckets`` is set, ``df`` should be partitioned to match.

    Otherwise the result is still correct, but every task writes a file for every bucket.
    Every table version is retained, which justifies the cost of zstd compression.
    """
    writer = df.write.option("compression", "zstd")
    if not buckets:
        writer.parquet(path)
        return
    with _temp_table_name(df.sparkSession) as table_name:
        writer.bucketBy(buckets, key.split(",")).saveAsTable(
            table_name, format="parquet", path=path
        )


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str = "",
    buckets: int | None = None,
) -> DataFrame:
    """Read a folder that ``write_parquet`` wrote with the same ``key`` and ``buckets``."""
    if not buckets:
        return spark.read.schema(schema).parquet(path)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    bucket_columns = ", ".join(map(quoted, key.split(",")))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({bucket_columns}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def bucket_id_expr(keys: Sequence[str], buckets: int) -> Column:
    """Return an expression for the bucket id that Spark assigns to a row."""
    return pmod(F.hash(*keys), lit(buckets))


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, bucket_ids: Sequence[int]
) -> DataFrame:
    """Read only the given buckets, matching the bucket id suffix in Spark's file names."""
    suffixes = ",".join(f"{bucket_id:05d}" for bucket_id in bucket_ids) or "none"
    return spark.read.schema(schema).parquet(
        path, pathGlobFilter=f"*_{{{suffixes}}}.c*"
    )
