"""Read input tables from ``<folder>/<name>.parquet`` using their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fieldlore.operators.frames import fill_blanks, project, rename
from fieldlore.schemas import INPUT_SCHEMAS
from fieldlore.sources.files import read_json


def table_path(folder: str, name: str) -> str:
    """Return the path to an input table's file or folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table without transforming it."""
    if name not in INPUT_SCHEMAS:
        raise FileNotFoundError(
            f"{name} is not an input table; run the job that stores it first"
        )
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the named input table's schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


@dataclass(frozen=True)
class TableSpec:
    """The columns to load from a table (all by default) and how to rename them.

    Set ``schema`` for a table that is not declared in ``INPUT_SCHEMAS``.
    """

    columns: Sequence[str] | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None


def load_tables(
    spark: SparkSession,
    folder: str,
    specs: Mapping[str, TableSpec],
    snapshots: bool = False,
) -> dict[str, DataFrame]:
    """Load each table, selecting and renaming its columns and filling null strings with ``''``.

    If ``snapshots`` is true, read from ``<name>.json`` and treat a missing snapshot as empty.
    """

    def load_table(name: str, spec: TableSpec) -> DataFrame:
        schema = spec.schema or INPUT_SCHEMAS[name]
        if snapshots:
            df = read_json(spark, f"{folder}/{name}.json", schema)
        else:
            df = spark.read.schema(schema).parquet(table_path(folder, name))
        return rename(fill_blanks(project(df, spec.columns)), spec.renames)

    return {name: load_table(name, spec) for name, spec in specs.items()}
