"""CSV and JSON readers and writers, configured so that any text round-trips unchanged.

Writers require a path that does not exist yet and return the number of records written.
"""

import json
from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from fieldlore.functions import quoted
from fieldlore.functions.text import strip_non_ascii
from fieldlore.operators.frames import create_empty_df, project
from fieldlore.scratch import write_with_metrics
from fieldlore.sources.folders import Folder

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
SPARSE_JSON_OPTIONS = _TIMESTAMP_OPTIONS | {"ignoreNullFields": "true"}
_CSV_OPTIONS = {"header": True, "escape": '"', "timeZone": "UTC"}


def write_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    ascii_only: bool = False,
) -> int:
    """Write UTF-8 CSV with a header. Null and ``''`` are both written as an empty value.

    All values are quoted so that other readers also preserve padding and bare carriage returns.
    """
    output_df = project(df, columns)
    if ascii_only:
        string_columns = [name for name, dtype in output_df.dtypes if dtype == "string"]
        output_df = output_df.withColumns(
            {name: strip_non_ascii(quoted(name)) for name in string_columns}
        )
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    options = (
        _CSV_OPTIONS
        | _TIMESTAMP_OPTIONS
        | whitespace_options
        | {"quoteAll": True, "emptyValue": ""}
    )
    return write_with_metrics(
        output_df, lambda out: out.write.options(**options).csv(path)
    )["rows"]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    skip_leading_space: bool = False,
) -> DataFrame:
    """Read CSV whose header must match ``schema``. Empty values are null; malformed records raise.

    Multiline values make files unsplittable, so each file is read by a single task. Split large
    inputs into multiple files.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        ignoreLeadingWhiteSpace=skip_leading_space,
    )


def write_json(
    df: DataFrame, path: str, envelope: str | None = None, records_per_file: int = 5_000
) -> int:
    """Write sparse JSON, omitting null fields.

    Without ``envelope``, the output is JSON Lines. With it, each file is a single document with
    an array of about ``records_per_file`` records under that key. Records are hash-partitioned
    across files, so deduplicate them first.
    """
    if envelope is None:
        return write_with_metrics(
            df, lambda out: out.write.options(**SPARSE_JSON_OPTIONS).json(path)
        )["rows"]

    row_count = df.count()
    file_id = pmod(xxhash64("record"), lit(max(1, ceil(row_count / records_per_file))))
    records_json = array_join(collect_list("record"), ",")
    documents_df = (
        df.select(to_json(struct("*"), SPARSE_JSON_OPTIONS).alias("record"))
        .groupBy(file_id)
        .agg(
            concat(lit(f"{{{json.dumps(envelope)}:["), records_json, lit("]}")).alias(
                "document"
            )
        )
    )
    documents_df.select("document").write.option("maxRecordsPerFile", 1).text(path)
    return row_count


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    envelope: str | None = None,
) -> DataFrame:
    """Read ``write_json`` output, or files that each hold a top-level array, however formatted.

    A missing path returns an empty DataFrame. Malformed records raise an error.
    """
    record_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not Folder(spark, path).exists():
        return create_empty_df(spark, record_schema)
    reader = spark.read.options(mode="FAILFAST", timeZone="UTC")
    if envelope is None:
        is_array = Folder(spark, path).first_character() == "["
        return reader.json(path, schema=record_schema, multiLine=is_array)
    document_schema = StructType().add(envelope, ArrayType(record_schema))
    return reader.json(path, schema=document_schema, multiLine=True).select(
        inline(quoted(envelope))
    )
