"""Helpers for reading corpus tables, locating tokenizer files and building document keys."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from fieldlore.session import get_shuffle_partitions
from fieldlore.sources.folders import Folder
from fieldlore.sources.tables import table_path

# ``version`` is a hash of the text. It distinguishes rows with the same id but different text.
KEY = ("doc_id", "version")

_BYTES_WORTH_A_TASK = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``labels`` or ``benchmark`` table.

    A small file is often a single row group, which only one task can read. Processing text costs
    far more than shuffling it, so such a file is repartitioned to increase parallelism.
    """
    df = spark.read.parquet(table_path(folder, name))
    size_bytes = Folder(spark, table_path(folder, name)).size()
    num_partitions = min(
        size_bytes // _BYTES_WORTH_A_TASK, get_shuffle_partitions(spark)
    )
    is_single_small_file = size_bytes < _ROW_GROUP_BYTES and len(df.inputFiles()) == 1
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and is_single_small_file
        else df
    )


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with ``''``."""
    return coalesce(col(col_name).cast("string"), lit(""))


def valid_utf8_text(col_name: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty(col_name))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select each document's ``KEY`` and ``text``, with the original columns in a ``row`` struct.

    Nesting the input columns prevents name collisions with the columns that operators use.
    """
    text = text_or_empty()
    return docs.select(
        doc_id(),
        F.hash(text).alias("version"),
        text.alias("text"),
        struct("*").alias("row"),
    )
