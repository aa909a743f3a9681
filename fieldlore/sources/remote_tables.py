"""Parallel paginated reads from remote tables and batched upserts to them."""

import time
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, groupby, zip_longest
from math import ceil
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    count,
    format_string,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    raise_error,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from fieldlore.functions import quoted
from fieldlore.operators.frames import conform_to_schema, union_all
from fieldlore.operators.joins import lookup_join
from fieldlore.scratch import materialize, write_snapshot
from fieldlore.session import get_shuffle_partitions
from fieldlore.sources.files import SPARSE_JSON_OPTIONS
from fieldlore.sources.tasks import (
    Record,
    map_records,
    throttle,
    pickle_module_by_value,
)
from fieldlore.sources.transport import BatchResult, TableService

BATCH_RESULT_SCHEMA = (
    "sent_count BIGINT, created_count BIGINT, updated_count BIGINT, error_count BIGINT"
)
# Number of keys sampled per task to choose the range partition boundaries.
_SAMPLES_PER_BOUNDARY = 100


def scan_paged_table(
    spark: SparkSession,
    service: TableService,
    schema: str,
    key: str,
    where: Mapping[str, Any] | None = None,
    page_size: int = 1_000,
    connections: int | None = None,
    requests_per_second: float | None = None,
) -> DataFrame:
    """Read the rows matching ``where``, returning the ``schema`` columns plus ``page_no``.

    Filters and projection are pushed down to the service. Pages are ordered by ``key`` so they
    cannot overlap, and are all materialized before returning. A failed, malformed or incomplete
    page raises, because downstream jobs would treat the missing rows as deleted.
    """
    row_schema, where = StructType.fromDDL(schema), dict(where or {})
    columns = row_schema.names
    total_rows = service.count(where)
    page_count = ceil(total_rows / page_size)
    num_tasks = max(1, min(page_count, connections or get_shuffle_partitions(spark)))

    def fetch_pages(pages: Iterator[Record]) -> Iterator[Record]:
        for page in throttle(pages, num_tasks, requests_per_second):
            body = service.page(columns, where, key, page_size, page["id"] * page_size)
            yield {"page_no": page["id"], "body": body}

    page_numbers_df = spark.range(0, page_count, 1, num_tasks)
    responses_df = map_records(
        page_numbers_df, fetch_pages, "page_no BIGINT, body STRING", batch_rows=8
    )
    json_options = {"mode": "FAILFAST", "timeZone": "UTC"}
    pages_df = responses_df.select(
        "page_no", from_json("body", ArrayType(row_schema), json_options).alias("rows")
    )
    expected_count = least(lit(page_size), total_rows - col("page_no") * page_size)
    validated_rows = when(array_size("rows") == expected_count, col("rows")).otherwise(
        raise_error(
            format_string(
                "page %s does not have its %s rows", "page_no", expected_count
            )
        )
    )
    rows_df = pages_df.select(inline(validated_rows), "page_no")
    return materialize(
        conform_to_schema(rows_df, StructType(list(row_schema)).add("page_no", "long"))
    )


def _range_partition_id(keys: DataFrame, num_tasks: int) -> Column:
    """Return a partition ID expression that splits ``keys`` into ``num_tasks`` similar-sized ranges.

    The ranges are deterministic for the same keys, which ``repartitionByRange`` does not guarantee.
    """
    key = col(quoted(keys.columns[0]))
    sample_df = (
        keys.dropna()
        .distinct()
        .orderBy(xxhash64(key), key)
        .limit(num_tasks * _SAMPLES_PER_BOUNDARY)
    )
    (sorted_keys,) = sample_df.agg(sort_array(collect_list(key))).first()
    if not sorted_keys or num_tasks == 1:
        return lit(0)
    boundaries = lit(
        [sorted_keys[i * len(sorted_keys) // num_tasks] for i in range(1, num_tasks)]
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return index + when(get(boundaries, index + step - 1) <= key, step).otherwise(0)

    steps = [1 << bit for bit in reversed(range(num_tasks.bit_length()))]
    return aggregate(lit(steps), lit(0), binary_search_step)


def _split_into_write_phases(
    df: DataFrame,
    key: str,
    order: str,
    cells: Sequence[str],
    hot_rows: int,
    num_tasks: int,
) -> list[DataFrame]:
    """Split patches into sequential write phases, assigning each ``lane`` to one ``task``.

    A lane is a group of patches sent in order, normally all patches for one key. A hot key (more
    than ``hot_rows`` patches) would cause a straggler task, so it is written in three phases: its
    first patch, then the fully superseded patches spread across all tasks, and finally, in order,
    the few patches that determine its final values.

    Tasks are range-partitioned by key so a batch touches a contiguous part of the remote index.
    """
    last_write_exprs = [
        F.max(when(isnotnull(quoted(column)), col(order))) for column in cells
    ]
    key_stats_df = df.groupBy(key).agg(
        count("*").alias("_rows"),
        F.min(order).alias("_first"),
        array_compact(array(*last_write_exprs)).alias("_deciding"),
    )
    hot_keys = write_snapshot(key_stats_df.where(col("_rows") > hot_rows))
    range_partitioning = {
        "lane": xxhash64(key),
        "task": _range_partition_id(df.select(key), num_tasks),
    }
    if not hot_keys.count:
        return [df.withColumns(range_partitioning)]
    salted_key = xxhash64(key, order)
    salted_partitioning = {
        "lane": salted_key,
        "task": pmod(F.hash(salted_key), lit(num_tasks)),
    }
    joined_df = lookup_join(df, hot_keys.rows, key)
    is_subsequent = col(order) > col("_first")
    sets_final_value = array_contains("_deciding", col(order))
    return [
        joined_df.where(isnull("_first") | ~is_subsequent).withColumns(
            range_partitioning
        ),
        joined_df.where(is_subsequent & ~sets_final_value).withColumns(
            salted_partitioning
        ),
        joined_df.where(is_subsequent & sets_final_value).withColumns(
            range_partitioning
        ),
    ]


def _allocate_counts_to_labels(
    labels: list[str], result: BatchResult
) -> Iterator[Record]:
    """Allocate the service's counts for one batch across the labels of its rows."""
    outcome_counts = Counter(zip_longest(labels, Counter(result._asdict()).elements()))
    for label, sent_count in Counter(labels).items():
        yield {
            "label": label,
            "sent_count": sent_count,
            "created_count": outcome_counts[label, "created"],
            "updated_count": outcome_counts[label, "updated"],
            "error_count": outcome_counts[label, "errors"],
        }


def write_batched(
    patches_df: DataFrame,
    service: TableService,
    *,
    key: str,
    order: str,
    cells: Sequence[str],
    label: str,
    sparse: bool = True,
    batch_size: int = 1_000,
    pause_seconds: float = 0.25,
    connections: int | None = None,
    requests_per_second: float | None = None,
    hot_rows: int = 10_000,
) -> DataFrame:
    """Upsert patches in rate-limited JSON batches, with ``order`` setting precedence within a key.

    If ``sparse`` is true, null fields are omitted so that their remote values are preserved.

    Returns batch results: the string column ``label``, ``sent_count``, and the service's
    ``created_count``, ``updated_count`` and ``error_count``. The service reports counts per batch,
    and only a key's first patch can create it. Each task therefore sends first patches grouped by
    label, followed by the rest. Errors are reliably attributed to a label only for first patches.

    Task retries are idempotent because they send the same batches in the same order. Disable
    speculative execution, which would run both attempts concurrently.
    """

    def write_partition(records: Iterator[Record]) -> Iterator[Record]:
        next_request_at = 0.0
        groups = (group for _, group in groupby(records, itemgetter("lot")))
        batches = (batch for group in groups for batch in batched(group, batch_size))
        for batch in throttle(batches, num_tasks, requests_per_second):
            time.sleep(max(0.0, next_request_at - time.monotonic()))
            result = service.upsert(f"[{','.join(record['json'] for record in batch)}]")
            next_request_at = time.monotonic() + pause_seconds
            yield from _allocate_counts_to_labels(
                [record[label] for record in batch], result
            )

    num_tasks = connections or get_shuffle_partitions(patches_df.sparkSession)
    options = SPARSE_JSON_OPTIONS | {"ignoreNullFields": str(sparse).lower()}
    record_json = to_json(struct(key, *map(quoted, cells)), options).alias("json")
    is_first_patch = (
        row_number().over(Window.partitionBy("task", "lane").orderBy(order)) == 1
    )
    result_dfs = []
    for phase_df in _split_into_write_phases(
        patches_df, key, order, cells, hot_rows, num_tasks
    ):
        sorted_df = (
            phase_df.select("task", "lane", key, order, label, record_json)
            .repartitionById(num_tasks, "task")
            .withColumn("lot", when(is_first_patch, col(label)))
            .sortWithinPartitions(asc_nulls_last("lot"), key, order)
            .select("lot", label, "json")
        )
        result_dfs.append(
            materialize(
                map_records(
                    sorted_df, write_partition, f"label STRING, {BATCH_RESULT_SCHEMA}"
                )
            )
        )
    return union_all(result_dfs).withColumnRenamed("label", label)


pickle_module_by_value(__name__)
