"""Write pages as deterministic WARC archives whose bytes depend only on the rows and arguments.

Pages are range-partitioned by ``page_id``. Boundaries come from exact cumulative sizes instead of
Spark's sampling, so the output is independent of the input partitioning and the cluster. Each
range is written by one task, which rolls over to a new file when the compressed size would exceed
the limit. Payloads are shuffled once, and duplicates are detected by hash beforehand.
"""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, row_number, sha2, struct, unhex

from fieldlore.llm.columns import bucketize
from fieldlore.llm.corpus import valid_utf8_text
from fieldlore.llm.manifests import (
    commit_manifest,
    read_manifest,
    prepare_output_folder,
)
from fieldlore.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from fieldlore.operators.frames import union_all
from fieldlore.operators.joins import lookup_join
from fieldlore.operators.sequences import with_running_total
from fieldlore.scratch import write_snapshot
from fieldlore.sources.tasks import (
    Record,
    creating_file,
    map_records,
    open_file,
    pickle_module_by_value,
    resolve_task_folder,
)

# Below this payload size, a revisit record saves almost nothing over the compressed payload.
MIN_REVISIT_BYTES = 1_000
TARGET_FILE_BYTES = 128 << 20
TARGET_RANGE_BYTES = 1 << 30
# Only the range boundaries, one number each, are collected to the driver.
MIN_RANGES, MAX_RANGES = 32, 100_000

_HEADER_BYTES = 500
_MANIFEST_SCHEMA = "file string, first_page_id long, last_page_id long, n_records long, bytes long, sha256 string"
_PAGE_SCHEMA = """
    page_id long, url string, record_type string, record_id string, refers_to long,
    refers_to_record string, payload_bytes long, payload_digest string, payload binary, file string
"""


def _compute_range_boundaries(
    index_df: DataFrame, total_bytes: int, ranges: int
) -> list[int]:
    """Split pages into similarly sized ranges and return the max ``page_id`` of all but the last."""
    range_bytes = total_bytes // ranges + 1
    offsets_df = with_running_total(
        index_df.select("page_id", "size"), ["page_id"], "size", "before"
    )
    boundaries_df = offsets_df.where(
        f"before div {range_bytes} < (before + size) div {range_bytes}"
    ).select("page_id")
    return sorted({row.page_id for row in boundaries_df.dropna().collect()})


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate's ``page_id``, ``content`` and the ``original`` holding its payload."""
    eligible_df = index_df.where(col("size") - _HEADER_BYTES >= min_bytes)
    originals_df = eligible_df.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("copies")
    )
    duplicates_df = lookup_join(
        eligible_df, originals_df.where("copies > 1"), "content", "inner"
    )
    return duplicates_df.where("NOT page_id <=> original.page_id").select(
        "page_id", "content", "original"
    )


def _write_range(
    pages: Iterable[Record], folder: str, prefix: str, date: str, file_bytes: int
) -> Iterator[Record]:
    """Write a range to size-limited files, yielding a manifest entry as each file is finalized."""
    records = ((page["page_id"], build_page_record(page, date)) for page in pages)
    page_id, record = next(records)
    for file_index in count():
        name = f"{prefix}-{file_index:05d}.warc.gz"
        warcinfo = build_warcinfo_record(name, date)
        checksum = hashlib.sha256(warcinfo)
        entry = {
            "file": name,
            "first_page_id": page_id,
            "n_records": 0,
            "bytes": len(warcinfo),
        }
        with creating_file(folder, name) as stream:
            stream.write(warcinfo)
            while record and (
                not entry["n_records"] or entry["bytes"] + len(record) <= file_bytes
            ):
                stream.write(record)
                checksum.update(record)
                entry["n_records"] += 1
                entry["bytes"] += len(record)
                entry["last_page_id"] = page_id
                page_id, record = next(records, (None, None))
        yield entry | {"sha256": checksum.hexdigest()}
        if not record:
            return


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = TARGET_FILE_BYTES,
    ranges: int | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits. A file exceeds ``file_bytes`` only if it holds
    a single oversized record; payloads are never truncated. ``ranges`` defaults to one per gigabyte.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. A null id sorts first
    and is omitted from the header. Each duplicate row gets its own record and record id; rows tied
    for the largest id are all responses. Other columns are ignored. Empty input produces no files
    and an empty manifest. A folder that already contains a manifest is rejected.
    """
    spark = pages.sparkSession
    output_folder = prepare_output_folder(spark, folder)
    aware_timestamp = (
        captured_at if captured_at.tzinfo else captured_at.replace(tzinfo=UTC)
    )
    date = aware_timestamp.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = valid_utf8_text("html").cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("long").alias("page_id"),
        valid_utf8_text("url").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    size = length("payload").cast("long") + _HEADER_BYTES
    index = write_snapshot(
        payloads_df.withColumn("size", size).drop("payload"), total=F.sum("size")
    )
    total_bytes = index.metrics["total"] or 0
    n_ranges = ranges or max(MIN_RANGES, total_bytes // TARGET_RANGE_BYTES)
    boundaries = _compute_range_boundaries(
        index.rows, total_bytes, min(n_ranges, MAX_RANGES)
    )

    # Revisit metadata is shuffled to the same partition as its page, to avoid joining the payloads.
    page_window = Window.partitionBy("range", "page_id", "content").orderBy(desc("url"))
    unbounded_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sorted_df = (
        union_all([payloads_df, _find_revisits(index.rows, min_revisit_bytes)])
        .withColumn("range", bucketize(col("page_id"), boundaries))
        .repartitionById(len(boundaries) + 1, "range")
        .withColumn("original", F.max("original").over(unbounded_window))
        .withColumn("copy", row_number().over(page_window))
        .where("payload IS NOT NULL")
        .sortWithinPartitions("range", "page_id", "content", desc("url"))
    )

    def write_partition(sorted_pages: Iterator[Record]) -> Iterator[Record]:
        for range_id, range_pages in groupby(sorted_pages, itemgetter("range")):
            yield from _write_range(
                range_pages, output_folder, f"pages-{range_id:06d}", date, file_bytes
            )

    return commit_manifest(
        map_records(sorted_df, write_partition, _MANIFEST_SCHEMA), folder
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files that ``write_warc`` committed to ``folder``, one row per page record.

    A revisit has a null ``payload`` but carries the original's size and SHA-1, and ``refers_to``
    identifies the page that stores it. The read fails if a file is missing, corrupt or has the
    wrong record count.
    """
    input_folder = resolve_task_folder(spark, folder)

    def read_partition(entries: Iterator[Record]) -> Iterator[Record]:
        for entry in entries:
            n_read = 0
            with open_file(input_folder, entry["file"]) as stream:
                for n_read, page in enumerate(read_pages(stream), 1):
                    yield page | {"file": entry["file"]}
            if n_read != entry["n_records"]:
                raise ValueError(
                    f"{entry['file']} has {n_read} of {entry['n_records']} records"
                )

    return map_records(
        read_manifest(spark, folder).select("file", "n_records"),
        read_partition,
        _PAGE_SCHEMA,
    )


pickle_module_by_value(__name__)
