"""Download and read the paginated JSON feeds of the catalog and the form service.

A feed is first landed as ``page-<number>.json`` files, numbered from 0. Reads are all-or-nothing,
because downstream jobs would treat datasets missing from a partial scan as deleted.
"""

import json
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count_distinct,
    expr,
    from_json,
    get,
    inline,
    isnull,
    json_array_length,
    least,
    lit,
    posexplode,
    regexp_extract,
    rlike,
    shiftleft,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fieldlore.operators.harvest import PORTAL_COLUMNS_SCHEMA
from fieldlore.schemas import INPUT_SCHEMAS
from fieldlore.scratch import write_snapshot
from fieldlore.sources.folders import Folder
from fieldlore.sources.tasks import (
    Record,
    map_records,
    throttle,
    put_file,
    pickle_module_by_value,
    small_batches,
    resolve_task_folder,
)
from fieldlore.sources.transport import Transport

TOTAL_FILE = "total.json"
_NO_END_PAGE = 2**62

CATALOG_PAGE_SCHEMA = f"""
    results ARRAY<STRUCT<view: STRUCT<
        id: STRING, name: STRING, viewType: STRING, flags: ARRAY<STRING>, childViews: ARRAY<STRING>,
        createdAt: BIGINT, rowsUpdatedAt: BIGINT, viewLastModified: BIGINT, indexUpdatedAt: BIGINT,
        columns: {PORTAL_COLUMNS_SCHEMA},
        metadata: STRUCT<
            custom_fields: STRING,
            attachments: ARRAY<STRUCT<
                assetId: STRING, blobId: STRING, filename: STRING, name: STRING>>>
    >>>,
    error STRING, unreadable STRING
"""
# Form answers have no fixed schema, so they are kept as JSON strings.
SUBMISSION_PAGE_SCHEMA = (
    "ARRAY<STRUCT<id: BIGINT, submitted_at: STRING, responses: STRING>>"
)


class IncompleteFeedError(RuntimeError):
    """Raised when a feed page is missing or unreadable."""


def page_file_name(page_no: int) -> str:
    """Return the file name for a page number."""
    return f"page-{page_no:08d}.json"


def land_pages(pages: DataFrame, folder: str) -> int:
    """Write each ``body`` to the file for its ``page_no``, and return the page count.

    Pages can be several megabytes, so tasks process them in small batches without decoding them.
    """
    target_folder = resolve_task_folder(pages.sparkSession, folder)

    def write_partition(records: Iterator[Record]) -> Iterator[Record]:
        for page in records:
            put_file(target_folder, page_file_name(page["page_no"]), page["body"])
            yield {"page_no": page["page_no"]}

    encoded_df = pages.select("page_no", col("body").cast("binary"))
    with small_batches(pages.sparkSession):
        return map_records(encoded_df, write_partition, "page_no BIGINT").count()


@dataclass(frozen=True)
class Feed:
    """A feed's request settings and ``url`` template, where ``{page}`` is the page number.

    An invalid page, such as an error response, is requested up to ``attempts`` times in total.
    """

    url: str
    transport: Transport
    connections: int
    requests_per_second: float | None = None
    attempts: int = 3
    first_wait_seconds: float = 0.25

    def fetch(self, pages: Iterator[Record]) -> Iterator[Record]:
        """Fetch the ``body`` for each ``page_no``. Runs inside a Spark task."""
        for page in throttle(pages, self.connections, self.requests_per_second):
            # The services use 1-based page numbers.
            body = self.transport(self.url.format(page=page["page_no"] + 1))
            yield page | {"body": body.decode()}


def _land_page_batch(
    pending_df: DataFrame, feed: Feed, folder: str, items: Column
) -> tuple[int, bool]:
    """Fetch and land pages with retries; return the item count and whether the feed ended."""
    total = 0
    page_no = col("page_no")
    end_page = _NO_END_PAGE
    for attempt in range(feed.attempts):
        time.sleep(feed.first_wait_seconds * (2**attempt - 1))
        requests_df = pending_df.repartition(feed.connections)
        pages = map_records(
            requests_df, feed.fetch, "page_no BIGINT, body STRING", batch_rows=4
        )
        snapshot = write_snapshot(
            pages.withColumn("items", items),
            items=zeroifnull(F.sum("items")),
            end=least(F.min(when(col("items") == 0, page_no)), lit(end_page)),
            failed=F.min(when(isnull("items"), page_no)),
        )
        land_pages(snapshot.rows.where("items IS NOT NULL"), folder)
        total += snapshot.metrics["items"]
        end_page = snapshot.metrics["end"]
        first_failed_page = snapshot.metrics["failed"]
        if first_failed_page is None or first_failed_page > end_page:
            return total, end_page < _NO_END_PAGE
        pending_df = snapshot.rows.where(isnull("items") & (page_no < end_page)).select(
            page_no
        )
    raise IncompleteFeedError(
        f"page {first_failed_page + 1} was unreadable in {feed.attempts} attempts"
    )


def _download_feed(spark: SparkSession, feed: Feed, folder: str, items: Column) -> int:
    """Land pages up to the first empty one. ``items`` is a page's item count, or null if invalid.

    Feeds do not report a page count, so pages are requested in batches that double in size.
    """
    start = 0
    stop = feed.connections
    total = 0
    reached_end = False
    while not reached_end:
        item_count, reached_end = _land_page_batch(
            spark.range(start, stop).toDF("page_no"), feed, folder, items
        )
        start = stop
        stop = 2 * stop
        total = total + item_count
    return total


def download_catalog(spark: SparkSession, feed: Feed, folder: str) -> int:
    """Land the catalog feed and return the number of hits."""
    page = _parse_catalog_page()
    hit_count = when(page.isNotNull(), zeroifnull(array_size(page.results)))
    return _download_feed(spark, feed, folder, hit_count)


def download_submissions(
    spark: SparkSession, feed: Feed, folder: str, total_url: str, total_key: str
) -> int:
    """Land the form responses and the expected total from the JSON object at ``total_url``.

    The total is fetched first, so responses that arrive during the download cannot fail the scan.
    """
    total = json.loads(feed.transport(total_url)).get(total_key)
    if not isinstance(total, int):
        raise IncompleteFeedError(f"the form service states no {total_key}")
    write_response_total(spark, total, folder)
    return _download_feed(spark, feed, folder, json_array_length("body"))


def write_response_total(spark: SparkSession, total: int, folder: str) -> None:
    """Write the form service's response count alongside the page files."""
    Folder(spark, folder).create_json(TOTAL_FILE, {"total": total})


def _read_pages(spark: SparkSession, folder: str) -> DataFrame:
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="page-*.json")
    page_no = regexp_extract("_metadata.file_name", r"\d+", 0).try_cast("long")
    return files_df.select(page_no.alias("page_no"), expr("value AS body"))


def _parse_catalog_page() -> Column:
    """Parse ``body`` as a page, returning null for truncated or invalid JSON and error responses."""
    page = from_json(
        "body", CATALOG_PAGE_SCHEMA, {"columnNameOfCorruptRecord": "unreadable"}
    )
    return get(
        F.filter(array(page), lambda p: p.unreadable.isNull() & p.error.isNull()), 0
    )


def _is_catalog_end(page: Column) -> Column:
    return page.isNotNull() & (zeroifnull(array_size(page.results)) == 0)


def scan_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed catalog feed as a ``catalog_views`` table, with each hit's ``page_no``.

    The feed ends at its first empty page. All earlier pages must be readable.
    """
    page, page_no = col("page"), col("page_no")
    snapshot = write_snapshot(
        _read_pages(spark, folder).select(page_no, _parse_catalog_page().alias("page")),
        end=F.min(when(_is_catalog_end(page), page_no)),
    )
    end_page = snapshot.metrics["end"]
    if end_page is None:
        raise IncompleteFeedError(f"the feed in {folder} has no closing page")
    pages = snapshot.rows.where((page_no < end_page) & page.isNotNull())
    (readable_count,) = pages.agg(count_distinct(page_no)).first()
    if readable_count < end_page:
        raise IncompleteFeedError(
            f"{end_page - readable_count} of {end_page} pages in {folder} are missing or unreadable"
        )

    view_schema = StructType(
        list(StructType.fromDDL(INPUT_SCHEMAS["catalog_views"]))[1:]
    )
    hits_df = pages.select(
        page_no, posexplode("page.results.view").alias("place", "view")
    )
    return hits_df.select(
        (shiftleft(page_no, 31) + col("place")).alias("hit_no"),
        col("view").cast(view_schema).alias("view"),
        page_no,
    ).select("hit_no", "view.*", "page_no")


def scan_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``response_id``, ``submitted_at`` and ``responses`` from all landed pages.

    Every page must be a JSON array. Entries without an id are dropped and do not count toward the
    expected total.
    """
    total = Folder(spark, folder).read_json(TOTAL_FILE)["total"]
    is_json_array = rlike("body", lit(r"\A\s*\["))
    page = when(
        is_json_array, from_json("body", SUBMISSION_PAGE_SCHEMA, {"mode": "FAILFAST"})
    )
    snapshot = write_snapshot(
        _read_pages(spark, folder).select(
            "page_no", F.filter(page, lambda entry: entry.id.isNotNull()).alias("page")
        ),
        read=zeroifnull(F.sum(array_size("page"))),
        unreadable=F.min(when(isnull("page"), col("page_no"))),
    )
    if (page_no := snapshot.metrics["unreadable"]) is not None:
        raise IncompleteFeedError(
            f"{page_file_name(page_no)} in {folder} is not a list of responses"
        )
    if (read_count := snapshot.metrics["read"]) < total:
        raise IncompleteFeedError(
            f"read {read_count} of the {total} responses in {folder}"
        )
    return snapshot.rows.select(inline("page")).withColumnRenamed("id", "response_id")


pickle_module_by_value(__name__)
