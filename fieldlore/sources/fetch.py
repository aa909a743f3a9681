"""Fetch one file or document per key, either live through a transport or from recorded responses.

Spark may rerun a task and a remote response may change, so live results are materialized to
scratch storage before they are used.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from fieldlore.functions.portal import document_url
from fieldlore.operators.frames import distinct_keys
from fieldlore.scratch import materialize
from fieldlore.session import get_shuffle_partitions
from fieldlore.sources.tasks import Record, map_records, throttle
from fieldlore.sources.transport import Transport


def fetch_files(
    df: DataFrame,
    url_column: str,
    transport: Transport,
    connections: int | None = None,
    requests_per_second: float | None = None,
) -> DataFrame:
    """Download each distinct URL once, using up to ``connections`` tasks with a shared rate limit.

    Returns ``download_url``, ``file_bytes`` and ``error``. A failed request has null
    ``file_bytes`` and does not fail the job.
    """
    num_tasks = connections or get_shuffle_partitions(df.sparkSession)

    def fetch_partition(records: Iterator[Record]) -> Iterator[Record]:
        for record in throttle(records, num_tasks, requests_per_second):
            url = record[url_column]
            try:
                result = {"file_bytes": transport(url)}
            except Exception as error:
                result = {"error": f"{type(error).__name__}: {error}"}
            yield {"download_url": url} | result

    urls_df = distinct_keys(df, url_column).repartition(num_tasks, url_column)
    return materialize(
        map_records(
            urls_df,
            fetch_partition,
            "download_url STRING, file_bytes BINARY, error STRING",
            8,
        )
    )


def fetch_json_by_key(
    requests_df: DataFrame,
    host: str,
    endpoint: str,
    transport: Transport,
    connections: int | None = None,
    requests_per_second: float | None = None,
) -> DataFrame:
    """Fetch each distinct ID from the portal; return ``requested_id`` and ``body`` per success."""
    urls_df = distinct_keys(requests_df, "requested_id").withColumn(
        "download_url", document_url(host, lit(endpoint), "requested_id")
    )
    responses_df = fetch_files(
        urls_df, "download_url", transport, connections, requests_per_second
    )
    return urls_df.join(responses_df.where("error IS NULL"), "download_url").selectExpr(
        "requested_id", "string(file_bytes) AS body"
    )


def get_recorded_documents(
    api_documents_df: DataFrame, endpoint: str, requests_df: DataFrame
) -> DataFrame:
    """Return the latest successful recorded ``body`` per ``requested_id``, ignoring later errors."""
    successful_df = api_documents_df.where(
        (col("endpoint") == endpoint) & (col("http_status") == 200)
    )
    latest_df = successful_df.groupBy("requested_id").agg(
        max_by("body", "fetch_no").alias("body")
    )
    return latest_df.join(distinct_keys(requests_df, "requested_id"), "requested_id")
