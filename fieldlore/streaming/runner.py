"""Run a streaming query over all available data, merging each micro-batch into stored tables."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlore.operators.frames import create_empty_df, union_all
from fieldlore.plans.workspace import Job
from fieldlore.schemas import MASTER_TABLE
from fieldlore.scratch import new_scratch_path, scratch_scope
from fieldlore.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State grows with the number of keys, so keep it on disk and use changelog checkpointing.
STATE_CONF = {
    _STATE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Target bucket size: roughly the most that a batch reads from a stored table per key.
BUCKET_BYTES = 16 << 20
_stream_start_lock = threading.Lock()


@contextmanager
def _state_defaults(
    spark: SparkSession, rocksdb_conf: dict[str, str]
) -> Iterator[None]:
    """Apply ``STATE_CONF`` while a query starts, without overriding explicit session settings.

    Every batch commits every state partition, so a local session uses one partition per core.
    """
    with _stream_start_lock:
        defaults = STATE_CONF | {
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))
        }
        if spark.conf.get(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER) == _ROCKSDB_PROVIDER:
            defaults |= rocksdb_conf
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_available_batches(
    job: Job,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    mode: str = "append",
    rocksdb_conf: dict[str, str] | None = None,
) -> None:
    """Call ``batch_handler`` on each available micro-batch, with an ID that is stable on replay.

    The checkpoint is stored under ``name`` in the output folder, alongside the target tables.
    ``rocksdb_conf`` extends ``STATE_CONF``, unless the session uses another state store provider.
    """

    def handle_batch(batch_df: DataFrame, batch_no: int) -> None:
        query_id = job.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(job.spark):
            # Materialize the batch so the streaming plan runs once, however often it is read.
            path = new_scratch_path(job.spark)
            batch_df.write.parquet(path)
            batch_handler(
                job.spark.read.schema(batch_df.schema).parquet(path),
                f"{query_id}/{batch_no}",
            )

    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{job.store.root}/stream_checkpoints/{name}")
        .trigger(availableNow=True)
        .foreachBatch(handle_batch)
    )
    with _state_defaults(job.spark, rocksdb_conf or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_table_or_empty(job: Job, table: str, template_df: DataFrame) -> DataFrame:
    """Read a sink table, or return an empty DataFrame with ``template_df``'s schema if missing."""
    return (
        job[table]
        if job.is_stored(table)
        else create_empty_df(job.spark, template_df.schema)
    )


def estimate_bucket_count(job: Job, table: str) -> int | None:
    """Estimate a bucket count from the table's size, or return None for a small table."""
    max_buckets = int(job.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(job.size(table) // BUCKET_BYTES, max_buckets) or None


def read_matching_rows(
    job: Job, table: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose keys appear in ``rows``, scanning only the affected buckets."""
    if not job.is_stored(table):
        return create_empty_df(job.spark, rows.schema)
    return job.store.read_around(table, rows).join(rows, list(keys), "left_semi")


def upsert_rows(
    job: Job, table: str, rows: DataFrame, keys: Sequence[str], batch_id: str
) -> None:
    """Upsert a batch into a table that later batches query, scaling the bucket count with size."""
    num_buckets = estimate_bucket_count(job, table) if job.is_stored(table) else None
    job.store.merge(table, rows, keys, batch_id, num_buckets)


def add_to_totals(
    job: Job, table: str, deltas_df: DataFrame, keys: Sequence[str], batch_id: str
) -> None:
    """Add a batch's deltas to the running totals per key. Replaying a batch is a no-op."""
    sum_exprs = [F.sum(name).alias(name) for name in deltas_df.drop(*keys).columns]
    combined_df = union_all(
        [read_matching_rows(job, table, deltas_df, keys), deltas_df]
    )
    upsert_rows(job, table, combined_df.groupBy(*keys).agg(*sum_exprs), keys, batch_id)


def merge_into_master(job: Job, patch: DataFrame, batch_id: str) -> None:
    """Apply a batch's patch to the stored master table. The cost depends only on the patch size."""
    if not job.is_stored(MASTER_TABLE):
        job.save_master(job.master())
    job.store.patch(MASTER_TABLE, patch, "columnid", batch_id)
