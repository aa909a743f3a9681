"""Jobs that rebuild, maintain and publish the master dictionary."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fieldlore.functions.text import is_not_blank
from fieldlore.operators import maintenance, master
from fieldlore.operators.frames import fill_blanks, count_table_rows, union_all
from fieldlore.operators.patches import transform_matching_rows, delete_keys, upsert
from fieldlore.plans.workspace import MIN_BUCKET_BYTES, Job, Workspace
from fieldlore.schemas import (
    ATTACHMENTS_TABLE,
    FIELDS_TABLE,
    MASTER_TABLE,
    PROFILES_TABLE,
    PUBLIC_TABLE,
)
from fieldlore.scratch import materialize
from fieldlore.settings import DEFAULTS, Settings
from fieldlore.sources.store import EmptyTableError

REBUILD_INPUTS = (
    FIELDS_TABLE,
    "asset_inventory",
    "dataset_inventory",
    "lookup_lists",
    "catalog_views",
)
# Maps report labels to the tables keyed by columnid.
KEYED_TABLES = {
    "master": MASTER_TABLE,
    "public": PUBLIC_TABLE,
    "profiles": PROFILES_TABLE,
}


class MassDeletionError(ValueError):
    """Raised before any changes are made if stale fields exceed the per-run deletion threshold."""


def _load_owners(workspace: Workspace) -> DataFrame:
    return master.build_dataset_owners(
        workspace["asset_inventory"],
        workspace["dataset_inventory"],
        workspace[ATTACHMENTS_TABLE],
        workspace["lookup_lists"],
    )


def rebuild_master(workspace: Workspace) -> DataFrame:
    """Build the master dictionary from the current field table, inventories and lookup lists."""
    return master.build_master(
        workspace[FIELDS_TABLE],
        _load_owners(workspace),
        workspace["lookup_lists"],
        workspace.settings.host,
    )


def dataset_ownership(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each harvested dataset's steward, inventory entry, coordinator and attached dictionary."""
    workspace = Workspace(spark, input_dir, settings)
    datasets = (
        workspace[FIELDS_TABLE]
        .where(is_not_blank("systemid"))
        .selectExpr("systemid AS datasetid")
    )
    return master.with_owners(datasets.distinct(), _load_owners(workspace))


def build_master(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each field with its owner, glossary term and documented flag.

    The stored master is not modified. Field rows without ids are quarantined, and the row count of
    each input is saved.
    """
    with Job("build_master", spark, input_dir, settings) as job:
        inputs = {name: job[name] for name in REBUILD_INPUTS}
        rebuilt_master, *_ = job.together(
            lambda: rebuild_master(job),
            lambda: job.save("input_row_counts", count_table_rows(inputs)),
            lambda: job.save(
                "fields_without_ids", master.fields_without_ids(job[FIELDS_TABLE])
            ),
        )
        return rebuilt_master


def update_master(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the rebuilt dictionary into the stored master, preserving curated text."""
    with Job("update_master", spark, input_dir, settings) as job:
        stored = job.patch_master(
            master.build_master_patch(rebuild_master(job)), insert=True
        )
        job.report_status()
        return fill_blanks(stored)


def _check_deletion_threshold(job: Job, stale_fields: DataFrame) -> None:
    if job[FIELDS_TABLE].isEmpty():
        raise EmptyTableError(
            "the field table is empty, so every field would be deleted"
        )
    if (threshold := job.settings.max_deleted_share) < 1:
        stale_count, total_count = job.together(
            stale_fields.count, job[MASTER_TABLE].count
        )
        if stale_count and stale_count / total_count > threshold:
            raise MassDeletionError(
                f"{stale_count} of {total_count} fields would be deleted, over the allowed share {threshold}"
            )


def _retire_stale_fields(job: Job) -> DataFrame:
    """Record the stale keys, delete them from the public and profile tables, and return them.

    Callers must delete from the master last so that a restarted job can still find the stale keys.
    """
    stale_fields = maintenance.stale_fields(job[MASTER_TABLE], job[FIELDS_TABLE])
    _check_deletion_threshold(job, stale_fields)
    stale_keys = job.save("deleted_fields", stale_fields.select("columnid"))
    stale_count = job.store.load("deleted_fields").stored_count

    def purge_table(table: str) -> None:
        remaining = transform_matching_rows(
            job[table], stale_keys, stale_count, partial(delete_keys, keys=stale_keys)
        )
        job.save(table, remaining, row_key="columnid")

    job.together(
        *[
            partial(purge_table, table)
            for table in (PUBLIC_TABLE, PROFILES_TABLE)
            if job.is_stored(table)
        ]
    )
    return stale_keys


def _load_migrations(workspace: Workspace) -> DataFrame:
    requests = maintenance.build_migration_requests(workspace[MASTER_TABLE])
    responses = workspace.documents("migrations", requests).withColumn(
        "answered", lit(True)
    )
    return requests.join(responses, "requested_id", "left").na.fill(False)


def build_backend_id_patch(workspace: Workspace) -> DataFrame:
    """Build a patch for fields whose stored backend id differs from the one on the portal."""
    migrations = maintenance.parse_migration_outcomes(_load_migrations(workspace))
    return maintenance.resolve_backend_ids(
        workspace[MASTER_TABLE], workspace[FIELDS_TABLE], migrations
    )


def fetch_migration_records(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store each dataset's migration document, and return its outcome and backend id, if any."""
    with Job("fetch_migration_records", spark, input_dir, settings) as job:
        return maintenance.parse_migration_outcomes(
            job.save("migration_documents", _load_migrations(job))
        )


def maintain_master(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Delete stale fields, then resolve backend ids and restore documented flags for the rest.

    Stale fields are also deleted from the public dictionary and field profiles, if those are
    stored. Any row may get a new backend id, so a large master is shuffled once and stored
    bucketed by key; later runs avoid that shuffle.
    """
    with Job("maintain_master", spark, input_dir, settings) as job:
        job.settings = replace(settings, buckets=job.master_buckets(MIN_BUCKET_BYTES))
        backend_id_patch = build_backend_id_patch(job)
        # Only an unbucketed master needs accurate patch size statistics to avoid a shuffle.
        stale_keys, patch = job.together(
            lambda: _retire_stale_fields(job),
            lambda: backend_id_patch if job.buckets else materialize(backend_id_patch),
        )
        updated_master = upsert(
            delete_keys(job.master(), stale_keys), patch, insert=False
        )
        stored = job.save_master(maintenance.restore_documented_flags(updated_master))
        return fill_blanks(stored, "columnid", "datasetid", "nbeid", "field_documented")


def purge_stale_fields(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Delete stale fields from all existing ``KEYED_TABLES``; return deletion counts per table."""
    with Job("purge_stale_fields", spark, input_dir, settings) as job:
        tables = {
            name: table
            for name, table in KEYED_TABLES.items()
            if table == MASTER_TABLE or job.is_stored(table)
        }
        counts_before = dict(
            zip(tables, job.together(*[job[table].count for table in tables.values()]))
        )
        stale_keys = _retire_stale_fields(job)
        stale_count = job.store.load("deleted_fields").stored_count
        job.save_master(
            job.changed_master(
                stale_keys, stale_count, partial(delete_keys, keys=stale_keys)
            )
        )
        row_counts = union_all(
            count_table_rows({name: job[table]}).withColumn(
                "size_before", lit(counts_before[name])
            )
            for name, table in tables.items()
        )
        return row_counts.select(
            "table_name",
            lit(stale_count).cast("long").alias("rows_to_delete"),
            expr("size_before - row_count AS deleted_rows"),
            expr("row_count AS remaining_rows"),
        )


def sync_portal_definitions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Copy portal descriptions into the master, and flag fields no longer on the portal."""
    with Job("sync_portal_definitions", spark, input_dir, settings) as job:
        patch = maintenance.portal_patch(
            job[MASTER_TABLE], job[FIELDS_TABLE], settings.run_time
        )
        return fill_blanks(
            job.patch_master_through_json("portal_patch", patch), *patch.columns
        )


def publish_dictionary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute the master's documented flags, then overwrite and return the public dictionary."""
    with Job("publish_dictionary", spark, input_dir, settings) as job:
        stored = job.save_master(master.flag_documented(job.master()))
        return job.save(
            PUBLIC_TABLE, master.build_public_dictionary(stored), allow_empty=False
        )
