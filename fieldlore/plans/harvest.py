"""Jobs that build the field and attachment tables from the portal catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from fieldlore.operators import harvest
from fieldlore.operators.frames import union_all
from fieldlore.operators.metadata import extract_metadata_attributes
from fieldlore.operators.patches import CHANGE_COLUMN, CREATED
from fieldlore.plans.workspace import Job, Workspace
from fieldlore.schemas import ATTACHMENTS_TABLE, FIELDS_TABLE
from fieldlore.scratch import materialize, write_snapshot
from fieldlore.settings import DEFAULTS, Settings


def _load_view_details(workspace: Workspace, requests: DataFrame) -> DataFrame:
    return harvest.parse_view_details(workspace.documents("views", requests))


def _harvest(workspace: Workspace) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fields, attachments and parsed view documents for the latest catalog scan.

    The scan is deduplicated once and each document is parsed once. Map layers and all published
    datasets without tabular fields are requested together to avoid a second batch of requests.
    """
    views = materialize(
        harvest.get_latest_views(
            workspace["catalog_views"], carry=["metadata.attachments"]
        )
    )
    tabular_views = harvest.filter_views(views, ["tabular"])
    published = harvest.get_published_datasets(workspace["asset_inventory"])
    backfill_candidates = materialize(
        harvest.missing_datasets(
            published, harvest.find_views_with_fields(tabular_views)
        )
    )
    requests = union_all(
        [
            harvest.build_child_view_requests(views),
            harvest.build_backfill_requests(backfill_candidates),
        ]
    )
    details = materialize(_load_view_details(workspace, requests))

    geo_views = materialize(harvest.join_layer_details(views, details))
    missing = harvest.missing_datasets(
        backfill_candidates, harvest.find_views_with_fields(geo_views)
    )
    fields = harvest.combine_fields(
        harvest.explode_columns(union_all([tabular_views, geo_views])),
        harvest.backfill_fields(missing, details),
    )
    return (
        fields,
        harvest.explode_view_attachments(views, workspace.settings.host),
        details,
    )


def harvest_catalog(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the field and attachment tables from the latest scan, and return the field table.

    Fields come from tabular views and the first layer of geo views. Published datasets with no
    fields from either source are backfilled from their view documents. An empty harvest fails
    without changing any tables, since it would make every field look deleted.
    """
    with Job("harvest_catalog", spark, input_dir, settings) as job:
        fields, attachments, details = _harvest(job)
        stored = job.save(FIELDS_TABLE, fields, allow_empty=False)
        job.together(
            lambda: job.save(ATTACHMENTS_TABLE, attachments),
            lambda: job.save(
                "malformed_documents", harvest.malformed_documents(details)
            ),
        )
        return stored.drop("row_no")


def harvest_tabular_fields(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per column of each tabular dataset, and export them as a JSON snapshot."""
    with Job("harvest_tabular_fields", spark, input_dir, settings) as job:
        fields = harvest.extract_tabular_fields(
            harvest.get_latest_views(job["catalog_views"])
        ).drop("row_no")
        job.save_json("tabular_fields", fields)
        return fields


def harvest_geo_fields(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per column of each map's first layer; record maps with no usable layer."""
    with Job("harvest_geo_fields", spark, input_dir, settings) as job:
        views = harvest.get_latest_views(job["catalog_views"], with_columns=False)
        geo_views = materialize(harvest.filter_views(views, ["geo"]))
        layers = materialize(
            _load_view_details(job, harvest.build_child_view_requests(geo_views))
        )
        job.save(
            "maps_without_columns",
            harvest.find_geo_views_without_columns(geo_views, layers),
        )
        return harvest.expand_geo_columns(geo_views, layers).drop("row_no")


def missing_datasets(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the published datasets that are missing from the field table."""
    workspace = Workspace(spark, input_dir, settings)
    return harvest.missing_datasets(
        harvest.get_published_datasets(workspace["asset_inventory"]),
        workspace[FIELDS_TABLE],
    )


def backfill_missing_datasets(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the fields of ``missing_datasets`` to the field table, and return the new rows."""
    with Job("backfill_missing_datasets", spark, input_dir, settings) as job:
        fields = job[FIELDS_TABLE]
        missing = materialize(missing_datasets(spark, input_dir, settings))
        details = _load_view_details(job, harvest.build_backfill_requests(missing))
        backfill = write_snapshot(
            harvest.backfill_fields(missing, details).drop("row_no")
        )
        max_row_no = fields.selectExpr("coalesce(max(row_no), 0)").scalar()
        new_fields = backfill.rows.withColumns(
            {
                "row_no": max_row_no + 1 + monotonically_increasing_id(),
                CHANGE_COLUMN: lit(CREATED),
            }
        )
        job.save(
            FIELDS_TABLE,
            union_all([fields, new_fields]),
            row_key="columnid",
            source_count=backfill.count,
        )
        return backfill.rows


def harvest_attachments(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the table of catalog view attachments, and export it as CSV."""
    with Job("harvest_attachments", spark, input_dir, settings) as job:
        stored = job.save(
            ATTACHMENTS_TABLE,
            harvest.explode_attachments(job["catalog_views"], settings.host),
        )
        job.save_csv("attachment_list", stored)
        return stored


def flatten_catalog_metadata(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten each view's free-form metadata into one row per attribute, with its dotted path."""
    return extract_metadata_attributes(
        Workspace(spark, input_dir, settings)["catalog_views"]
    )


def schema_drift(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fields added, removed or changed on the portal since the last harvest."""
    workspace = Workspace(spark, input_dir, settings)
    current_fields, *_ = _harvest(workspace)
    return harvest.detect_field_drift(workspace[FIELDS_TABLE], current_fields)
