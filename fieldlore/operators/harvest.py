"""Flatten the portal's nested catalog into one row per field and one per attachment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    expr,
    get,
    inline,
    isnull,
    max_by,
    posexplode,
    struct,
    translate,
    try_variant_get,
    when,
    zeroifnull,
)

from fieldlore.functions import portal
from fieldlore.functions.documents import parse_json_object
from fieldlore.functions.rules import DATASET_VIEW_TYPES
from fieldlore.functions.text import first_non_blank, is_not_blank, null_to_empty
from fieldlore.functions.times import epoch_to_timestamp
from fieldlore.operators.frames import (
    distinct_keys,
    fill_blanks,
    get_latest_per_key,
    union_all,
)
from fieldlore.operators.joins import lookup_join

# Maps a view's timestamp columns from their catalog names to their field table names.
VIEW_TIMESTAMP_COLUMNS = {
    "created_at": "createdat",
    "rows_updated_at": "rowsupdatedat",
    "view_last_modified": "viewlastmodified",
    "index_updated_at": "indexupdatedat",
}

# The schema of a view in the portal's JSON, and the same schema with the catalog table's names.
PORTAL_COLUMNS_SCHEMA = """ARRAY<STRUCT<
    id: BIGINT, name: STRING, fieldName: STRING,
    dataTypeName: STRING, renderTypeName: STRING, description: STRING>>"""
VIEW_DOCUMENT_SCHEMA = f"""STRUCT<
    name: STRING, createdAt: BIGINT, rowsUpdatedAt: BIGINT,
    viewLastModified: BIGINT, indexUpdatedAt: BIGINT, columns: {PORTAL_COLUMNS_SCHEMA}>"""
_VIEW_DETAIL_SCHEMA = """STRUCT<
    view_name: STRING, created_at: BIGINT, rows_updated_at: BIGINT,
    view_last_modified: BIGINT, index_updated_at: BIGINT,
    view_columns: ARRAY<STRUCT<
        id: BIGINT, display_name: STRING, api_name: STRING,
        data_type_name: STRING, render_type_name: STRING, description: STRING>>>"""


def get_latest_hits(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``view_id`` and the given columns from the latest hit for each view."""
    hits = catalog.select("view_id", "hit_no", *columns)
    return get_latest_per_key(hits, ["view_id"], "hit_no")


def get_latest_views(
    catalog: DataFrame, with_columns: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each view's latest hit with the columns needed for the field table, plus ``carry``.

    Geo views get their name, timestamps and columns from a layer, so they do not need
    ``with_columns``.
    """
    return get_latest_hits(
        catalog,
        "view_type",
        "flags",
        get("child_views", 0).alias("childview"),
        portal.publishing_department("metadata.custom_fields").alias("department"),
        *(
            ["view_name", *VIEW_TIMESTAMP_COLUMNS, "view_columns"]
            if with_columns
            else []
        ),
        *carry,
    )


def summarize_view_hits(hits: DataFrame) -> DataFrame:
    """Return one row per scanned view with its hit count and its latest hit's page and size."""
    latest_hit = expr("""max_by(struct(
            page_no, view_name, view_type,
            coalesce(array_size(view_columns), 0) AS column_count,
            coalesce(array_size(metadata.attachments), 0) AS attachment_count
        ), hit_no) AS last""")
    summary = (
        hits.groupBy("view_id")
        .agg(latest_hit, expr("count(1) AS times_seen"))
        .select("*", "last.*")
    )
    detail_columns = ("view_name", "view_type", "column_count", "attachment_count")
    return summary.select("view_id", "page_no", "times_seen", *detail_columns)


def filter_views(
    views: DataFrame, view_types: Sequence[str] = DATASET_VIEW_TYPES
) -> DataFrame:
    """Keep dataset views of the given types. Charts and other derived views have null flags."""
    return views.where(col("flags").isNotNull() & col("view_type").isin(*view_types))


def explode_columns(views: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one field row per column with an API name; ``row_no`` is its index in the view."""
    columns = views.select("*", posexplode("view_columns").alias("place", "column"))
    fields = columns.where(is_not_blank("column.api_name")).select(
        portal.column_id("view_id", "column.api_name").alias("columnid"),
        expr("column.id AS internalcolumnid"),
        expr("view_id AS systemid"),
        expr("view_type AS data_type"),
        expr("view_name AS dataset_name"),
        *[
            epoch_to_timestamp(source).alias(target)
            for source, target in VIEW_TIMESTAMP_COLUMNS.items()
        ],
        "childview",
        "department",
        expr("column.display_name AS field_name"),
        expr("column.data_type_name AS field_type"),
        portal.type_label("column.render_type_name").alias("field_render_type"),
        expr("column.description AS field_description"),
        expr("column.api_name AS field_api_name"),
        expr("bigint(place) AS row_no"),
        *carry,
    )
    return fill_blanks(fields)


def extract_tabular_fields(views: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Extract the fields of tabular datasets from the output of ``get_latest_views``."""
    return explode_columns(filter_views(views, ["tabular"]), carry)


def find_views_with_fields(views: DataFrame) -> DataFrame:
    """Return the ``systemid`` of each view for which ``explode_columns`` produces a row."""
    views_with_fields = views.where(array_max("view_columns.api_name") != "")
    return views_with_fields.selectExpr("view_id AS systemid")


def parse_view_details(documents: DataFrame) -> DataFrame:
    """Parse ``requested_id, body`` pairs into view details.

    A body that is not a single valid JSON object is flagged ``malformed`` and retained, with null
    detail columns.
    """
    detail = try_variant_get("document", "$", VIEW_DOCUMENT_SCHEMA).cast(
        _VIEW_DETAIL_SCHEMA
    )
    return documents.withColumn("document", parse_json_object("body")).select(
        "requested_id",
        expr("document IS NULL AS malformed"),
        expr("if(document IS NULL, body, NULL) AS body"),
        inline(array(detail)),
    )


def malformed_documents(details: DataFrame) -> DataFrame:
    """Return ``requested_id`` and ``body`` for rows that ``parse_view_details`` could not parse."""
    return details.where("malformed").select("requested_id", "body")


def build_child_view_requests(views: DataFrame) -> DataFrame:
    """Return the geo views, with ``requested_id`` set to the layer that holds their columns."""
    return filter_views(views, ["geo"]).selectExpr(
        "view_id", "view_type", "department", "childview", "childview AS requested_id"
    )


def join_layer_details(views: DataFrame, details: DataFrame) -> DataFrame:
    """Join geo views to the columns, name and timestamps of their first layer."""
    return lookup_join(
        build_child_view_requests(views), details, "requested_id", "inner"
    )


def expand_geo_columns(views: DataFrame, details: DataFrame) -> DataFrame:
    """Extract fields from each geo view's first layer, using the parent's id and department."""
    return explode_columns(join_layer_details(views, details))


def find_geo_views_without_columns(views: DataFrame, details: DataFrame) -> DataFrame:
    """Return the geo views that have no usable layer document, with the ``reason``."""
    responses = details.selectExpr(
        "requested_id", "malformed", "array_size(view_columns) AS columns"
    )
    reason = (
        when(isnull("childview"), "no child view")
        .when(isnull("malformed"), "no document")
        .when(col("malformed"), "malformed document")
        .when(zeroifnull("columns") == 0, "no columns")
    )
    joined = lookup_join(build_child_view_requests(views), responses, "requested_id")
    return joined.select("view_id", "childview", reason.alias("reason")).dropna(
        subset="reason"
    )


def get_published_datasets(assets: DataFrame) -> DataFrame:
    """Return the distinct public, published, non-derived datasets with a known department."""
    published = assets.where(
        "asset_type = 'dataset' AND publication_stage = 'published' AND is_public = 'true'"
        " AND derived_view = 'false' AND publishing_department != 'other'"
    )
    return published.select(
        expr("u_id AS systemid"),
        null_to_empty("asset_name").alias("dataset_name"),
        expr("publishing_department AS department"),
        epoch_to_timestamp("creation_date", "ms").alias("createdat"),
        epoch_to_timestamp("last_update_date_data", "ms").alias("rowsupdatedat"),
    ).distinct()


def missing_datasets(published: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the published datasets that have no row in ``fields``."""
    return published.join(distinct_keys(fields, "systemid"), "systemid", "left_anti")


def build_backfill_requests(missing_datasets: DataFrame) -> DataFrame:
    """Convert missing datasets to tabular views whose columns still need to be fetched."""
    return missing_datasets.selectExpr(
        "systemid AS requested_id",
        "systemid AS view_id",
        "dataset_name AS view_name",
        "'tabular' AS view_type",
        "'' AS childview",
        "department",
        "unix_seconds(createdat) AS created_at",
        "unix_seconds(rowsupdatedat) AS rows_updated_at",
        "bigint(NULL) AS view_last_modified",
        "bigint(NULL) AS index_updated_at",
    )


def backfill_fields(missing_datasets: DataFrame, details: DataFrame) -> DataFrame:
    """Build field rows for missing datasets from ``details``, keeping the last per API name."""
    columns = details.select("requested_id", "view_columns")
    fields = explode_columns(
        build_backfill_requests(missing_datasets).join(columns, "requested_id")
    )
    return get_latest_per_key(fields, ["systemid", "field_api_name"], "row_no").select(
        *fields.columns
    )


def combine_fields(*field_tables: DataFrame) -> DataFrame:
    """Union field tables and drop rows without an API name. Duplicates are kept."""
    return union_all(field_tables).where(is_not_blank("field_api_name"))


def explode_attachments(catalog: DataFrame, host: str) -> DataFrame:
    """Return one row per attachment with its download URL, for views of any type."""
    return explode_view_attachments(
        get_latest_hits(catalog, "view_name", "metadata.attachments"), host
    )


def explode_view_attachments(views: DataFrame, host: str) -> DataFrame:
    """Explode the ``attachments`` of views that are already deduplicated to their latest hit."""
    files = views.select(
        "view_id", "view_name", posexplode("attachments").alias("place", "file")
    )
    file_id = first_non_blank("file.asset_id", "file.blob_id")
    file_name = translate(null_to_empty("file.filename"), "\\", "|")
    url = portal.attachment_url(
        host, "view_id", file_id, null_to_empty("file.display_name")
    )
    return files.where("file IS NOT NULL").select(
        expr("view_id AS dataset_id"),
        expr("place + 1 AS attachment_no"),
        file_id.alias("attachment_id"),
        file_name.alias("attachment_name"),
        url.alias("attachment_url"),
        null_to_empty("view_name").alias("dataset_name"),
        portal.dataset_url(host, "view_id").alias("dataset_url"),
        portal.is_dictionary_name(file_name).alias("data_dictionary_attached"),
    )


def detect_field_drift(old_fields: DataFrame, new_fields: DataFrame) -> DataFrame:
    """Return the fields that were added, removed or changed between two field tables."""

    def get_latest_attributes(fields: DataFrame, alias: str) -> DataFrame:
        attributes = ("systemid", "field_name", "field_type", "field_description")
        valid_fields = fill_blanks(
            fields.where(is_not_blank("columnid")), "columnid", "row_no", *attributes
        )
        return valid_fields.groupBy("columnid").agg(
            max_by(struct(*attributes), "row_no").alias(alias)
        )

    joined = get_latest_attributes(old_fields, "was").join(
        get_latest_attributes(new_fields, "now"), "columnid", "full"
    )
    return joined.selectExpr(
        "columnid",
        "coalesce(now.systemid, was.systemid) AS systemid",
        "CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change_kind",
        "was.field_name AS old_name",
        "now.field_name AS new_name",
        "was.field_type AS old_type",
        "now.field_type AS new_type",
        "coalesce(was.field_description != now.field_description, false) AS description_changed",
    ).where(
        "NOT (old_name <=> new_name AND old_type <=> new_type) OR description_changed"
    )
