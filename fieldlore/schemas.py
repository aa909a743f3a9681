"""Explicit schemas for the input tables. The library never uses schema inference."""

MASTER_TABLE = "master_dictionary"
FIELDS_TABLE = "asset_fields"
ATTACHMENTS_TABLE = "attachments"
PUBLIC_TABLE = "public_dictionary"
PROFILES_TABLE = "field_profiles"
UPLOADS_TABLE = "landed_uploads"

INPUT_SCHEMAS = {
    # The latest scan of the catalog, one row per search hit.
    "catalog_views": """
        hit_no BIGINT, view_id STRING, view_name STRING, view_type STRING,
        flags ARRAY<STRING>, child_views ARRAY<STRING>,
        created_at BIGINT, rows_updated_at BIGINT,
        view_last_modified BIGINT, index_updated_at BIGINT,
        view_columns ARRAY<STRUCT<
            id: BIGINT, display_name: STRING, api_name: STRING,
            data_type_name: STRING, render_type_name: STRING, description: STRING>>,
        metadata STRUCT<
            custom_fields: STRING,
            attachments: ARRAY<STRUCT<
                asset_id: STRING, blob_id: STRING, filename: STRING, display_name: STRING>>>
    """,
    # Portal API responses to requests by id, one row per attempt.
    "api_documents": """
        fetch_no BIGINT, endpoint STRING, requested_id STRING, fetched_at TIMESTAMP,
        http_status INT, body STRING
    """,
    # The field table: one row per dataset column, as of the latest load.
    FIELDS_TABLE: """
        row_no BIGINT, columnid STRING, systemid STRING, dataset_name STRING, department STRING,
        field_name STRING, field_type STRING, field_render_type STRING, field_api_name STRING,
        field_description STRING, data_type STRING, childview STRING,
        rowsupdatedat TIMESTAMP, createdat TIMESTAMP
    """,
    # The portal's inventory of assets and their owners.
    "asset_inventory": """
        u_id STRING, asset_name STRING, asset_type STRING,
        data_steward_email STRING, data_steward_name STRING, publishing_department STRING,
        publication_stage STRING, is_public STRING, derived_view STRING, parent_uid STRING,
        creation_date BIGINT, last_update_date_data BIGINT
    """,
    # The dataset inventory, maintained manually by the departments.
    "dataset_inventory": """
        row_no BIGINT, inventory_id STRING, dataset_id STRING, department_or_division STRING,
        dataset_name STRING, layer_name STRING
    """,
    # Small, manually maintained lookups: glossary, department aliases, coordinators, exclusions
    # and types.
    "lookup_lists": """
        row_no BIGINT, list_name STRING, lookup_key STRING, lookup_value STRING, is_primary STRING
    """,
    # The master data dictionary, one row per field.
    MASTER_TABLE: """
        columnid STRING, datasetid STRING, dataset_name STRING, inventoryid STRING,
        field_name STRING, portal_field_type STRING, field_type STRING, api_key STRING,
        field_definition STRING, field_alias STRING,
        global_field BOOLEAN, global_field_definition STRING,
        field_documented BOOLEAN, do_not_process BOOLEAN, privateordeleted BOOLEAN,
        data_steward STRING, data_steward_name STRING,
        department_from_inventory STRING, department_from_catalog STRING, department STRING,
        data_coordinator STRING, attachment_url STRING, data_dictionary_attached BOOLEAN,
        open_data_portal_url STRING, created_date TIMESTAMP, last_updt_dt_data TIMESTAMP,
        field_type_flag STRING, status STRING, date_last_changed TIMESTAMP, nbeid STRING
    """,
    # Pending partial updates to master rows.
    "master_patches": """
        patch_no BIGINT, columnid STRING, job_name STRING, sent_at TIMESTAMP,
        field_definition STRING, field_alias STRING, field_type_flag STRING, status STRING,
        date_last_changed STRING, field_documented BOOLEAN, privateordeleted BOOLEAN, nbeid STRING
    """,
    # Steward submissions from the upload form.
    "form_responses": """
        response_id BIGINT, submitter STRING, submitted_at STRING, received_at TIMESTAMP,
        responses STRING
    """,
    # File contents downloaded from attachment and upload URLs.
    "downloaded_files": "download_url STRING, fetched_at TIMESTAMP, file_bytes BINARY",
    # Agency-provided field list and definitions.
    "agency_fields": """
        row_no BIGINT, sheet STRING, feature_dataset STRING, feature_class STRING,
        source_attribute STRING, destination_attribute STRING, attribute_definition STRING
    """,
    # One record per table write.
    "load_log": """
        load_no BIGINT, run_id BIGINT, job_name STRING, target_name STRING, target_id STRING,
        row_key STRING, finished_at TIMESTAMP,
        source_count BIGINT, written_count BIGINT, stored_count BIGINT
    """,
    # The public dictionary as published on the portal.
    "portal_dictionary": """
        columnid STRING, datasetid STRING, inventoryid STRING, open_data_portal_url STRING,
        department STRING, dataset_name STRING, field_name STRING, field_alias STRING,
        field_type STRING, api_key STRING, field_definition STRING, field_type_flag STRING,
        data_dictionary_attached BOOLEAN, field_documented BOOLEAN, attachment_url STRING
    """,
}

# The master columns that a queued patch may set.
PATCH_VALUE_COLUMNS = (
    "field_definition",
    "field_alias",
    "field_type_flag",
    "status",
    "date_last_changed",
    "field_documented",
    "privateordeleted",
    "nbeid",
)

# Columns A to H of a steward's dataset sheet, mapped to display headers that are also accepted.
SHEET_HEADERS = {
    "columnid": "columnID",
    "dataset_name": "Dataset Name",
    "open_data_portal_url": "Open Data Portal URL",
    "field_name": "Field Name",
    "field_type": "Field Type",
    "field_definition": "Field Definition",
    "field_alias": "Field Alias",
    "field_type_flag": "Field Type Flag",
}
SHEET_COLUMNS = tuple(SHEET_HEADERS)
SUMMARY_SHEET = "Dataset Summary"
