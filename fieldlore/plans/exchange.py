"""Jobs that exchange tables with other systems as CSV and JSON files."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from fieldlore.functions.text import is_not_blank
from fieldlore.functions.times import format_day
from fieldlore.operators.audit import classify_load_outcome
from fieldlore.operators.frames import (
    profile_columns,
    fill_blanks,
    count_non_null,
    blanks_to_null,
    union_all,
)
from fieldlore.operators.master import FIELD_COLUMNS
from fieldlore.operators.patches import collapse_patches, upsert
from fieldlore.plans.workspace import Job
from fieldlore.schemas import (
    ATTACHMENTS_TABLE,
    FIELDS_TABLE,
    INPUT_SCHEMAS,
    MASTER_TABLE,
    PATCH_VALUE_COLUMNS,
)
from fieldlore.scratch import write_snapshot
from fieldlore.settings import DEFAULTS, Settings
from fieldlore.sources.files import read_csv, read_json
from fieldlore.sources.tables import TableSpec, load_tables

PATCH_ENVELOPE = "updt_fields"
MANIFEST_SCHEMA = "target STRING, file STRING, row_key STRING"
# A manifest is a small config file with one line per table to load.
MAX_MANIFEST_LINES = 10_000

# Columns to select from each rebuild input, renamed to match the master schema.
REBUILD_SPECS = {
    FIELDS_TABLE: TableSpec(
        ["columnid", *FIELD_COLUMNS, "data_type", "childview"], FIELD_COLUMNS
    ),
    "asset_inventory": TableSpec(
        ["u_id", "data_steward_email", "data_steward_name", "asset_type"],
        {"u_id": "datasetid", "data_steward_email": "data_steward"},
    ),
    "dataset_inventory": TableSpec(
        ["dataset_id", "inventory_id", "department_or_division"],
        {
            "dataset_id": "datasetid",
            "inventory_id": "inventoryid",
            "department_or_division": "department_from_inventory",
        },
    ),
    ATTACHMENTS_TABLE: TableSpec(
        renames={"dataset_id": "datasetid"},
        schema="dataset_id STRING, attachment_url STRING, data_dictionary_attached BOOLEAN",
    ),
    "lookup_lists": TableSpec(),
}


def export_definitions_csv(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export all definitions as ASCII-only CSV, and return the rows read back from the export."""
    with Job("export_definitions_csv", spark, input_dir, settings) as job:
        definitions = job[MASTER_TABLE].select(
            "columnid",
            "datasetid",
            "dataset_name",
            "field_name",
            "field_definition",
            "status",
            format_day("date_last_changed").alias("date_last_changed"),
        )
        export = job.save_csv("definitions", definitions, ascii_only=True)
        return fill_blanks(read_csv(spark, job.store.path(export), definitions.schema))


def export_patches_json(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the queued patches as JSON, and return the rows read back from the export.

    Blank values are omitted, so exported patches can add or update values but never clear them.
    """
    with Job("export_patches_json", spark, input_dir, settings) as job:
        queue = job["master_patches"].select(
            "patch_no", "columnid", *PATCH_VALUE_COLUMNS
        )
        export = job.save_json(
            "queued_patches",
            blanks_to_null(queue.distinct(), ("", " ")),
            envelope=PATCH_ENVELOPE,
        )
        exported = read_json(
            spark, job.store.path(export), queue.schema, PATCH_ENVELOPE
        )
        return exported.withColumn("cell_count", count_non_null(PATCH_VALUE_COLUMNS))


def _read_manifest(
    spark: SparkSession, path: str, schemas: Mapping[str, str], max_lines: int
) -> dict[str, list[Row]]:
    """Return manifest lines grouped by target, validating all of them before any load starts."""
    lines = read_csv(spark, path, MANIFEST_SCHEMA, skip_leading_space=True).take(
        max_lines + 1
    )
    if not 0 < len(lines) <= max_lines:
        raise ValueError(f"a manifest must have 1 to {max_lines} lines")
    lines_by_target: dict[str, list[Row]] = {}
    for line in lines:
        if line.target not in schemas:
            raise ValueError(f"no schema is declared for the target {line.target}")
        lines_by_target.setdefault(line.target, []).append(line)
    return lines_by_target


def _upsert_records(job: Job, target: str, records: DataFrame, key: str) -> None:
    # Each file is read by a single task, so this orders duplicate keys by position in the file.
    line_order = struct(col("_metadata.file_path"), monotonically_increasing_id())
    has_key = is_not_blank(col(key).cast("string"))
    snapshot = write_snapshot(
        fill_blanks(records.withColumn("_line", line_order)), keyed=count_if(has_key)
    )
    patch = collapse_patches(snapshot.rows.where(has_key), key, "_line").drop("_line")
    target_exists = job.is_stored(target) or target in INPUT_SCHEMAS
    merged = upsert(job[target], patch, key) if target_exists else patch
    counts = {
        "source_count": snapshot.count,
        "written_count": snapshot.metrics["keyed"],
    }
    job.together(
        lambda: job.save(target, merged, row_key=key, **counts),
        lambda: job.save(
            f"{target}_keyless_records", snapshot.rows.where(~has_key).drop("_line")
        ),
    )


def _load_files(job: Job, lines: list[Row], schema: str) -> None:
    for target, file, key in lines:
        records = read_csv(job.spark, file, schema)
        if key:
            _upsert_records(job, target, records, key)
        else:
            job.save(target, fill_blanks(records))


def load_manifest(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    manifest: str,
    schemas: Mapping[str, str] = INPUT_SCHEMAS,
    max_lines: int = MAX_MANIFEST_LINES,
) -> DataFrame:
    """Load the CSV files listed in a manifest, and return an audit record for each load.

    The manifest is a CSV file with ``target``, ``file`` and ``row_key`` columns. A target without
    a row key is overwritten. Otherwise the file's columns are upserted, and records with a missing
    key are quarantined. ``schemas`` maps each target to the schema of its files. Targets are
    loaded concurrently; files for the same target are loaded in manifest order.
    """
    with Job("load_manifest", spark, input_dir, settings) as job:
        lines_by_target = _read_manifest(spark, manifest, schemas, max_lines)
        first_versions = {
            target: job.store.version(target) + 1 for target in lines_by_target
        }
        job.together(
            *[
                partial(_load_files, job, lines_by_target[name], schemas[name])
                for name in lines_by_target
            ]
        )
        first_load_no = min(
            job.store.load(*table_version).load_no
            for table_version in first_versions.items()
        )
        loads = job.store.load_log().where(
            (col("load_no") >= first_load_no) & col("target_id").isin(*lines_by_target)
        )
        return loads.select(
            "target_name",
            expr("if(row_key = '', 'replace', 'upsert') AS load_mode"),
            "source_count",
            "written_count",
            "stored_count",
            classify_load_outcome().alias("outcome"),
        )


def load_table_snapshots(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the rebuild inputs from JSON snapshots, and report the completeness of each column.

    Each table in ``REBUILD_SPECS`` is read from ``<name>.json`` in ``input_dir`` and stored as
    ``loaded_<name>``. A missing snapshot produces an empty table and zero counts.
    """
    with Job("load_table_snapshots", spark, input_dir, settings) as job:
        tables = load_tables(spark, input_dir, REBUILD_SPECS, snapshots=True)
        stored = job.together(
            *[partial(job.save, f"loaded_{name}", df) for name, df in tables.items()]
        )
        return union_all(
            profile_columns(df).select(lit(name).alias("input_name"), "*")
            for name, df in zip(tables, stored)
        )
