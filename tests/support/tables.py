"""Helpers for reading, writing and building input tables as lists of dicts."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlore.schemas import INPUT_SCHEMAS

RUN_TIME = datetime(2025, 3, 1, tzinfo=UTC)

# Non-nullable columns per table. The first column is the row key.
NON_NULLABLE_COLUMNS = {
    "catalog_views": ("hit_no", "view_id"),
    "api_documents": ("fetch_no", "endpoint", "requested_id", "fetched_at"),
    "asset_fields": ("row_no",),
    "asset_inventory": ("u_id",),
    "dataset_inventory": ("row_no",),
    "lookup_lists": ("row_no", "list_name"),
    "master_dictionary": ("columnid",),
    "master_patches": ("patch_no", "job_name"),
    "form_responses": ("response_id", "received_at"),
    "downloaded_files": ("download_url", "fetched_at"),
    "agency_fields": ("row_no", "sheet"),
    "load_log": ("load_no", "run_id", "job_name", "target_id"),
    "portal_dictionary": ("columnid",),
}
TABLES_ALLOWING_DUPLICATES = (
    "asset_inventory",
    "master_patches",
    "form_responses",
    "load_log",
)


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def arrow_table(name, rows):
    """Build an Arrow table with the named input schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def read_rows(folder, name):
    """Read an input table as a list of dicts."""
    return arrow_table(
        name, pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ).to_pylist()


def write_tables(folder, **rows):
    """Write all input tables, empty where no rows are given, and return the directory path."""
    assert set(rows) <= set(INPUT_SCHEMAS)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def write_dirty_copy(source_dir, folder):
    """Copy the input tables, randomly injecting every data quality issue that jobs must handle."""
    rng = random.Random(7)

    def make_dirty_rows(name):
        rows = read_rows(source_dir, name)
        key_col = NON_NULLABLE_COLUMNS[name][0]
        nullable_cols = [
            column for column in rows[0] if column not in NON_NULLABLE_COLUMNS[name]
        ]
        dirty_rows = list({row[key_col]: row for row in rows}.values())
        for row in dirty_rows:
            for column in nullable_cols:
                random_value = rng.random()
                if random_value < 0.03:
                    row[column] = None
                elif random_value < 0.04 and isinstance(row[column], str):
                    row[column] = ""
                elif random_value < 0.06:
                    row[column] = rng.choice(dirty_rows)[column]
        if name in TABLES_ALLOWING_DUPLICATES:
            dirty_rows += rng.choices(dirty_rows, k=len(dirty_rows) // 5)
        rng.shuffle(dirty_rows)
        return dirty_rows

    return write_tables(
        folder, **{name: make_dirty_rows(name) for name in INPUT_SCHEMAS}
    )


def write_skewed_copy(source_dir, folder):
    """Copy the input tables, skewing each main key so about a third of the rows share one value."""
    rng = random.Random(11)
    tables = {name: read_rows(source_dir, name) for name in INPUT_SCHEMAS}
    hot_row = next(
        row
        for row in tables["master_dictionary"]
        if ".xlsx" in str(row["attachment_url"])
    )
    hot_values = {
        "master_dictionary": {
            "datasetid": hot_row["datasetid"],
            "field_name": hot_row["field_name"],
            "data_steward": "ana.lee@example.org",
            "department": "Transit Authority",
        },
        "asset_fields": {
            "systemid": hot_row["datasetid"],
            "columnid": hot_row["columnid"],
        },
        "catalog_views": {"view_id": hot_row["datasetid"]},
        "asset_inventory": {"parent_uid": hot_row["datasetid"]},
        "dataset_inventory": {
            "dataset_id": hot_row["datasetid"],
            "inventory_id": "ALL-1",
        },
        "master_patches": {"columnid": hot_row["columnid"]},
        "load_log": {"run_id": 1, "target_id": "busy"},
    }
    for name, values in hot_values.items():
        key_col = NON_NULLABLE_COLUMNS[name][0]
        overrides = {
            row[key_col]: {
                key: value for key, value in values.items() if rng.random() < 1 / 3
            }
            for row in tables[name]
        }
        tables[name] = [row | overrides[row[key_col]] for row in tables[name]]
    return write_tables(folder, **tables)


def with_row_numbers(rows, column="row_no"):
    """Return the rows with a 1-based row number in ``column``."""
    return [row | {column: row_number} for row_number, row in enumerate(rows, 1)]


def make_master_row(columnid, **cells):
    """Build an open, assignable master row, with ``cells`` overriding the defaults."""
    dataset, _, api_name = columnid.partition("_")
    defaults = {
        "columnid": columnid,
        "datasetid": dataset,
        "dataset_name": f"Dataset {dataset}",
        "field_name": api_name,
        "api_key": api_name,
        "field_type": "text",
        "data_steward": "ana.lee@example.org",
        "data_steward_name": "Ana Lee",
        "department": "Parks",
        "global_field": False,
        "do_not_process": False,
        "privateordeleted": False,
        "data_dictionary_attached": False,
    }
    return defaults | cells


def make_harvested_row(columnid, **cells):
    """Build an ``asset_fields`` row without a ``row_no``."""
    dataset, _, api_name = columnid.partition("_")
    defaults = {"systemid": dataset, "field_name": api_name, "field_api_name": api_name}
    return defaults | {"columnid": columnid, "data_type": "tabular"} | cells


def lookup_lists(**lists):
    """Build ``lookup_lists`` rows from each list's ``(key, value, is_primary)`` entries."""
    columns = ("lookup_key", "lookup_value", "is_primary")
    return with_row_numbers(
        {"list_name": name} | dict(zip(columns, entry))
        for name, entries in lists.items()
        for entry in entries
    )
