"""Tests for lossless CSV and JSON round trips and manifest-driven loads."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fieldlore.plans.exchange import load_manifest, load_table_snapshots
from fieldlore.sources.files import read_csv, read_json, write_csv, write_json
from tests.support.compare import assert_columns, collect_tuples
from tests.support.odd_portal import SPECIAL_CHARS_TEXT
from tests.support.tables import at

SCHEMA = "text STRING, flag BOOLEAN, time TIMESTAMP"
TEXTS = [
    SPECIAL_CHARS_TEXT,
    "null",
    "#N/A",
    "\\",
    '"',
    "\r",
    "\n",
    " ",
    'a\\"',
    "#comment",
    "x" * 50_000,
]
ROWS = [(text, False, at("2025-01-02T03:04:05.678901")) for text in TEXTS] + [
    (None, None, None)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_csv_round_trip(spark, rows, tmp_path):
    assert write_csv(rows, str(tmp_path / "out")) == len(ROWS)
    assert collect_tuples(
        read_csv(spark, str(tmp_path / "out"), SCHEMA)
    ) == collect_tuples(rows)


@pytest.mark.parametrize("envelope", [None, "records"])
def test_json_round_trip(spark, rows, tmp_path, envelope):
    assert write_json(rows, str(tmp_path / "out"), envelope, records_per_file=3) == len(
        ROWS
    )
    assert collect_tuples(
        read_json(spark, str(tmp_path / "out"), SCHEMA, envelope)
    ) == collect_tuples(rows)


def test_enveloped_json_files_are_valid_documents_and_omit_nulls(rows, tmp_path):
    write_json(rows, str(tmp_path / "out"), "records", records_per_file=3)
    files = [path for path in (tmp_path / "out").glob("part-*") if path.stat().st_size]
    records = [
        record for path in files for record in json.loads(path.read_text())["records"]
    ]
    assert len(files) > 1 and len(records) == len(ROWS) and {} in records


def test_reads_single_line_and_multiline_json_arrays(spark, tmp_path):
    for name, indent in (("one line", None), ("indented", 2)):
        (tmp_path / f"{name}.json").write_text(
            "\n" + json.dumps([{"text": name}] * 2, indent=indent)
        )
    (tmp_path / "none.json").write_text("[\n]")
    texts = collect_tuples(read_json(spark, str(tmp_path), SCHEMA), "text")
    assert texts == [("indented",)] * 2 + [("one line",)] * 2
    assert read_json(spark, str(tmp_path / "indented.json"), SCHEMA).count() == 2


def test_snapshot_load_renames_columns_in_one_pass_and_treats_missing_files_as_empty(
    spark, settings, store, tmp_path
):
    fields = [
        {"row_no": 1, "field_type": "money", "field_render_type": "numeric"},
        {"row_no": 2},
    ]
    (tmp_path / "asset_fields.json").write_text(json.dumps(fields, indent=1))
    report_df = assert_columns(
        load_table_snapshots(spark, str(tmp_path), settings), "load_table_snapshots"
    )
    counts = {row[:2]: row[2:] for row in collect_tuples(report_df)}
    assert counts["asset_fields", "portal_field_type"] == (2, 1, 1, 5)
    assert counts["asset_fields", "field_type"] == (2, 1, 1, 7)
    assert counts["attachments", "datasetid"] == (0, 0, 0, 0) and len(counts) == 28
    assert collect_tuples(store.read("loaded_asset_fields"), "field_type") == [
        ("",),
        ("numeric",),
    ]


def test_missing_json_file_reads_as_empty(spark, tmp_path):
    assert read_json(spark, str(tmp_path / "absent"), SCHEMA).count() == 0


def test_csv_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "in.csv").write_text("flag,text\ntrue,a\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        read_csv(spark, str(tmp_path / "in.csv"), "text STRING, flag STRING").collect()


def _write_manifest(folder, *entries):
    """Write one CSV file per entry and a manifest listing them, and return the manifest path."""
    manifest_lines = ["target,file,row_key"]
    for index, (target, csv_text, key) in enumerate(entries):
        Path(folder, f"{index}.csv").write_text(csv_text)
        manifest_lines.append(f"{target}, {folder}/{index}.csv, {key}")
    Path(folder, "manifest.csv").write_text("\n".join(manifest_lines))
    return f"{folder}/manifest.csv"


def test_load_manifest_replaces_and_upserts(
    spark, empty_dir, settings, store, tmp_path
):
    schema = "id STRING, name STRING"
    for name in ("keyed", "plain"):
        existing_rows = [("a", "old", "kept"), ("b", "old", "kept")]
        store.replace(
            name, spark.createDataFrame(existing_rows, f"{schema}, note STRING")
        )
    csv_text = 'id,name\na,first\nc,"two\nlines"\n,no key\na,last\n'
    manifest = _write_manifest(
        tmp_path, ("keyed", csv_text, "id"), ("plain", csv_text, "")
    )
    schemas = {"keyed": schema, "plain": schema}

    audit_df = load_manifest(
        spark, empty_dir, settings, manifest=manifest, schemas=schemas
    )
    assert collect_tuples(audit_df) == [
        ("keyed", "upsert", 4, 3, 3, "failed"),
        ("plain", "replace", 4, 4, 4, "success"),
    ]
    assert collect_tuples(store.read("keyed")) == [
        ("a", "last", "kept"),
        ("b", "old", "kept"),
        ("c", "two\nlines", None),
    ]
    assert collect_tuples(store.read("keyed_keyless_records")) == [("", "no key")]


def test_unknown_target_aborts_all_loads(spark, empty_dir, settings, store, tmp_path):
    manifest = _write_manifest(
        tmp_path, ("known", "id\na\n", ""), ("unknown", "id\na\n", "")
    )
    with pytest.raises(ValueError, match="unknown"):
        load_manifest(
            spark,
            empty_dir,
            settings,
            manifest=manifest,
            schemas={"known": "id STRING"},
        )
    assert store.version("known") == 0
