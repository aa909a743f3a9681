"""Helpers for comparing DataFrames with expected rows and running SQL over an input folder."""

import csv
import json
import tomllib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from fieldlore.schemas import INPUT_SCHEMAS


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df, key="columnid"):
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = [tuple(row[name] for name in columns or row) for row in collect_dicts(df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 8)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def assert_same_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows in any order, comparing only its columns."""

    def to_multiset(rows):
        return Counter(
            tuple(_normalize_value(row[name]) for name in df.columns) for row in rows
        )

    actual_counts = to_multiset(collect_dicts(df))
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert actual_counts == expected_counts, (
        f"{df.columns}\n{len(extra)} extra, such as {extra[:2]}"
        f"\n{len(missing)} missing, such as {missing[:2]}"
    )


def assert_columns(df, job):
    """The DataFrame has the names, order and types that ``result_columns.toml`` gives the job."""
    expected_schema = tomllib.loads(
        Path(__file__).with_name("result_columns.toml").read_text()
    )[job]
    assert df.dtypes == [tuple(column.split()) for column in expected_schema.split(",")]
    return df


def run_sql(folder, sql, **overrides):
    """Run DuckDB SQL over an input folder, optionally overriding inputs with Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            if name in overrides:
                connection.register(name, overrides[name])
            else:
                connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, folder, sql):
    """Assert that ``df`` has the same columns and rows as the SQL result."""
    expected = run_sql(folder, sql)
    assert sorted(df.columns) == sorted(expected.column_names)
    assert_same_rows(df, expected.to_pylist())


def read_csv_export(store, name):
    """Read the records of a CSV export with the standard library's ``csv`` module."""
    records = []
    for path in sorted(Path(store.path(store.load(name))).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_json_export(store, name):
    """Read the records of a JSON Lines export."""
    paths = sorted(Path(store.path(store.load(name))).glob("part-*"))
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


def failure_notices(store):
    """Read the notices that failed jobs wrote to the output folder."""
    paths = Path(store.root, "failure_notices").glob("*.json")
    return [json.loads(path.read_text()) for path in paths]
