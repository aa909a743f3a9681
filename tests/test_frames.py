"""Tests for generic DataFrame transformations and skew-tolerant joins."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from fieldlore.operators import frames
from fieldlore.operators.joins import lookup_join, tiled_join
from fieldlore.sources.tables import TableSpec, load_tables
from tests.support.compare import collect_tuples, collect_dicts


@pytest.fixture
def table(spark):
    rows = [("a", "x", 1), ("a", None, 2), (None, "", 3), ("b", " ", None)]
    return spark.createDataFrame(rows, "key STRING, text STRING, n INT")


def test_project_ignores_missing_columns(table):
    assert frames.project(table, ["n", "absent", "key"]).columns == ["n", "key"]
    assert frames.project(table, drop=["text", "absent"]).columns == ["key", "n"]


def test_rename_can_swap_column_names(table):
    assert frames.rename(table, {"key": "text", "text": "key"}).columns == [
        "text",
        "key",
        "n",
    ]


def test_conform_to_schema_adds_missing_columns_and_fills_null_strings(table):
    conformed_df = frames.conform_to_schema(
        table.where("n = 2"), "text STRING, note STRING, flag BOOLEAN"
    )
    assert collect_dicts(conformed_df) == [{"text": "", "note": "", "flag": None}]


def test_negated_filter_keeps_nulls(table):
    assert collect_tuples(
        frames.filter_values(table, "key", ["a"], negate=True), "key"
    ) == [(None,), ("b",)]


def test_converts_blanks_and_nan_to_null(spark):
    df = spark.createDataFrame(
        [(" ", float("nan")), ("  ", 0.0)], "text STRING, n DOUBLE"
    )
    assert collect_tuples(frames.blanks_to_null(df, ("", " "))) == [
        (None, None),
        ("  ", 0.0),
    ]


def test_counts_non_null_values_per_row(table):
    assert collect_tuples(table.where(frames.count_non_null(table.columns) >= 3)) == [
        ("a", "x", 1)
    ]


def test_profile_counts_populated_values_per_column(spark):
    df = spark.createDataFrame(
        [("é😀", 10), ("é😀", 10), (" ", 0), ("", None)], "a STRING, n INT"
    )
    assert collect_tuples(frames.profile_columns(df)) == [
        ("a", 4, 3, 2, 5),
        ("n", 4, 3, 2, 0),
    ]
    assert collect_tuples(frames.profile_columns(df.limit(0))) == [
        ("a", 0, 0, 0, 0),
        ("n", 0, 0, 0, 0),
    ]


def test_flatten_structs_uses_dotted_names_and_preserves_arrays(spark):
    nested_df = spark.createDataFrame(
        [(((1,), [2]),)], "a STRUCT<b: STRUCT<c: INT>, d: ARRAY<INT>>"
    )
    assert collect_dicts(frames.flatten_structs(nested_df)) == [
        {"a.b.c": 1, "a.d": [2]}
    ]


def test_counts_exclude_null_keys_and_include_empty_tables(table):
    assert collect_tuples(frames.count_by(table, ["key"])) == [("a", 2), ("b", 1)]
    counts_df = frames.count_table_rows({"all": table, "none": table.where("false")})
    assert collect_tuples(counts_df) == [("all", 4), ("none", 0)]


def test_get_latest_per_key_preserves_nulls_in_latest_row(table):
    assert collect_tuples(
        frames.get_latest_per_key(table.where("key = 'a'"), ["key"], "n")
    ) == [("a", None, 2)]


def test_repeat_rows_across_chunk_boundaries(spark):
    counts_df = spark.createDataFrame(
        [("a", 7), ("b", 0), ("c", 3)], "key STRING, times BIGINT"
    )
    assert (
        collect_tuples(frames.repeat_rows(counts_df, "times", chunk=3))
        == [("a",)] * 7 + [("c",)] * 3
    )


def test_load_tables_applies_table_specs(spark, odd_dir):
    spec = TableSpec(["systemid", "childview"], {"systemid": "datasetid"})
    loaded_df = load_tables(spark, odd_dir, {"asset_fields": spec})["asset_fields"]
    assert collect_dicts(loaded_df.where("datasetid = ''")) == [
        {"datasetid": "", "childview": ""}
    ]


def test_lookup_join_allows_aqe_skew_join_optimization(spark, session_conf):
    session_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(skewed_df, frames.count_by(skewed_df, ["key"]), "key")
    assert sum(row["count"] for row in joined_df.collect()) == 10_000 * 10_000 + 20_000
    assert re.search(
        r"Join\(skew=true\)", joined_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("tile_pairs", [10, 10**6])
def test_tiled_join_matches_inner_join(spark, tile_pairs):
    left_df = spark.range(60).selectExpr(
        "id % 50 AS a", "if(id < 40, 0, nullif(id % 4, 3)) AS key"
    )
    right_df = spark.range(50).selectExpr(
        "id AS b", "if(id < 30, 1, nullif(id % 4, 3)) AS key"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_pairs)
    assert collect_tuples(joined_df, "key", "a", "b") == collect_tuples(
        left_df.join(right_df, "key"), "key", "a", "b"
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(600).withColumn("key", lit(0))
    joined_df = tiled_join(
        df, df.withColumnRenamed("id", "other"), ["key"], tile_pairs=1_000
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 600 * 600
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
