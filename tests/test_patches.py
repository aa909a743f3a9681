"""Sparse patches update only the columns for which they supply non-null values."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldlore.operators import joins, patches
from fieldlore.plans.patches import apply_patches
from fieldlore.schemas import MASTER_TABLE
from fieldlore.sources.tables import read_table
from tests.support.compare import collect_by_key, collect_tuples
from tests.support.tables import at

KEYS = st.sampled_from("abcde")
CELL_VALUES = st.tuples(
    st.sampled_from([None, "", " ", "x"]), st.sampled_from([None, True, False])
)
SCHEMA = "columnid STRING, text STRING, flag BOOLEAN"


@given(
    st.dictionaries(KEYS, CELL_VALUES, min_size=2),
    st.lists(st.tuples(KEYS, CELL_VALUES), min_size=8),
)
def test_upsert_matches_sequential_updates_and_is_idempotent(
    spark, initial_rows, updates
):
    expected = dict(initial_rows)
    for key, new_values in updates:
        old_values = expected.get(key, (None, None))
        expected[key] = tuple(
            old if new is None else new for old, new in zip(old_values, new_values)
        )

    target = spark.createDataFrame(
        [(key, *row) for key, row in initial_rows.items()], SCHEMA
    )
    patch_rows = [(key, *row, patch_no) for patch_no, (key, row) in enumerate(updates)]
    raw_patches = spark.createDataFrame(
        patch_rows[::-1] + patch_rows[:2], f"{SCHEMA}, patch_no INT"
    )
    patch = patches.collapse_patches(raw_patches, "columnid", "patch_no").drop(
        "patch_no"
    )
    merged = patches.upsert(target, patch)
    assert collect_tuples(merged) == [(key, *expected[key]) for key in sorted(expected)]
    assert collect_tuples(patches.upsert(merged, patch)) == collect_tuples(merged)


def test_string_patch_sets_preserves_or_clears_timestamp(spark):
    old_timestamp = at("2024-01-01T00:00:00")
    target = spark.createDataFrame(
        [(key, old_timestamp) for key in "abc"], "columnid STRING, at TIMESTAMP"
    )
    patch_rows = [("a", "02/03/2025"), ("b", None), ("c", ""), ("new", "")]
    patch = spark.createDataFrame(patch_rows, "columnid STRING, at STRING")
    assert collect_tuples(patches.upsert(target, patch, insert=False)) == [
        ("a", at("2025-02-03T00:00:00")),
        ("b", old_timestamp),
        ("c", None),
    ]


def test_upsert_rejects_unknown_columns(spark):
    target = spark.createDataFrame([], SCHEMA)
    with pytest.raises(ValueError, match="typo"):
        patches.upsert(target, target.withColumnRenamed("text", "typo"))


def test_diff_rows_excludes_unchanged_rows(spark):
    unchanged_row = ("same", None, None)
    old = spark.createDataFrame(
        [unchanged_row, ("b", "x", True), ("gone", "", None)], SCHEMA
    )
    new = spark.createDataFrame(
        [unchanged_row, ("b", "x", None), ("new", "", None)], SCHEMA
    )
    diff = patches.diff_rows(old, new, "columnid", gone="gone")
    assert collect_tuples(diff, "columnid", "gone") == [
        ("b", False),
        ("gone", True),
        ("new", False),
    ]


def test_apply_patches_stores_all_columns_and_quarantines_keyless_patches(
    spark, odd_dir, settings, store
):
    first_result = collect_by_key(apply_patches(spark, odd_dir, settings))
    assert len(store.read(MASTER_TABLE).columns) == 30
    assert collect_tuples(store.read("keyless_patches"), "patch_no") == [(9,), (10,)]
    assert (
        store.load(MASTER_TABLE).source_count,
        store.load(MASTER_TABLE).written_count,
    ) == (12, 9)

    assert first_result["new_field"]["inserted"]
    first_result["new_field"]["inserted"] = False
    assert collect_by_key(apply_patches(spark, odd_dir, settings)) == first_result


@pytest.mark.parametrize(
    ("filter_words", "most_joined"), [(1 << 20, 13_000), (8, 60_000)]
)
def test_large_delete_prefilters_rows_before_join(
    spark, monkeypatch, filter_words, most_joined
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", filter_words)
    target = spark.range(60_000).selectExpr("id", "string(nullif(id, 5)) AS columnid")
    keys = target.where("id % 5 = 0").select("columnid")
    join_input_counts = []

    def count_and_delete(df):
        join_input_counts.append(df.count())
        return patches.delete_keys(df, keys)

    remaining = patches.transform_matching_rows(target, keys, 12_000, count_and_delete)
    assert (
        remaining.columns == target.columns
        and 12_000 <= sum(join_input_counts) <= most_joined
    )
    assert sorted(row.id for row in remaining.collect()) == [
        n for n in range(60_000) if n % 5 or n == 5
    ]
