"""Tests for classifying agency fields with no master dictionary match, using hand-built cases."""

from fieldlore.plans.crosswalk import crosswalk_gaps
from tests.support.compare import collect_tuples
from tests.support.tables import make_master_row, with_row_numbers


def make_field_list_row(layer, name):
    return {
        "sheet": "field_list",
        "feature_class": f"GIS.{layer}",
        "destination_attribute": name,
    }


def test_gap_reason_reports_first_failed_lookup(spark, make_input):
    layers = [("Trees ", "trees"), ("trees", None), ("ponds", ""), ("roads", "roads")]
    input_dir = make_input(
        master_dictionary=[
            make_master_row("trees_height"),
            make_master_row("roads_width", department="Works"),
        ],
        dataset_inventory=with_row_numbers(
            {"layer_name": layer, "dataset_id": dataset} for layer, dataset in layers
        ),
        agency_fields=with_row_numbers(
            [
                make_field_list_row("trees", " Height"),
                make_field_list_row("trees", "Do Not Publish"),
                make_field_list_row("trees", "Girth"),
                make_field_list_row("trees", None),
                make_field_list_row("roads", "Width"),
                make_field_list_row("ponds", "Depth"),
                make_field_list_row("signs", "Text"),
            ]
        ),
    )
    gaps_df = crosswalk_gaps(spark, input_dir, department="Parks", class_prefix="gis.")
    assert collect_tuples(gaps_df, "row_no", "field_name", "reason") == [
        (3, "girth", "unknown_field"),
        (4, "", "unknown_field"),
        (5, "width", "dataset_without_fields"),
        (6, "depth", "layer_without_dataset"),
        (7, "text", "untracked_layer"),
    ]
