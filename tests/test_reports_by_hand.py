"""Test reports on small inputs against manually calculated results."""

from fieldlore.plans import crosswalk, harvest, quality, reuse
from tests.support.compare import collect_tuples
from tests.support.odd_portal import view
from tests.support.tables import (
    make_master_row,
    make_harvested_row,
    lookup_lists,
    with_row_numbers,
)

ANA, BO = "ana.lee@example.org", "bo@example.org"


def test_crosswalk_maps_agency_fields_and_computes_coverage(spark, make_input):
    def make_agency_row(
        sheet, source, destination=None, definition=None, layer="TRA.Stops "
    ):
        attributes = {"source_attribute": source, "destination_attribute": destination}
        return {
            "sheet": sheet,
            "feature_class": layer,
            "attribute_definition": definition,
        } | attributes

    input_dir = make_input(
        agency_fields=with_row_numbers(
            [
                make_agency_row("field_list", "ID", " Stop", "Its number."),
                make_agency_row("field_list", "roof", "shelter"),
                make_agency_row("field_list", "bare", "bench"),
                make_agency_row("field_list", "lost", "nowhere", "Not on the portal."),
                make_agency_row("field_list", "secret", "Do Not Publish", "Hidden."),
                make_agency_row(
                    "field_list", "id", "stop", "Of an untracked layer.", "tra.other"
                ),
                *[
                    make_agency_row("field_defs", source)
                    for source in ("id ", "Id", "roof")
                ],
            ]
        ),
        dataset_inventory=with_row_numbers(
            [{"dataset_id": "s", "layer_name": " STOPS"}] * 2
        ),
        master_dictionary=[
            *[
                make_master_row(f"s_{name}", department="Transit Authority")
                for name in ("stop", "shelter", "bench")
            ],
            make_master_row("s_nowhere"),
        ],
    )
    mapped_df = crosswalk.crosswalk_definitions(spark, input_dir)
    assert collect_tuples(mapped_df, "columnid", "field_definition") == [
        ("s_shelter", ""),
        *[("s_stop", "Its number.")] * 2,
    ]
    assert collect_tuples(crosswalk.crosswalk_coverage(spark, input_dir)) == [
        (False, "tra.stops", 5, 4, 3, 3, 2),
        (True, "", 5, 4, 3, 3, 2),
    ]


def test_schema_drift_compares_against_previous_load(spark, make_input):
    previous_rows = [
        make_harvested_row("t_same", field_name="an older name"),
        make_harvested_row("t_same"),
        make_harvested_row("t_renamed", field_name="before", field_type="number"),
        make_harvested_row("t_height"),
        make_harvested_row("t_gone"),
    ]
    input_dir = make_input(
        asset_fields=with_row_numbers(previous_rows),
        catalog_views=with_row_numbers(
            [view("t", "same", "renamed", "height", "new")], "hit_no"
        ),
    )
    assert collect_tuples(harvest.schema_drift(spark, input_dir)) == [
        ("t_gone", "t", "removed", "gone", None, "", None, False),
        ("t_height", "t", "changed", "height", "height", "", "", True),
        ("t_new", "t", "added", None, "new", None, "", False),
        ("t_renamed", "t", "changed", "before", "renamed", "number", "", False),
    ]


def test_suggests_most_common_reviewed_definition_from_other_datasets(
    spark, make_input
):
    def make_candidate_row(column_id, definition, **overrides):
        return make_master_row(
            column_id,
            **{"field_name": " AGE", "status": "Complete"} | overrides,
            field_definition=definition,
        )

    rows = [
        make_master_row("a_age"),
        make_master_row("z_age"),
        make_candidate_row("a_own", "Years."),
        make_candidate_row("b_1", "Years."),
        make_candidate_row("c_1", "In years."),
        make_candidate_row("d_blank", " "),
        make_candidate_row("d_private", "Days.", privateordeleted=True),
        make_candidate_row("d_typed", "Days.", field_type="numeric"),
        make_candidate_row("d_unreviewed", "Days.", status="Entered on Portal"),
    ]
    assert collect_tuples(
        reuse.suggest_definitions(spark, make_input(master_dictionary=rows))
    ) == [
        ("a_age", "In years.", 1, 2),
        ("z_age", "Years.", 2, 3),
    ]


def test_reports_glossary_usage_and_candidate_terms(spark, make_input):
    rows = [
        *[
            make_master_row(key)
            for key in ("a_zip", "b_ZIP ", "c_Zip", "a_kind", "b_kind", "c_kind")
        ],
        make_master_row("b_zip", field_type="numeric", department="Roads"),
        make_master_row("c_zip", privateordeleted=True),
        make_master_row("a_Owner", field_type="numeric", field_definition="Who."),
        make_master_row("a_owner ", field_type=None, field_definition="Who."),
        make_master_row("b_owner", field_definition="who."),
        make_master_row("c_owner", field_type="", department="Roads"),
    ]
    glossary = lookup_lists(
        global_fields=[("zip", "Unused"), ("zip", "Postal Code"), ("zip", "Undefined")],
        global_field_defs=[("Postal Code", "A code."), ("Unused", None)],
    )
    input_dir = make_input(master_dictionary=rows, lookup_lists=glossary)
    assert collect_tuples(reuse.glossary_usage(spark, input_dir)) == [
        ("Postal Code", 2, 2, 2, 2),
        ("Unused", 0, 0, 0, 0),
    ]
    assert collect_tuples(reuse.glossary_candidates(spark, input_dir)) == [
        ("owner", 4, 3, 2, 2, "numeric")
    ]


def test_documentation_coverage_counts_each_field_in_first_matching_category(
    spark, make_input
):
    rows = [
        make_master_row("a_global", global_field=True, field_definition="Too."),
        make_master_row(
            "a_defined", field_definition=" ", data_dictionary_attached=True
        ),
        make_master_row("b_attached", data_dictionary_attached=True, data_steward=BO),
        make_master_row(
            "b_bare",
            field_documented=True,
            department="",
            department_from_catalog="roads",
        ),
        make_master_row("c_private", privateordeleted=None),
    ]
    assert collect_tuples(
        quality.documentation_coverage(spark, make_input(master_dictionary=rows))
    ) == [
        ("all", "", "", 2, 4, 1, 1, 1, 1, 0.75),
        ("department", "Parks", "", 2, 3, 1, 1, 1, 0, 1.0),
        ("department", "roads", "", 1, 1, 0, 0, 0, 1, 0.0),
        ("steward", "Parks", ANA, 1, 2, 1, 1, 0, 0, 1.0),
        ("steward", "Parks", BO, 1, 1, 0, 0, 1, 0, 1.0),
        ("steward", "roads", ANA, 1, 1, 0, 0, 0, 1, 0.0),
    ]
