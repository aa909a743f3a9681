"""Test the rules for building and updating the master table against hand-computed results."""

import dataclasses

import pytest

from fieldlore.plans import harvest, master, previews
from fieldlore.plans.attachments import reconcile_attachments
from fieldlore.plans.submissions import ingest_submissions
from fieldlore.schemas import (
    ATTACHMENTS_TABLE,
    FIELDS_TABLE,
    MASTER_TABLE,
    PROFILES_TABLE,
    PUBLIC_TABLE,
)
from fieldlore.sources.store import EmptyTableError, TableStore
from tests.support import odd_portal
from tests.support.books import make_dictionary_workbook, make_upload_workbook
from tests.support.compare import (
    collect_by_key,
    collect_tuples,
    read_json_export,
    failure_notices,
)
from tests.support.odd_portal import (
    NOON,
    make_master_row_with_attachment,
    downloads,
    make_response,
    upload_url,
    view,
)
from tests.support.tables import (
    make_master_row,
    make_harvested_row,
    lookup_lists,
    with_row_numbers,
)

STATUSES = {
    "none": None,
    "review": "For Review by Steward",
    "stray": "complete",
    "portal": "Entered on Portal",
    "steward": "Submitted by Steward",
    "coordinator": "Submitted by Coordinator",
    "skip": "Do Not Process",
    "complete": "Complete",
}


@pytest.mark.parametrize(
    ("job", "submitted_at", "blocked", "new_status"),
    [
        (
            master.sync_portal_definitions,
            None,
            "steward coordinator complete",
            "portal",
        ),
        (reconcile_attachments, None, "complete", "complete"),
        (ingest_submissions, "12:01:00", "skip complete", "steward"),
        (
            ingest_submissions,
            "12:00:59",
            "steward coordinator skip complete",
            "steward",
        ),
    ],
)
def test_each_source_skips_its_protected_statuses(
    spark, make_input, job, submitted_at, blocked, new_status
):
    url = odd_portal.TREES_URL
    keys = [f"d_{name}" for name in STATUSES]
    upload = make_upload_workbook(
        *[{"columnid": key, "field_definition": "new"} for key in keys]
    )
    input_dir = make_input(
        master_dictionary=[
            make_master_row_with_attachment(
                key, url, status=status, field_definition="old", date_last_changed=NOON
            )
            for key, status in zip(keys, STATUSES.values())
        ],
        asset_fields=with_row_numbers(
            make_harvested_row(key, field_description="new") for key in keys
        ),
        form_responses=[make_response(1, f"2025-01-15T{submitted_at}", "f")],
        downloaded_files=downloads(
            {
                url: make_dictionary_workbook(*[(name, "new") for name in STATUSES]),
                upload_url("f"): upload,
            }
        ),
    )
    actual = collect_by_key(job(spark, input_dir))
    for name, status in STATUSES.items():
        expected = (
            ("old", status)
            if name in blocked.split()
            else ("new", STATUSES[new_status])
        )
        assert (
            actual[f"d_{name}"]["field_definition"],
            actual[f"d_{name}"]["status"],
        ) == expected


def test_dataset_ownership_selects_dictionary_attachment(spark, make_input):
    extensions = {
        "a": ["pdf"],
        "b": ["xlsx", "pdf"],
        "c": ["pdf", "docx"],
        "d": ["xlsx", "xlsx"],
    }
    hits = [
        view(key, files=[f"datadict.{ext}" for ext in exts])
        for key, exts in extensions.items()
    ]
    input_dir = make_input(
        catalog_views=with_row_numbers(hits, "hit_no"),
        asset_fields=with_row_numbers(
            make_harvested_row(f"{key}_x") for key in extensions
        ),
    )
    assert dict(
        collect_tuples(
            master.dataset_ownership(spark, input_dir), "datasetid", "attachment_url"
        )
    ) == {
        "a": odd_portal.file_url("a", "f0", "datadict.pdf"),
        "b": odd_portal.file_url("b", "f0", "datadict.xlsx"),
        "c": "",
        "d": odd_portal.file_url("d", "f1", "datadict.xlsx"),
    }


def test_rebuild_preserves_curated_text_and_is_idempotent(
    spark, make_input, settings, store
):
    curated = {
        "field_definition": "Curated",
        "field_alias": "Alias",
        "status": "Complete",
    }
    input_dir = make_input(
        master_dictionary=[
            make_master_row("d_ZIP", global_field_definition="Outdated", **curated)
        ],
        asset_fields=with_row_numbers(
            make_harvested_row(key, field_description="x") for key in ("d_ZIP", "d_zip")
        ),
        lookup_lists=lookup_lists(
            global_fields=[("zip", "Postal Code")],
            global_field_defs=[("Postal Code", "Shared")],
            excluded_stewards=[("",)],
        ),
    )
    rows = collect_by_key(master.update_master(spark, input_dir, settings))
    columns = (
        "field_definition",
        "field_alias",
        "global_field_definition",
        "do_not_process",
    )
    assert [rows["d_ZIP"][name] for name in columns] == ["Curated", "Alias", "", False]
    assert [rows["d_zip"][name] for name in columns] == [
        "",
        "Postal Code",
        "Shared",
        True,
    ]
    assert [report["subject"] for report in read_json_export(store, "job_status")] == [
        "SUCCESS: update_master"
    ]
    assert collect_by_key(master.update_master(spark, input_dir, settings)) == rows


def test_reports_outdated_and_overwritten_curated_definitions(spark, make_input):
    changes = {
        "d_renamed": {"field_name": "Other"},
        "d_recased": {"field_name": " Re-Cased"},
        "d_retyped": {"field_render_type": "numeric"},
        "d_unknown": {"field_name": "", "field_render_type": ""},
    }
    curated = [
        make_master_row(key, status="Complete", field_definition="Kept")
        for key in changes
    ]
    updates = [
        ("d_renamed", "Wrong"),
        ("d_renamed", "Kept"),
        ("d_recased", ""),
        ("d_recased", None),
        ("d_open", "New"),
    ]
    patches = [
        {"columnid": key, "field_definition": text, "job_name": "j"}
        for key, text in updates
    ]
    harvested = [
        make_harvested_row(key, **overrides) for key, overrides in changes.items()
    ]
    input_dir = make_input(
        master_dictionary=[
            *curated,
            make_master_row("d_open", field_definition="Draft", field_name="Old"),
        ],
        asset_fields=with_row_numbers([*harvested, make_harvested_row("d_open")]),
        master_patches=with_row_numbers(patches, "patch_no"),
    )
    outdated = previews.outdated_definitions(spark, input_dir)
    assert collect_tuples(outdated, "columnid") == [("d_renamed",), ("d_retyped",)]
    overwritten = previews.overwritten_definitions(spark, input_dir)
    assert collect_tuples(overwritten, "columnid", "new_definition", "patch_no") == [
        ("d_recased", "", 3)
    ]


def test_build_writes_input_reports_without_writing_master(
    spark, odd_dir, settings, store
):
    master.build_master(spark, odd_dir, settings)
    assert dict(collect_tuples(store.read("input_row_counts")))[FIELDS_TABLE] == len(
        odd_portal.TABLES[FIELDS_TABLE]
    )
    assert collect_tuples(store.read("fields_without_ids"), "row_no") == [(9,)]
    assert store.version(MASTER_TABLE) == 0


def test_harvest_stores_tables_and_malformed_documents(spark, odd_dir, settings, store):
    fields = harvest.harvest_catalog(spark, odd_dir, settings)
    assert collect_tuples(
        fields.where("systemid IN ('map', 'chart')"), "columnid", "field_description"
    ) == [
        ("chart_a", ""),
        ("map_shape", ""),
    ]
    assert (
        store.read(ATTACHMENTS_TABLE).count()
        == store.load(ATTACHMENTS_TABLE).written_count
        == 5
    )
    assert collect_tuples(store.read("malformed_documents"), "requested_id") == [
        ("broken",)
    ]


def test_reports_maps_without_usable_layer(spark, odd_dir, settings, store):
    harvest.harvest_geo_fields(spark, odd_dir, settings)
    assert collect_tuples(store.read("maps_without_columns"), "view_id", "reason") == [
        ("bad", "malformed document"),
        ("lost", "no child view"),
    ]


def test_backfilled_fields_are_appended_once(spark, odd_dir, settings, store):
    assert harvest.backfill_missing_datasets(spark, odd_dir, settings).count() == 1
    assert harvest.backfill_missing_datasets(spark, odd_dir, settings).count() == 0
    assert (
        len(collect_by_key(store.read(FIELDS_TABLE), "row_no"))
        == len(odd_portal.TABLES[FIELDS_TABLE]) + 1
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (harvest.harvest_catalog, FIELDS_TABLE),
        (master.maintain_master, MASTER_TABLE),
        (master.purge_stale_fields, MASTER_TABLE),
        (master.publish_dictionary, PUBLIC_TABLE),
    ],
)
def test_empty_input_fails_without_overwriting_table(
    spark, make_input, settings, store, job, table
):
    input_dir = make_input(
        master_dictionary=[make_master_row("d_a", privateordeleted=True)]
    )
    with pytest.raises(EmptyTableError):
        job(spark, input_dir, settings)
    assert store.version(table) == 0
    assert [notice["job_name"] for notice in failure_notices(store)] == [job.__name__]


@pytest.mark.parametrize("job", [master.maintain_master, master.purge_stale_fields])
def test_enforces_deletion_threshold_on_incomplete_field_table(
    spark, make_input, settings, store, job
):
    input_dir = make_input(
        master_dictionary=[make_master_row(f"d_{name}") for name in "abcd"],
        asset_fields=with_row_numbers(
            [make_harvested_row("d_a"), make_harvested_row("d_b")]
        ),
    )
    with pytest.raises(master.MassDeletionError, match="2 of 4"):
        job(spark, input_dir, dataclasses.replace(settings, max_deleted_share=0.49))
    assert (store.version(MASTER_TABLE), store.version("deleted_fields")) == (0, 0)
    assert [notice["job_name"] for notice in failure_notices(store)] == [job.__name__]

    job(spark, input_dir, dataclasses.replace(settings, max_deleted_share=0.5))
    assert collect_tuples(store.read(MASTER_TABLE), "columnid") == [("d_a",), ("d_b",)]


def test_max_deleted_share_rejects_percentage(settings):
    with pytest.raises(ValueError, match="between 0 and 1"):
        dataclasses.replace(settings, max_deleted_share=20)


def test_interrupted_purge_completes_remaining_tables_on_rerun(
    spark, make_input, settings, store, monkeypatch
):
    rows = [make_master_row("d_kept"), make_master_row("d_stale", status="Complete")]
    input_dir = make_input(
        master_dictionary=rows,
        asset_fields=with_row_numbers([make_harvested_row("d_kept")]),
    )
    for name in (PUBLIC_TABLE, PROFILES_TABLE):
        store.replace(
            name, spark.createDataFrame([("d_kept",), ("d_stale",)], "columnid STRING")
        )

    original_replace = TableStore.replace

    def fail_on_profiles(self, table, *args, **kwargs):
        if table == PROFILES_TABLE:
            raise OSError("planned")
        return original_replace(self, table, *args, **kwargs)

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="planned"):
        patcher.setattr(TableStore, "replace", fail_on_profiles)
        master.purge_stale_fields(spark, input_dir, settings)
    assert collect_tuples(master.purge_stale_fields(spark, input_dir, settings)) == [
        ("master", 1, 1, 1),
        ("profiles", 1, 1, 1),
        ("public", 1, 0, 1),
    ]
    assert (
        collect_tuples(
            master.purge_stale_fields(spark, input_dir, settings), "deleted_rows"
        )
        == [(0,)] * 3
    )
