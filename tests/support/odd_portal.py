"""A small portal dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed JSON and the corrupt files.
"""

import json

from tests.support.books import (
    TEMPLATE_HEADER,
    make_dictionary_workbook,
    make_workbook,
    make_upload_workbook,
)
from tests.support.tables import (
    at,
    make_master_row,
    make_harvested_row,
    lookup_lists,
    with_row_numbers,
)

NOON = at("2025-01-15T12:00:10")
SPECIAL_CHARS_TEXT = ' Pad, "quote" \\ <b>&amp;</b>\ttab\r\nline é\U0001f600 _x0041_ '
DEPARTMENT = json.dumps({"Department Metrics": {"Publishing Department": "parks dept"}})


def file_url(dataset_id, file_id, filename):
    """Return the download URL of a dataset attachment."""
    base_url = f"https://data.example.org/api/views/{dataset_id}/files/{file_id}"
    return f"{base_url}?download=true&filename={filename}"


def upload_url(file_id):
    """Return the download URL of an uploaded file."""
    return f"https://forms.example.org/attachments/{file_id}/download"


def view(view_id, *api_names, files=None, custom_fields=DEPARTMENT, **overrides):
    """Build a ``catalog_views`` row for a tabular view, without ``hit_no``."""
    columns = [
        {"id": n, "api_name": name, "display_name": name, "render_type_name": "text"}
        | {
            "description": (
                f"Column {n}" if name in ("height", "depth", "sent") else None
            )
        }
        for n, name in enumerate(api_names)
    ]
    attachments = files and [
        name and {"asset_id": f"f{n}", "filename": name, "display_name": name}
        for n, name in enumerate(files)
    ]
    defaults = {
        "view_id": view_id,
        "view_name": f"Dataset {view_id}",
        "view_type": "tabular",
    }
    metadata = {"custom_fields": custom_fields, "attachments": attachments}
    return (
        defaults
        | {"flags": [], "view_columns": columns, "metadata": metadata}
        | overrides
    )


def make_api_document(endpoint, requested_id, body, http_status=200):
    """Build a portal API response row, without ``fetch_no``."""
    text = body if isinstance(body, str | None) else json.dumps(body)
    request = {"endpoint": endpoint, "requested_id": requested_id, "fetched_at": NOON}
    return request | {"http_status": http_status, "body": text}


def make_response(response_id, submitted_at, *file_ids, answers=None):
    """Build a form response listing the given uploads, or containing ``answers`` if provided."""
    uploads = {"7": [{"id": file_id, "filename": "a.xlsx"} for file_id in file_ids]}
    metadata = {
        "response_id": response_id,
        "submitted_at": submitted_at,
        "received_at": NOON,
    }
    return metadata | {"responses": answers or json.dumps(uploads)}


def downloads(files):
    """Build ``downloaded_files`` rows from a mapping of URL to file bytes."""
    return [
        {"download_url": url, "fetched_at": NOON, "file_bytes": content}
        for url, content in files.items()
    ]


def make_master_row_with_attachment(columnid, url, **overrides):
    """Build a master row for a dataset with an attached data dictionary."""
    return make_master_row(
        columnid, attachment_url=url, data_dictionary_attached=True, **overrides
    )


def _make_asset(u_id, **overrides):
    published = {
        "publication_stage": "published",
        "is_public": "true",
        "derived_view": "false",
    }
    defaults = {"u_id": u_id, "asset_type": "dataset", "publishing_department": "Parks"}
    return defaults | published | {"data_steward_email": "bo@example.org"} | overrides


def _make_agency_row(
    sheet, attribute, destination=None, definition=None, feature_class="tra.Stops"
):
    source = {
        "sheet": sheet,
        "feature_class": feature_class,
        "source_attribute": attribute,
    }
    return source | {
        "destination_attribute": destination,
        "attribute_definition": definition,
    }


def _patch(columnid, status=None, sent_at=NOON, **overrides):
    return {
        "columnid": columnid,
        "job_name": "sync",
        "status": status,
        "sent_at": sent_at,
    } | overrides


def _make_load_record(source, written, stored=None, **overrides):
    counts = {"source_count": source, "written_count": written, "stored_count": stored}
    return (
        {"run_id": 1, "job_name": "sync", "target_id": "t", "finished_at": NOON}
        | counts
        | overrides
    )


TREES_URL = file_url("trees", "f0", "DataDict.XLSX")
OLD_TREES_URL = file_url("trees", "f9", "old_datadict.xlsx")
MISNAMED_URL = file_url("ponds", "f0", "columns.xlsx")
NO_ROWS_URL = file_url("paths", "f0", "datadict.xlsx")
TRUNCATED_URL = file_url("cut", "f0", "datadict.xlsx")
NARROW_URL = file_url("narrow", "f0", "datadict.xlsx")

_TREES_WORKBOOK = make_dictionary_workbook(
    ("ZIP\t", "Postal code"),
    ("height", "first"),
    (" Height", SPECIAL_CHARS_TEXT),
    ("height", None),
    ("speceis", "Kind of tree"),
    ("specie", "One edit away"),
    ("done", "Never taken"),
    (None, "Definition without a name"),
    (None, None),
    ("unknown", None),
    ("unknown", 42),
    ("girth", " "),
)
_SHUFFLED_UPLOAD = make_workbook(
    {
        "notes": [["no", "id", "header"], ["x"]],
        "ponds": [
            [
                "Field Definition",
                "columnID",
                "Field Type Flag",
                "field_definition",
                "Field Type",
            ],
            ["Newer", "ponds_depth", None, "ignored"],
            [],
            [None, "ponds_depth", "category", None, "Text"],
            ["Same minute", "ponds_sent"],
            ["No id"],
            [None, None, None, "ignored"],
        ],
    }
)
_NESTED_METADATA = (
    ' {"a": {"b": {"c": {"d": [1]}}, "e": 1.5}, "f": {}, "g": "{}", "h": null}'
)
_NEW_FIELD = {"dataset_name": "Ponds", "field_name": "New", "field_type": "text"}

_PATCHES = with_row_numbers(
    [
        _patch(
            "ponds_depth", "For Review by Steward", field_definition=SPECIAL_CHARS_TEXT
        ),
        _patch("ponds_depth", "For Review by Steward", sent_at=None, field_alias=" "),
        _patch("ponds_depth", "Submitted by Steward", at("2025-01-14T00:00:00")),
        _patch(
            "ponds_depth", "", date_last_changed="02/03/2025", field_documented=False
        ),
        _patch("ponds_depth", date_last_changed="02/30/2025", field_alias=""),
        _patch("ponds_sent", "For Review by Steward", date_last_changed=""),
        _patch("new_field", "Complete", date_last_changed="2025-01-02T03:04:05.678Z"),
        _patch("new_field", "Complete", job_name="other"),
        _patch("", "Complete"),
        _patch(None, "Complete"),
    ],
    "patch_no",
)
_LOADS = with_row_numbers(
    [
        _make_load_record(100, 95),
        _make_load_record(100, 94, finished_at=None),
        _make_load_record(100, 4, target_name=SPECIAL_CHARS_TEXT),
        _make_load_record(100, 106, 100, run_id=2),
        _make_load_record(0, 0, run_id=2),
        _make_load_record(None, 5, 5, run_id=2),
        _make_load_record(7, None, run_id=3, finished_at=at("2025-01-15T23:59:59")),
    ],
    "load_no",
)
_RESPONSES = [
    make_response(1, "2025-01-15T12:01:00Z", "early", "early", "absent"),
    make_response(2, "2025-01-15T12:00:59.5", "shuffled", "junk", "failed"),
    make_response(3, "yesterday", "untimed", "early"),
    make_response(4, "01/16/2025", answers='{"7": [{"id": "early", "filename": "a"}'),
    make_response(
        5,
        None,
        answers='{"1": {"id": "a", "filename": "b"}, "2": ["x", {"id": 3}], "3": 4}',
    ),
]

TABLES = {
    "catalog_views": with_row_numbers(
        [
            view("trees", "gone"),
            view(
                "trees",
                "zip",
                "height",
                "height",
                "",
                None,
                "done",
                files=["DataDict.XLSX"],
            ),
            view(
                "ponds",
                "depth",
                "sent",
                "blocked",
                files=["columns.xlsx", None, "a\\b.pdf"],
            ),
            view("paths", "name", custom_fields=_NESTED_METADATA),
            view(
                "twice",
                "a",
                files=["datadict.pdf", "datadict.docx"],
                custom_fields='{"cut": ',
            ),
            view("chart", "a", flags=None, created_at=10**15),
            view("map", view_type="geo", child_views=["layer", "other"]),
            view("lost", view_type="geo", child_views=[], metadata=None),
            view("bad", view_type="geo", child_views=["broken"]),
        ],
        "hit_no",
    ),
    "api_documents": with_row_numbers(
        [
            make_api_document(
                "views", "layer", {"name": "Old", "columns": [{"fieldName": "old"}]}
            ),
            make_api_document(
                "views",
                "layer",
                {"createdAt": -1, "columns": [{"fieldName": "shape"}, {}]},
            ),
            make_api_document("views", "layer", "Bad gateway", 502),
            make_api_document(
                "views", "broken", '{"columns": [{"fieldName": "x"}]} trailing'
            ),
            make_api_document(
                "views",
                "chart",
                {
                    "columns": [
                        {"fieldName": "a", "description": "first"},
                        {"fieldName": "a"},
                    ]
                },
            ),
            make_api_document("migrations", "trees", {"nbeId": "new-trees"}),
            make_api_document("migrations", "ponds", {"nbeId": 12}),
            make_api_document("migrations", "paths", "[]"),
            make_api_document("migrations", "cut", None),
        ],
        "fetch_no",
    ),
    "asset_fields": with_row_numbers(
        [
            make_harvested_row(
                "trees_height",
                field_description="On the portal",
                department="parks dept",
            ),
            make_harvested_row("trees_height", field_description="", field_name=None),
            make_harvested_row("trees_zip", field_name="zip"),
            make_harvested_row("trees_kind", field_name="Species "),
            make_harvested_row(
                "ponds_depth", field_description=" NEWER", department=" Parks Dept"
            ),
            make_harvested_row("ponds_sent", field_description="Not taken"),
            make_harvested_row(
                "map_shape", data_type="geo", childview="layer", department="Harbour"
            ),
            make_harvested_row("file_a", data_type="blob"),
            {},
        ]
    ),
    "asset_inventory": [
        _make_asset("trees", data_steward_name="Bo van Dam"),
        _make_asset("trees", data_steward_name="Bo van Dam"),
        _make_asset(
            "ponds", asset_type="chart", parent_uid="trees", data_steward_email=""
        ),
        _make_asset(
            "chart",
            creation_date=-1,
            last_update_date_data=10**18,
            parent_uid="nowhere",
        ),
        _make_asset("loop", publishing_department=None, parent_uid="loop"),
        _make_asset("tail", publishing_department="other", parent_uid="loop"),
    ],
    "dataset_inventory": with_row_numbers(
        [
            {
                "dataset_id": "trees",
                "inventory_id": "I-1",
                "department_or_division": "Parks",
            },
            {
                "dataset_id": "trees",
                "inventory_id": "",
                "department_or_division": "Zoo",
            },
            {"dataset_id": "stops", "inventory_id": "I-1", "layer_name": " STOPS "},
            {"dataset_id": "#N/A", "inventory_id": "I-1", "layer_name": "signs"},
            {},
        ]
    ),
    "lookup_lists": lookup_lists(
        department_lookup=[
            ("parks dept", "Old"),
            ("parks dept", "Parks"),
            (None, "Unknown"),
        ],
        coordinators=[
            ("Parks", "a@example.org", "Yes"),
            ("Zoo", "b@example.org", "No"),
        ],
        global_fields=[
            ("zip", "Zip Code"),
            ("zip", "Undefined"),
            ("Kind", "Species"),
            (None,),
        ],
        global_field_defs=[("Zip Code", "A postal code"), ("Unused", None)],
        excluded_departments=[("Zoo",), ("",)],
        excluded_stewards=[(None,)],
        field_types=[("text",), ("text",), ("numeric",), ("",)],
    ),
    "master_dictionary": [
        make_master_row_with_attachment(
            "trees_zip",
            TREES_URL,
            global_field=True,
            global_field_definition="Old text",
        ),
        make_master_row_with_attachment(
            "trees_height", TREES_URL, status="Submitted by Steward"
        ),
        make_master_row_with_attachment(
            "trees_height2", OLD_TREES_URL, field_name="HEIGHT", dataset_name=None
        ),
        make_master_row_with_attachment(
            "trees_done", TREES_URL, status="Complete", field_definition="Curated"
        ),
        make_master_row_with_attachment(
            "trees_gone",
            TREES_URL,
            field_name="species",
            field_definition="Would be lost",
        ),
        make_master_row("trees_girth", status="complete", field_alias="Round"),
        make_master_row("trees_blank", field_name=None),
        make_master_row_with_attachment("paths_name", NO_ROWS_URL),
        make_master_row_with_attachment("cut_a", TRUNCATED_URL),
        make_master_row_with_attachment("narrow_a", NARROW_URL),
        make_master_row_with_attachment(
            "pdf_a", file_url("pdf", "f0", "datadict.PDF&filename=x.xlsx")
        ),
        make_master_row_with_attachment("nourl_a", None),
        make_master_row_with_attachment("bad_a", TREES_URL, datasetid="#N/A"),
        make_master_row(
            "ponds_depth",
            field_definition=SPECIAL_CHARS_TEXT,
            dataset_name=SPECIAL_CHARS_TEXT,
        ),
        make_master_row(
            "ponds_sent", status="Submitted by Coordinator", date_last_changed=NOON
        ),
        make_master_row("ponds_blocked", status="Do Not Process", data_steward_name=""),
        make_master_row("ponds_unknown", do_not_process=None),
        make_master_row(
            "stops_id",
            department="Transit Authority",
            data_steward=None,
            field_name="Stop Id",
        ),
        make_master_row(
            "orphan_a",
            datasetid=None,
            data_steward="X.y.z@example.org",
            data_steward_name=None,
        ),
        {"columnid": "nothing"},
    ],
    "master_patches": [*reversed(_PATCHES), _PATCHES[0], _PATCHES[-1]],
    "form_responses": [*_RESPONSES, _RESPONSES[0]],
    "downloaded_files": downloads(
        {
            TREES_URL: _TREES_WORKBOOK,
            OLD_TREES_URL: make_dictionary_workbook(
                ("height", "From the later address")
            ),
            MISNAMED_URL: make_dictionary_workbook(
                ("Depth", "In metres"), ("sent", None)
            ),
            NO_ROWS_URL: make_dictionary_workbook(),
            TRUNCATED_URL: _TREES_WORKBOOK[:200],
            NARROW_URL: make_workbook(
                {"DataDictionary": [[]] * 4 + [TEMPLATE_HEADER[1:], ["a", "", "b"]]}
            ),
            file_url("other", "f0", "datadict.xlsx"): make_workbook(
                {"Sheet1": [TEMPLATE_HEADER]}
            ),
            upload_url("early"): make_upload_workbook(
                {"columnid": "ponds_depth", "field_alias": "Deep"},
                {"columnid": "ponds_depth", "field_type": "text"},
                {"columnid": "ponds_sent", "field_type_flag": "Unique"},
                {"columnid": "ponds_blocked", "field_definition": "Blocked"},
                {"columnid": "ponds_unknown", "field_definition": "Incomplete"},
                {"columnid": "ponds_new", "field_definition": 7} | _NEW_FIELD,
                {"columnid": "trees_height", "field_definition": SPECIAL_CHARS_TEXT},
            ),
            upload_url("shuffled"): _SHUFFLED_UPLOAD,
            upload_url("untimed"): make_upload_workbook(
                {"columnid": "orphan_a", "field_alias": "Lost"}
            ),
            upload_url("junk"): b"<html>Not found</html>",
            upload_url("failed"): None,
        }
    ),
    "agency_fields": with_row_numbers(
        [
            _make_agency_row("field_list", "ID", " stop id", SPECIAL_CHARS_TEXT),
            _make_agency_row("field_defs", "id ", definition="One"),
            _make_agency_row(
                "field_defs", "id", definition=None, feature_class="TRA.STOPS"
            ),
            _make_agency_row("field_list", None, "Stop Id"),
            _make_agency_row("field_list", "id", "Do Not Publish", "Hidden"),
            _make_agency_row("field_list", "x", None, "No destination", "tra.signs"),
            _make_agency_row("field_list", "x", "Stop Id", "Untracked", "tra.other"),
        ]
    ),
    "load_log": [*_LOADS, _LOADS[1]],
}
