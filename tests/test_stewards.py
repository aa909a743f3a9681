"""Test outputs sent to data stewards: progress metrics, names, workbooks, manifest and notifications."""

import re
from dataclasses import replace
from fieldlore.plans.submissions import ingest_submissions
from fieldlore.sources import xlsx
from fieldlore.sources.workbooks import WorkbookLayout
from tests.support.books import parse_sheet_trees
from tests.support.odd_portal import downloads, upload_url
from tests.support.tables import make_master_row


def get_dropdown_formulas(sheet_tree):
    """Return a sheet's data validation list formulas, keyed by cell range."""
    return {
        rule.get("sqref"): rule[0].text
        for rule in sheet_tree.iterfind(".//{*}dataValidation")
    }


def test_sheet_names_and_dropdown_lists_respect_xlsx_constraints():
    layout = WorkbookLayout(
        "Summary", ["count"], ["cell"], {"A": ["with, comma", "plain"]}
    )
    sheet_keys = ["ok", "OK", "a:b", "x" * 32, "", "summary"]
    workbook_bytes = layout.pack(
        [["3"]], {key: [["\x00\x1f_x0041_"]] for key in sheet_keys}
    )
    sheet_trees, _ = parse_sheet_trees(workbook_bytes)
    fallback_names = [f"Sheet {n}" for n in range(1, 6)]
    assert [name for name, _ in sheet_trees] == [
        "Summary",
        "ok",
        *fallback_names,
        "Choices",
    ]
    assert get_dropdown_formulas(sheet_trees[1][1]) == {"A2:A2": "Choices!$A$1:$A$2"}
    (rows,) = (
        list(rows)
        for _, _, rows in xlsx.unpack(workbook_bytes, lambda name: name == "ok")
    )
    assert rows[1] == (2, {1: "\x00\x1f_x0041_"})
