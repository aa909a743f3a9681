"""Workbooks of any size are read all-or-nothing in bounded memory. All test data is synthetic."""

import io
import tracemalloc
import zipfile

from fieldlore.sources import workbooks, xlsx
from fieldlore.sources.sheets import read_workbook_sheets
from tests.support.books import MAIN_NS, make_workbook
from tests.support.compare import collect_tuples
from tests.support.odd_portal import SPECIAL_CHARS_TEXT

SHEET_PART = "xl/worksheets/sheet1.xml"


def make_wide_workbook(num_rows, xml_suffix="</sheetData></worksheet>", image_bytes=0):
    """Build a workbook whose data rows each have a cell in the first and last possible column."""
    header = '<row r="1"><c r="A1" t="inlineStr"><is><t>columnid</t></is></c></row>'
    rows = "".join(
        f'<row><c><v>{n}</v></c><c r="XFD{n + 2}"><v>1</v></c></row>'
        for n in range(num_rows)
    )
    buffer = io.BytesIO()
    template = zipfile.ZipFile(io.BytesIO(make_workbook({"data": []})))
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name in set(template.namelist()) - {SHEET_PART}:
            archive.writestr(name, template.read(name))
        archive.writestr(
            SHEET_PART,
            f'<worksheet xmlns="{MAIN_NS}"><sheetData>{header}{rows}{xml_suffix}',
        )
        archive.writestr("xl/media/image1.png", b"")
        archive.getinfo("xl/media/image1.png").file_size = image_bytes
    return buffer.getvalue()


def test_streaming_large_parts_yields_same_rows(monkeypatch):
    def read_sheets():
        return [
            (position, name, list(rows))
            for position, name, rows in xlsx.unpack(content, bool)
        ]

    content = make_workbook(
        {"a": [["x", None, 3], [], [SPECIAL_CHARS_TEXT, "y", "z"]], "b": []}
    )
    expected = [
        (1, "a", [(1, {1: "x", 3: "3"}), (3, {1: SPECIAL_CHARS_TEXT, 2: "y", 3: "z"})]),
        (2, "b", []),
    ]
    assert read_sheets() == expected
    monkeypatch.setattr(xlsx, "_SMALL_PART_BYTES", 0)
    monkeypatch.setattr(xlsx, "_STRINGS_PER_BLOCK", 2)
    assert read_sheets() == expected


def test_peak_memory_is_bounded_for_long_wide_sheet():
    content = make_wide_workbook(100_000)
    tracemalloc.start()
    try:
        sheets = xlsx.unpack(content, bool)
        chunk_sizes = [
            len(c["rows"])
            for _, _, rows in sheets
            for c in workbooks._iter_sheet_chunks(rows, 1)
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(chunk_sizes) == 100_000 and peak_bytes < 5 << 20


def test_workbook_is_fully_parsed_or_rejected(spark, monkeypatch):
    monkeypatch.setattr(workbooks, "HELD_CHARS", 300_000)
    files = {
        "whole": make_wide_workbook(9_000, image_bytes=3 << 30),
        "cut off": make_wide_workbook(9_000, "<row"),
    }
    downloads = spark.createDataFrame(
        files.items(), "download_url STRING, file_bytes BINARY"
    )
    parsed = read_workbook_sheets(downloads)
    assert collect_tuples(parsed.rows, "download_url", "sheet_row", "columnid") == [
        ("whole", n + 2, str(n)) for n in range(9_000)
    ]
    assert collect_tuples(parsed.rejects, "download_url") == [("cut off",)]
