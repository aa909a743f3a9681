"""Build and read xlsx files independently of the library, using variants its writer never emits."""

import io
import re
import zipfile
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

TEMPLATE_HEADER = ["Position", "Field Name", "Type", "Definition"]
UPLOAD_HEADER = """
    columnid dataset_name open_data_portal_url field_name field_type
    field_definition field_alias field_type_flag
""".split()


def make_workbook(sheets):
    """Build xlsx bytes from ``{sheet name: rows}``.

    String cells alternate between shared, inline and rich text. Empty cells and rows are omitted,
    and the worksheet parts in the zip are numbered in reverse sheet order.
    """
    shared_strings = []

    def render_text(value):
        escaped = escape(value.replace("_x", "_x005F_x"), {"\r": "&#13;"})
        return f'<t xml:space="preserve">{escaped}</t>'

    def render_cell(column, row, value):
        ref_attr = f'r="{chr(ord("A") + column)}{row}"'
        if isinstance(value, int):
            return f"<c {ref_attr}><v>{value}</v></c>"
        style = (column + row) % 3
        if style == 0:
            return f'<c {ref_attr} t="inlineStr"><is>{render_text(value)}</is></c>'
        rich_text = f"<r>{render_text(value[:2])}</r><r>{render_text(value[2:])}</r><rPh><t>hint</t></rPh>"
        shared_strings.append(
            f"<si>{render_text(value) if style == 1 else rich_text}</si>"
        )
        return f'<c {ref_attr} t="s"><v>{len(shared_strings) - 1}</v></c>'

    parts, sheets_xml, rels_xml = {}, "", ""
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        rows_xml = "".join(
            f'<row r="{row_no}">'
            + "".join(
                render_cell(n, row_no, value)
                for n, value in enumerate(row)
                if value is not None
            )
            + "</row>"
            for row_no, row in enumerate(rows, 1)
            if row
        )
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="link{index}"/>'
        )
        rels_xml += f'<Relationship Id="link{index}" Type="{RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
    rels_xml += f'<Relationship Id="texts" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{MAIN_NS}">{"".join(shared_strings)}</sst>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{PACKAGE_NS}">{rels_xml}</Relationships>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_dictionary_workbook(*entries):
    """Build a data dictionary attachment from ``(field name, definition)`` entries."""
    rows = [
        [n, name, "text", definition] for n, (name, definition) in enumerate(entries)
    ]
    return make_workbook(
        {"DataDictionary": [["Title"], [], [], [], TEMPLATE_HEADER, *rows]}
    )


def make_upload_workbook(*rows):
    """Build a steward upload with one dataset sheet from row dicts."""
    sheet = [
        UPLOAD_HEADER,
        *[[row.get(name) for name in UPLOAD_HEADER] for row in rows],
    ]
    return make_workbook(
        {"Dataset Summary": [UPLOAD_HEADER, ["not", "a", "field"]], "data": sheet}
    )


def parse_sheet_trees(content):
    """Return the ``(sheet name, XML tree)`` pairs in workbook order, and the shared strings."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def parse_part(name):
        return ElementTree.fromstring(
            archive.read(name[1:] if name[0] == "/" else f"xl/{name}")
        )

    targets = {
        rel.get("Id"): rel.get("Target")
        for rel in parse_part("_rels/workbook.xml.rels")
    }
    has_shared = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [_decode_string(item) for item in parse_part("sharedStrings.xml")]
        if has_shared
        else []
    )
    sheets = parse_part("workbook.xml").iterfind("{*}sheets/{*}sheet")
    return [
        (s.get("name"), parse_part(targets[s.get(f"{{{RELATIONSHIPS_NS}}}id")]))
        for s in sheets
    ], shared_strings


def _decode_string(item):
    runs = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)


def read_workbook(content):
    """Return ``[(sheet name, {row number: {column letters: text}})]``, or None for invalid xlsx."""
    try:
        trees, shared_strings = parse_sheet_trees(content or b"")
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError):
        return None

    def read_cell(cell):
        if cell.get("t") == "inlineStr":
            return _decode_string(cell.find("{*}is"))
        raw_value = cell.findtext("{*}v")
        return shared_strings[int(raw_value)] if cell.get("t") == "s" else raw_value

    def read_row(row):
        values = {cell.get("r").rstrip("0123456789"): read_cell(cell) for cell in row}
        return {column: text for column, text in values.items() if text}

    return [
        (
            name,
            {
                int(row.get("r")): read_row(row)
                for row in tree.iterfind("{*}sheetData/{*}row")
            },
        )
        for name, tree in trees
    ]
