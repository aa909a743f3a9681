"""Parse and serialize the cell text of a single xlsx file (ECMA-376).

This is the only workbook processing done in Python. Header lookup, row filtering and splitting
large workbooks are done in Spark, in ``sources.workbooks`` and the operators.
"""

import io
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import batched
from string import ascii_uppercase
from xml.etree.ElementTree import Element, fromstring, iterparse
from xml.sax.saxutils import escape, quoteattr

from fieldlore.sources.tasks import pickle_module_by_value

# A row number and the row's non-empty cells, keyed by column number. Both are 1-based.
Row = tuple[int, dict[int, str]]

MAX_COLUMNS = 16_384
# Parsing a whole part is much faster than streaming it, but uses many times its size in memory.
_SMALL_PART_BYTES = 4 << 20
_STRINGS_PER_BLOCK = 128

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-"

# Characters that XML cannot represent are escaped as _xHHHH_ in xlsx.
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
_NEEDS_ESCAPE_PATTERNS = (
    re.compile("_(?=x[0-9a-fA-F]{4})"),
    re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]"),
)


def _extract_text(item: Element, ns: str) -> str:
    """Return the text of a plain or rich string, excluding phonetic hints."""
    text = item.findtext(ns + "t", "")
    for run in item.findall(ns + "r"):
        text += run.findtext(ns + "t", "")
    return (
        _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[tuple[Element, str]]:
    """Yield each element named ``name`` in a part, along with its namespace prefix."""
    if archive.getinfo(part).file_size <= _SMALL_PART_BYTES:
        root = fromstring(archive.read(part))
        ns = root.tag[: root.tag.find("}") + 1]
        yield from ((element, ns) for element in root.iter(ns + name))
        return
    with archive.open(part) as stream:
        ancestors, match_depth = [], 0
        for event, element in iterparse(stream, ("start", "end")):
            is_match = element.tag.rpartition("}")[2] == name
            if event == "start":
                ancestors.append(element)
                match_depth += is_match
                continue
            ancestors.pop()
            match_depth -= is_match
            if is_match:
                yield element, element.tag.removesuffix(name)
            if ancestors and not match_depth:
                ancestors[-1].remove(element)


def _load_shared_strings(
    archive: zipfile.ZipFile, part: str | None
) -> Callable[[int], str]:
    """Return a shared string lookup by index. Strings stay compressed, near their on-disk size."""
    texts = (
        _extract_text(item, ns)
        for item, ns in (_iter_elements(archive, part, "si") if part else ())
    )
    blocks = batched(texts, _STRINGS_PER_BLOCK)
    compressed = [zlib.compress(json.dumps(block).encode(), 1) for block in blocks]
    load_block = lru_cache(64)(
        lambda block_no: json.loads(zlib.decompress(compressed[block_no]))
    )
    return lambda index: load_block(index // _STRINGS_PER_BLOCK)[
        index % _STRINGS_PER_BLOCK
    ]


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _rows(
    archive: zipfile.ZipFile, part: str, get_shared_string: Callable[[int], str]
) -> Iterator[Row]:
    row_number = 0
    for row, ns in _iter_elements(archive, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = {}
        for cell in row.findall(ns + "c"):
            column = (
                _column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
            )
            inline = cell.find(ns + "is")
            value = (
                cell.findtext(ns + "v") if inline is None else _extract_text(inline, ns)
            )
            if value and cell.get("t") == "s":
                value = get_shared_string(int(value))
            if value:
                cells[column] = value
        if cells:
            if max(cells) > MAX_COLUMNS or not 0 < row_number < 2**31:
                raise ValueError(f"row {row_number} has a cell outside the sheet")
            yield row_number, cells


def unpack(
    content: bytes, include_sheet: Callable[[str], bool]
) -> Iterator[tuple[int, str, Iterator[Row]]]:
    """Lazily yield the position, name and non-empty rows of each selected sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts_by_id, parts_by_type = {}, {}
        for rel, _ in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_id[rel.get("Id")] = parts_by_type[
                rel.get("Type", "").rpartition("/")[2]
            ] = part
        get_shared_string = _load_shared_strings(
            archive, parts_by_type.get("sharedStrings")
        )
        for sheet_no, (sheet, _) in enumerate(
            _iter_elements(archive, "xl/workbook.xml", "sheet"), 1
        ):
            if include_sheet(name := sheet.attrib["name"]):
                (rel_id,) = (
                    value for key, value in sheet.items() if key.endswith("}id")
                )
                yield sheet_no, name, _rows(
                    archive, parts_by_id[rel_id], get_shared_string
                )


def _row_xml(row_number: int, values: Sequence[str | int | None]) -> str:
    cells = [
        (
            f'<c r="{column}{row_number}"><v>{value}</v></c>'
            if isinstance(value, int)
            else f'<c r="{column}{row_number}" t="inlineStr">'
            f'<is><t xml:space="preserve">{escape(value)}</t></is></c>'
        )
        for column, value in zip(ascii_uppercase, values)
        if value not in (None, "")
    ]
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _sheet_xml(
    rows: Sequence[Sequence[str | int | None]], choices: Mapping[str, str]
) -> str:
    rows_xml = "".join(
        _row_xml(row_number, row) for row_number, row in enumerate(rows, 1)
    )
    for pattern in _NEEDS_ESCAPE_PATTERNS:
        rows_xml = pattern.sub(lambda match: f"_x{ord(match[0]):04X}_", rows_xml)
    rules_xml = "".join(
        f'<dataValidation type="list" allowBlank="1" showErrorMessage="1"'
        f' sqref="{column}2:{column}{max(len(rows), 2)}">'
        f"<formula1>{escape(formula)}</formula1></dataValidation>"
        for column, formula in choices.items()
    )
    cols_xml = (
        f'<cols><col min="1" max="{len(rows[0])}" width="32" customWidth="1"/></cols>'
    )
    validations_xml = (
        f'<dataValidations count="{len(choices)}">{rules_xml}</dataValidations>'
        if rules_xml
        else ""
    )
    return f'<worksheet xmlns="{_MAIN_NS}">{cols_xml}<sheetData>{rows_xml}</sheetData>{validations_xml}</worksheet>'


def _relationships_xml(kind: str, targets: Iterable[str]) -> str:
    rels_xml = "".join(
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for n, target in enumerate(targets, 1)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{rels_xml}</Relationships>'
    )


def pack(sheets: Sequence[tuple[str, Sequence[Sequence], Mapping[str, str]]]) -> bytes:
    """Serialize a workbook from each sheet's name, rows (up to 26 cells each) and drop-downs.

    Drop-downs map a column letter to a list formula and apply to all rows below the first. The
    output is byte-for-byte deterministic.
    """
    targets = [f"worksheets/sheet{n}.xml" for n in range(1, len(sheets) + 1)]
    content_types = {"workbook.xml": "sheet.main"} | dict.fromkeys(targets, "worksheet")
    overrides_xml = "".join(
        f'<Override PartName="/xl/{part}"'
        f' ContentType="{_MEDIA_TYPE_PREFIX}officedocument.spreadsheetml.{kind}+xml"/>'
        for part, kind in content_types.items()
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, (name, _, _) in enumerate(sheets, 1)
    )
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels"'
        f' ContentType="{_MEDIA_TYPE_PREFIX}package.relationships+xml"/>{overrides_xml}</Types>',
        "_rels/.rels": _relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _relationships_xml("worksheet", targets),
    }
    for target, (_, rows, choices) in zip(targets, sheets, strict=True):
        parts[f"xl/{target}"] = _sheet_xml(rows, choices)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            declaration = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            archive.writestr(
                zipfile.ZipInfo(name), declaration + xml, zipfile.ZIP_DEFLATED
            )
    return buffer.getvalue()


pickle_module_by_value(__name__)
