"""Distributed workbook I/O: read xlsx files into DataFrames and write DataFrames as xlsx files."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, map_filter, map_keys

from fieldlore.operators.frames import repartition_by_keys
from fieldlore.sources.tasks import (
    Record,
    file_exists,
    get_file,
    map_records,
    put_file,
    pickle_module_by_value,
    resolve_task_folder,
)
from fieldlore.sources.xlsx import Row, pack, unpack

CHUNK_CHARS = 200_000
# Files with at most this much cell text are buffered in memory and parsed only once.
HELD_CHARS = 64 * CHUNK_CHARS
SHEET_CHUNK_SCHEMA = """
    file STRING, sheet_no INT, sheet_name STRING, chunk_no INT, header MAP<INT, STRING>,
    rows ARRAY<STRUCT<sheet_row: INT, cells: MAP<INT, STRING>>>, error STRING
"""
_CELL_OVERHEAD = 50

# The xlsx rules for sheet names, and the length limit for an inline drop-down list.
_SHEET_NAME_PATTERN = re.compile(
    "(?!')[^\\\\/?*:\\[\\]\x00-\x1f\ufffe\uffff]{1,31}(?<!')"
)
_MAX_INLINE_LIST = 255
_CHOICES_SHEET = "Choices"


def _iter_sheet_chunks(rows: Iterator[Row], header_row: int) -> Iterator[Record]:
    header = {}
    chunk_numbers = count()
    chunk = []
    size = 0
    for row_number, cells in rows:
        if row_number == header_row:
            header = header or cells
        elif row_number > header_row:
            if size >= CHUNK_CHARS:
                yield {
                    "chunk_no": next(chunk_numbers),
                    "header": header,
                    "rows": chunk,
                    "size": size,
                }
                chunk, size = [], 0
            chunk.append((row_number, cells))
            size += sum(map(len, cells.values())) + _CELL_OVERHEAD * len(cells)
    yield {
        "chunk_no": next(chunk_numbers),
        "header": header,
        "rows": chunk,
        "size": size,
    }


def _parse_atomically(parse: Callable[[], Iterator[Record]]) -> Iterator[Record]:
    """Return all chunks of a file, or a single error record if any part fails to parse.

    Corruption may only show at the last byte, so a file too large to buffer is parsed twice:
    once to validate it and once to emit its chunks.
    """
    buffered, size = [], 0
    try:
        for chunk in parse():
            if (size := size + chunk.get("size", 0) + _CELL_OVERHEAD) <= HELD_CHARS:
                buffered.append(chunk)
    except Exception as error:
        return iter(
            [{"error": f"unreadable workbook: {type(error).__name__}: {error}"}]
        )
    return iter(buffered) if size <= HELD_CHARS else parse()


def read_sheets(
    files: DataFrame,
    header_row: int,
    *,
    only: str | None = None,
    skip: str | None = None,
) -> DataFrame:
    """Parse workbooks, given as ``file`` (any key) and ``content``, into ``SHEET_CHUNK_SCHEMA``.

    Each sheet yields at least one chunk, numbered from 0, with the non-empty cells of
    ``header_row`` and of a range of rows below it. Memory use does not grow with a sheet's row or
    column count. A file that cannot be fully parsed, or lacks the sheet named by ``only``, yields
    a single row with ``error`` set.
    """

    def include_sheet(sheet_name: str) -> bool:
        return sheet_name != skip and only in (None, sheet_name)

    def parse_workbook(content: bytes | None) -> Iterator[Record]:
        if not content:
            yield {"error": "no content"}
            return
        sheet_no = None
        for sheet_no, name, rows in islice(
            unpack(content, include_sheet), 1 if only else None
        ):
            for chunk in _iter_sheet_chunks(rows, header_row):
                yield chunk | {"sheet_no": sheet_no, "sheet_name": name}
        if only and not sheet_no:
            yield {"error": f"no sheet named {only}"}

    def parse_partition(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            for chunk in _parse_atomically(partial(parse_workbook, record["content"])):
                yield {"file": record["file"], "chunk_no": 0} | chunk

    return map_records(
        files.select("file", "content"), parse_partition, SHEET_CHUNK_SCHEMA
    )


def find_header_position(*aliases: str) -> Column:
    """Return the 1-based position of a sheet chunk's first header matching an alias, or null."""
    return array_min(
        map_keys(map_filter("header", lambda _, text: text.isin(*aliases)))
    )


def sheet_rows(chunks_df: DataFrame, headers: Mapping[str, Sequence[str]]) -> DataFrame:
    """Explode chunks into sheet rows, dropping rows whose selected cells are all empty.

    ``headers`` maps each output column to its header aliases. The result also includes
    ``file``, ``sheet_no`` and ``sheet_row``. Empty cells and missing columns are null.
    """
    positions = array(*[find_header_position(*aliases) for aliases in headers.values()])
    cell_exprs = [
        f"try_element_at(cells, places[{n}]) AS {name}"
        for n, name in enumerate(headers)
    ]
    return (
        chunks_df.withColumn("places", positions)
        .select("file", "sheet_no", "places", F.inline("rows"))
        .selectExpr("file", "sheet_no", "sheet_row", *cell_exprs)
        .dropna("all", subset=list(headers))
    )


@dataclass(frozen=True)
class WorkbookLayout:
    """A summary sheet whose last column is a count, followed by data sheets with drop-downs."""

    summary_name: str
    summary_header: Sequence[str]
    data_header: Sequence[str]
    choices: Mapping[str, Sequence[str]]

    def _drop_downs(self) -> tuple[dict[str, str], list[list[str]]]:
        """Return each column's list formula, and lookup rows for lists that cannot be inlined."""
        formulas, rows = {}, []
        for column, values in self.choices.items():
            inline = ",".join(values)
            if len(inline) > _MAX_INLINE_LIST or re.search(
                '[,"\x00-\x1f]', "".join(values)
            ):
                first = len(rows) + 1
                last = len(rows) + len(values)
                formulas[column] = f"{_CHOICES_SHEET}!$A${first}:$A${last}"
                rows += [[value] for value in values]
            elif values:
                formulas[column] = f'"{inline}"'
        return formulas, rows

    def pack(self, summary: list[list], data: Mapping[str, list[list]]) -> bytes:
        """Serialize a workbook. Data sheets are named by key, or numbered if invalid or in use."""
        formulas, choice_rows = self._drop_downs()
        summary_rows = [[*row[:-1], int(row[-1])] for row in summary]
        sheets = [(self.summary_name, [self.summary_header, *summary_rows], {})]
        used_names = {self.summary_name.lower(), _CHOICES_SHEET.lower(), "history"}
        fallback_names = (f"Sheet {n}" for n in count(1))
        for key, rows in data.items():
            name = key
            while not _SHEET_NAME_PATTERN.fullmatch(name) or name.lower() in used_names:
                name = next(fallback_names)
            used_names.add(name.lower())
            sheets.append((name, [self.data_header, *rows], formulas))
        return pack(
            [*sheets, (_CHOICES_SHEET, choice_rows, {})] if choice_rows else sheets
        )


def write_workbooks(rows: DataFrame, folder: str, layout: WorkbookLayout) -> DataFrame:
    """Write one workbook per ``path`` under ``folder``, on the executors.

    ``rows`` has ``owner``, ``path``, ``sheet`` (null for the summary) and the array ``cells``; the
    caller must ensure that each path's rows fit in one task. Sheets and rows are written in sorted
    order. Returns ``owner``, ``path`` and ``sheets``, the ordered data sheet keys. The files are
    written as a side effect of evaluating the result, so materialize it once.
    """
    target_folder = resolve_task_folder(rows.sparkSession, folder)

    def write_partition(records: Iterator[Record]) -> Iterator[Record]:
        for (path, owner), file_records in groupby(
            records, itemgetter("path", "owner")
        ):
            sheets = {
                sheet: [record["cells"] for record in sheet_records]
                for sheet, sheet_records in groupby(file_records, itemgetter("sheet"))
            }
            summary = sheets.pop(None, [])
            put_file(target_folder, path, layout.pack(summary, sheets))
            yield {"owner": owner, "path": path, "sheets": list(sheets)}

    partitioned_df = repartition_by_keys(
        rows.select("owner", "path", "sheet", "cells"), "path"
    )
    sorted_df = partitioned_df.sortWithinPartitions("path", "sheet", "cells")
    return map_records(
        sorted_df, write_partition, "owner STRING, path STRING, sheets ARRAY<STRING>"
    )


def read_binary_files(paths_df: DataFrame, folder: str) -> DataFrame:
    """Read each ``path`` under ``folder`` as ``file`` and ``content``, without listing files."""
    source_folder = resolve_task_folder(paths_df.sparkSession, folder)

    def read_partition(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            yield {
                "file": record["path"],
                "content": get_file(source_folder, record["path"]),
            }

    return map_records(
        repartition_by_keys(paths_df.select("path"), "path"),
        read_partition,
        "file STRING, content BINARY",
    )


def check_files_exist(paths_df: DataFrame, folder: str) -> DataFrame:
    """Add an ``is_there`` column indicating whether each ``path`` exists under ``folder``."""
    source_folder = resolve_task_folder(paths_df.sparkSession, folder)

    def check_partition(records: Iterator[Record]) -> Iterator[Record]:
        return (
            record | {"is_there": file_exists(source_folder, record["path"])}
            for record in records
        )

    return map_records(
        repartition_by_keys(paths_df, "path"),
        check_partition,
        f"{paths_df.schema.toDDL()}, is_there BOOLEAN",
    )


pickle_module_by_value(__name__)
