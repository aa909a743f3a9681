"""Parse field definitions from workbooks: attached data dictionaries and data steward uploads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, size, when

from fieldlore.functions.portal import has_extension
from fieldlore.operators.frames import fill_blanks
from fieldlore.operators.joins import lookup_join
from fieldlore.schemas import SHEET_HEADERS, SUMMARY_SHEET
from fieldlore.scratch import materialize
from fieldlore.sources.workbooks import find_header_position, read_sheets, sheet_rows

# Data dictionary template: sheet name, header row, minimum header count and columns to read.
TEMPLATE_SHEET = "DataDictionary"
TEMPLATE_HEADER_ROW = 5
TEMPLATE_MIN_HEADERS = 4
TEMPLATE_HEADERS = {"field_name": ["Field Name"], "field_definition": ["Definition"]}

UPLOAD_HEADERS = {
    column: [column, display_name] for column, display_name in SHEET_HEADERS.items()
}


@dataclass(frozen=True)
class ParsedWorkbooks:
    """Three DataFrames derived from a single parse of the workbooks.

    Attributes:
        rows: Rows from the valid sheets, with their file's ``download_url``.
        accepted: ``download_url`` and ``sheet_no`` of each valid sheet, including empty ones.
        rejects: Invalid files and sheets, with a ``reason``.
    """

    rows: DataFrame
    accepted: DataFrame
    rejects: DataFrame


def _to_file_rows(downloads: DataFrame) -> DataFrame:
    return downloads.selectExpr("download_url AS file", "file_bytes AS content")


def _build_parsed_workbooks(
    chunks_df: DataFrame, headers: dict[str, list[str]], wanted: DataFrame | None
) -> ParsedWorkbooks:
    if wanted is not None:
        chunks_df = lookup_join(
            chunks_df, wanted.selectExpr("download_url AS file"), "file", "left_semi"
        )
    chunks_df = materialize(chunks_df)
    valid_df = chunks_df.where("error IS NULL")
    return ParsedWorkbooks(
        rows=sheet_rows(valid_df, headers).withColumnRenamed("file", "download_url"),
        accepted=valid_df.where("chunk_no = 0").selectExpr(
            "file AS download_url", "sheet_no"
        ),
        rejects=chunks_df.where("error IS NOT NULL AND chunk_no = 0").selectExpr(
            "file AS download_url", "sheet_no", "sheet_name", "error AS reason"
        ),
    )


def read_template_sheet(
    downloads: DataFrame, wanted: DataFrame | None = None
) -> ParsedWorkbooks:
    """Read field names and definitions from downloaded ``.xlsx`` files that match the template.

    The optional ``wanted`` filter is applied after parsing to avoid shuffling file contents.
    """
    workbooks_df = _to_file_rows(downloads.where(has_extension("download_url", "xlsx")))
    chunks_df = read_sheets(workbooks_df, TEMPLATE_HEADER_ROW, only=TEMPLATE_SHEET)
    header_error = when(
        size("header") < TEMPLATE_MIN_HEADERS,
        f"fewer than {TEMPLATE_MIN_HEADERS} headers on row {TEMPLATE_HEADER_ROW}",
    )
    for (header,) in TEMPLATE_HEADERS.values():
        header_error = header_error.when(
            find_header_position(header).isNull(), f"no header {header}"
        )
    validated_df = chunks_df.withColumn("error", coalesce("error", header_error))
    parsed = _build_parsed_workbooks(validated_df, TEMPLATE_HEADERS, wanted)
    return ParsedWorkbooks(
        fill_blanks(parsed.rows.drop("sheet_no")), parsed.accepted, parsed.rejects
    )


def read_workbook_sheets(
    downloads: DataFrame, wanted: DataFrame | None = None
) -> ParsedWorkbooks:
    """Read all dataset sheets from data steward workbooks. Empty cells are read as null."""
    chunks_df = read_sheets(_to_file_rows(downloads), header_row=1, skip=SUMMARY_SHEET)
    header_error = when(
        find_header_position(*UPLOAD_HEADERS["columnid"]).isNull(), "no columnid header"
    )
    return _build_parsed_workbooks(
        chunks_df.withColumn("error", coalesce("error", header_error)),
        UPLOAD_HEADERS,
        wanted,
    )
