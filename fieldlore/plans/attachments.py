"""Jobs and reports for the data dictionaries that publishers attach to their datasets."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldlore.functions.portal import has_extension
from fieldlore.operators import attachments
from fieldlore.operators.frames import distinct_keys, fill_blanks
from fieldlore.operators.lookups import get_global_names
from fieldlore.plans.workspace import Downloads, Job, Workspace
from fieldlore.schemas import ATTACHMENTS_TABLE, MASTER_TABLE
from fieldlore.scratch import materialize
from fieldlore.session import run_concurrently
from fieldlore.settings import DEFAULTS, Settings
from fieldlore.sources.sheets import ParsedWorkbooks, read_template_sheet

# Store the patch as a table because some control characters do not round-trip through CSV.
_PATCH_TABLE = "attachment_patch_rows"
_REJECTS_TABLE = "rejected_dictionaries"


def _read_workbooks(workspace: Workspace, attached_files: DataFrame) -> ParsedWorkbooks:
    """Download and parse each ``.xlsx`` attachment once."""
    xlsx_files = attached_files.where(has_extension("attachment_url", "xlsx"))
    return workspace.downloads(xlsx_files, "attachment_url").unpack(read_template_sheet)


class AttachmentComparison:
    """Compare attached data dictionaries with their datasets' fields in the master.

    Attachments are classified once for all reports. Few datasets have a usable workbook, so the
    master is also filtered to those datasets once and materialized as ``fields``.
    """

    def __init__(self, workspace: Workspace):
        self.tables = workspace
        master = workspace[MASTER_TABLE]
        worklist = materialize(attachments.build_attachment_worklist(master))
        self.parsed = _read_workbooks(workspace, worklist)
        self.classified = materialize(
            attachments.classify_attachments(worklist, self.parsed.accepted)
        )
        self.workbooks = attachments.filter_usable_workbooks(self.classified)
        self.fields, self.entries = run_concurrently(
            workspace.spark,
            lambda: materialize(
                attachments.select_comparison_fields(master, self.workbooks)
            ),
            lambda: attachments.get_dataset_entries(self.workbooks, self.parsed.rows),
        )

    @cached_property
    def _glossary(self) -> DataFrame:
        return get_global_names(self.tables["lookup_lists"])

    def patch(self) -> DataFrame:
        """Build a master patch that applies workbook definitions and marks the fields complete."""
        run_time = self.tables.settings.run_time
        return attachments.match_attachment_fields(self.fields, self.entries, run_time)

    def match_report(self) -> DataFrame:
        """Report how well each workbook matches its dataset."""
        return attachments.match_report(
            self.fields, self.workbooks, self.entries, self._glossary
        )

    def gaps(self) -> DataFrame:
        """Return one row per field that a workbook omits or leaves undefined."""
        inputs = (self.fields, self.workbooks, self.entries)
        return attachments.find_definition_gaps(*inputs, self._glossary)

    def only_in_attachment(self) -> DataFrame:
        """Return the sheet rows that match no field."""
        return attachments.only_in_attachment(self.fields, self.entries, self._glossary)

    def of_kind(self, kind: str) -> DataFrame:
        """Return the attachments with the given ``file_kind``."""
        return self.classified.where(col("file_kind") == kind).drop("file_kind")


def read_dictionary_sheets(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read entries from downloaded workbooks that match the template and quarantine the rest."""
    with Job("read_dictionary_sheets", spark, input_dir, settings) as job:
        downloads = Downloads(
            job.recorded_files(), table_bytes=job.size("downloaded_files")
        )
        parsed = downloads.unpack(read_template_sheet)
        job.save("rejected_dictionaries", parsed.rejects)
        return parsed.rows


def classify_attachments(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify attached dictionaries as usable workbooks, PDFs or other files for manual review."""
    workspace = Workspace(spark, input_dir, settings)
    worklist = materialize(
        attachments.build_attachment_worklist(workspace[MASTER_TABLE])
    )
    return attachments.classify_attachments(
        worklist, _read_workbooks(workspace, worklist).accepted
    )


def attachment_match_report(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the matched entries and dataset fields for each usable workbook."""
    return AttachmentComparison(Workspace(spark, input_dir, settings)).match_report()


def fields_only_in_master(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fields that are missing or undefined in their dataset's workbook."""
    comparison = AttachmentComparison(Workspace(spark, input_dir, settings))
    return attachments.only_in_master(comparison.gaps())


def fields_only_in_attachment(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the workbook entries that match no field in their dataset."""
    return AttachmentComparison(
        Workspace(spark, input_dir, settings)
    ).only_in_attachment()


def attachment_near_matches(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find workbook entries that fuzzy-match a field name at an edit distance of one or two."""
    comparison = AttachmentComparison(Workspace(spark, input_dir, settings))
    return attachments.find_fuzzy_matches(comparison.fields, comparison.entries)


def overlooked_dictionaries(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find attached workbooks that define fields of their dataset but are unused by the master.

    Dictionaries are identified by file name, and only one per dataset is read. This report parses
    all other workbooks to find those that were misnamed, skipped or recently added.
    """
    workspace = Workspace(spark, input_dir, settings)
    worklist = attachments.build_attachment_worklist(workspace[MASTER_TABLE])
    unused_workbooks = materialize(
        attachments.find_unused_workbooks(workspace[ATTACHMENTS_TABLE], worklist)
    )
    entries = attachments.get_dataset_entries(
        unused_workbooks, _read_workbooks(workspace, unused_workbooks).rows
    )
    return attachments.count_definable_fields(workspace[MASTER_TABLE], entries).select(
        *attachments.ATTACHMENT_KEY,
        "named_as_dictionary",
        "matched_fields",
        "undefined_fields",
    )


def _store_comparison(job: Job) -> None:
    """Write the patch, rejects and reports, unless a previous attempt already wrote them all."""
    reports = {
        "attachment_match_report": AttachmentComparison.match_report,
        "fields_only_in_master": AttachmentComparison.gaps,
        "fields_only_in_attachment": AttachmentComparison.only_in_attachment,
        "pdf_attachments": partial(AttachmentComparison.of_kind, kind="pdf"),
        "other_attachments": partial(AttachmentComparison.of_kind, kind="other"),
    }
    if all(
        job.store.has_written(name) for name in (_PATCH_TABLE, _REJECTS_TABLE, *reports)
    ):
        return
    comparison = AttachmentComparison(job)

    def export_report(name: str) -> None:
        job.save_csv(name, reports[name](comparison))

    job.together(
        lambda: job.save(_PATCH_TABLE, comparison.patch()),
        lambda: job.save(_REJECTS_TABLE, comparison.parsed.rejects),
        *[partial(export_report, name) for name in reports],
    )


def reconcile_attachments(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge definitions from attached workbooks into the master and report unmatched records.

    Fields defined by a workbook are marked ``Complete`` unless they already are. The patch and
    reports are exported as CSV first, so only a successful run modifies the master. If only the
    final merge fails, a restart applies the stored patch without parsing the workbooks again.
    """
    with Job("reconcile_attachments", spark, input_dir, settings) as job:
        _store_comparison(job)
        patch = job[_PATCH_TABLE]
        export_result = job.save_csv("attachment_patch", patch)
        patched_rows = job.patch_master(patch, source_count=export_result.written_count)
        return fill_blanks(patched_rows, *patch.columns, "field_documented")


def download_attachments(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Download all attachments and report each file's download status, size and checksum.

    Files are stored as rows in a landing table keyed by URL, because millions of small files
    would overload the file system and their names are neither unique nor safe.
    """
    with Job("download_attachments", spark, input_dir, settings) as job:
        urls = materialize(distinct_keys(job[ATTACHMENTS_TABLE], "attachment_url"))
        successful_downloads = (
            job.downloads(urls, "attachment_url", settings.host).picked().dropna()
        )
        landed_files = job.save(
            "landed_attachments", successful_downloads.toDF("attachment_url", "content")
        )
        digests = landed_files.selectExpr(
            "attachment_url",
            "true AS downloaded",
            "bigint(length(content)) AS byte_count",
            "sha2(content, 256) AS content_sha256",
        )
        return job.save(
            "attachment_downloads",
            urls.join(digests, "attachment_url", "left").na.fill(False),
        )
