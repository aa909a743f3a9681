"""Jobs and reports for the workbooks that stewards submit through the upload form."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldlore.operators import submissions
from fieldlore.operators.frames import fill_blanks
from fieldlore.operators.lookups import get_lookup_keys
from fieldlore.plans.workspace import Downloads, Job, Workspace
from fieldlore.schemas import MASTER_TABLE
from fieldlore.scratch import materialize
from fieldlore.settings import DEFAULTS, Settings
from fieldlore.sources.sheets import read_workbook_sheets


class Uploads:
    """Workbooks referenced by form responses, deduplicated so each is fetched and parsed once."""

    def __init__(
        self,
        workspace: Workspace,
        responses: DataFrame | None = None,
        fetch: Callable[[DataFrame], Downloads] | None = None,
    ):
        responses = workspace["form_responses"] if responses is None else responses
        host = workspace.settings.form_host
        fetch = fetch or partial(
            workspace.downloads, url_column="download_url", host=host
        )
        self.files = submissions.get_submission_files(responses, host)
        self.distinct = materialize(submissions.deduplicate_uploads(self.files))
        self.downloads = fetch(self.distinct.select("download_url"))
        self.parsed = self.downloads.unpack(read_workbook_sheets)
        self.rows = submissions.join_upload_metadata(self.parsed.rows, self.distinct)

    def edits_and_rejects(self, master: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the accepted edits per field and the unmatched rows, joining the master once."""
        routed_df = submissions.route_submissions(self.rows, master)
        filtered_df = materialize(routed_df.where("route IN ('accepted', 'unmatched')"))
        return submissions.accepted_edits(filtered_df), submissions.get_unmatched_rows(
            filtered_df
        )


def list_submission_files(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every uploaded file with its download status, and quarantine malformed responses."""
    with Job("list_submission_files", spark, input_dir, settings) as job:
        job.save(
            "malformed_responses",
            submissions.malformed_responses(job["form_responses"]),
        )
        files_df = submissions.get_submission_files(
            job["form_responses"], settings.form_host
        )
        downloads = job.downloads(files_df, "download_url", settings.form_host)
        return submissions.flag_downloaded(files_df, downloads.files)


def read_steward_workbooks(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the rows of all dataset sheets, and quarantine unreadable files and skipped sheets."""
    with Job("read_steward_workbooks", spark, input_dir, settings) as job:
        uploads = Uploads(job)
        job.save("rejected_uploads", uploads.parsed.rejects)
        return uploads.rows


def route_submissions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each uploaded row may update the master, or why it is rejected."""
    workspace = Workspace(spark, input_dir, settings)
    routed_df = submissions.route_submissions(
        Uploads(workspace).rows, workspace[MASTER_TABLE]
    )
    return routed_df.select(*submissions.ROW_KEY, "columnid", "submitted_at", "route")


def upload_receipts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the sheet and row outcomes of each uploaded file for the steward who submitted it.

    A missing or unreadable file is reported with no sheets read.
    """
    workspace = Workspace(spark, input_dir, settings)
    uploads = Uploads(workspace)
    routed_df = submissions.route_submissions(uploads.rows, workspace[MASTER_TABLE])
    parsed = uploads.parsed
    return submissions.build_upload_receipts(
        uploads.distinct, routed_df, parsed.accepted, parsed.rejects
    )


def validate_submitted_values(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return uploaded rows that violate a drop-down rule or have a missing or duplicate field id."""
    workspace = Workspace(spark, input_dir, settings)
    field_types = get_lookup_keys(
        workspace["lookup_lists"], "field_types", "field_type"
    )
    return submissions.find_invalid_values(Uploads(workspace).rows, field_types)


def ingest_submissions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge edits from stewards' workbooks into the master where the field's status allows it.

    Each cell takes its latest submitted value, and an empty cell never clears an existing one.
    Rows for unknown fields and unreadable files are quarantined in separate tables. The master is
    not written if no row is accepted.
    """
    with Job("ingest_submissions", spark, input_dir, settings) as job:
        uploads = Uploads(job)
        edits_df, unmatched_df = uploads.edits_and_rejects(job[MASTER_TABLE])
        patch_df = submissions.submission_patch(edits_df)
        files_df = submissions.flag_downloaded(uploads.files, uploads.downloads.files)
        master_df, *_ = job.together(
            lambda: job.patch_master_through_json("submission_patch", patch_df),
            lambda: job.save("unmatched_submissions", unmatched_df),
            lambda: job.save("rejected_uploads", uploads.parsed.rejects),
            lambda: job.save_json("uploaded_files", files_df),
        )
        return fill_blanks(master_df, *patch_df.columns)
