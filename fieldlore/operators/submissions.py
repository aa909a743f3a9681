"""Transform upload form responses into validated edits to the master table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    is_variant_null,
    isnull,
    lit,
    map_values,
    posexplode,
    size,
    when,
)

from fieldlore.functions import rules
from fieldlore.functions.documents import (
    elements,
    members,
    parse_json_object,
    get_json_string,
)
from fieldlore.functions.portal import upload_url
from fieldlore.functions.times import parse_time, utc_minute
from fieldlore.operators.frames import distinct_keys, count_non_null, union_all
from fieldlore.operators.joins import lookup_join

# Columns that a data steward fills in.
ANSWER_COLUMNS = ("field_definition", "field_alias", "field_type_flag")
# A row for an unknown field goes to manual review only if all of these columns are non-null.
NEW_FIELD_COLUMNS = (
    "columnid",
    "dataset_name",
    "field_name",
    "field_type",
    "field_definition",
)
ROW_KEY = ("file_id", "sheet_no", "sheet_row")
# Sort key that determines the order in which edits to the same field are applied.
ROW_ORDER = "struct(submitted_at, file_id, sheet_no, sheet_row)"
ROUTES = (
    "accepted",
    "untouched",
    "unmatched",
    "incomplete",
    "blocked",
    "no_time",
    "outdated",
)


def malformed_responses(responses: DataFrame) -> DataFrame:
    """Return the distinct responses whose answers are not a well-formed JSON object."""
    return responses.where(parse_json_object("responses").isNull()).distinct()


def explode_submission_files(responses: DataFrame, form_host: str) -> DataFrame:
    """Explode list answers into one row per file, keeping the other response columns.

    Parses ``submitted_at`` as a timestamp. Responses are not deduplicated, so this is stream-safe.
    """
    answers = responses.withColumn("submitted_at", parse_time("submitted_at")).select(
        "*",
        explode(members(parse_json_object("responses"))).alias("question_id", "answer"),
    )
    exploded = answers.select(
        "*", posexplode(elements("answer")).alias("place", "file")
    )
    files = exploded.withColumns(
        {
            "file_no": col("place") + 1,
            "file_id": get_json_string("file", "$.id"),
            "file_name": concat(
                get_json_string("file", "$.id"),
                lit("_"),
                get_json_string("file", "$.filename"),
            ),
        }
    )
    return (
        files.where("file_id != '' AND file_name IS NOT NULL")
        .withColumn("download_url", upload_url(form_host, "file_id"))
        .drop("responses", "answer", "place", "file")
    )


def get_submission_files(responses: DataFrame, form_host: str) -> DataFrame:
    """Deduplicate responses and extract their files; a file listed twice yields two rows."""
    distinct_responses = responses.select(
        "response_id", "submitted_at", "responses"
    ).distinct()
    return explode_submission_files(distinct_responses, form_host)


def flag_downloaded(files: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the submitted files with a flag indicating whether each was downloaded."""
    successful_downloads = downloads.where("file_bytes IS NOT NULL").selectExpr(
        "download_url", "true AS arrived"
    )
    return lookup_join(files, successful_downloads, "download_url").selectExpr(
        "response_id",
        "question_id",
        "file_no",
        "file_id",
        "file_name",
        "submitted_at",
        "arrived IS NOT NULL AS downloaded",
    )


def summarize_landed_files(files: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Summarize listing count, latest submission and download result per file ID and name."""
    listings = files.groupBy("download_url", "file_id", "file_name").agg(
        expr("count(1) AS times_listed"), expr("max(submitted_at) AS submitted_at")
    )
    digests = landed_files.selectExpr(
        "download_url",
        "bigint(length(file_bytes)) AS byte_count",
        "sha2(file_bytes, 256) AS content_sha256",
    )
    return lookup_join(listings, digests, "download_url").selectExpr(
        *listings.columns[1:],
        "byte_count IS NOT NULL AS downloaded",
        *digests.columns[1:],
    )


def deduplicate_uploads(files: DataFrame) -> DataFrame:
    """Return one row per uploaded file with its latest submission timestamp."""
    return files.groupBy("download_url", "file_id").agg(
        expr("max(submitted_at) AS submitted_at")
    )


def join_upload_metadata(sheet_rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Join workbook rows to their upload's ``file_id`` and ``submitted_at``."""
    value_columns = [
        name for name in sheet_rows.columns if name not in ("download_url", *ROW_KEY)
    ]
    return lookup_join(sheet_rows, uploads, "download_url", "inner").select(
        *ROW_KEY, "submitted_at", *value_columns
    )


def count_answers(responses: DataFrame) -> DataFrame:
    """Return each response's timestamp and its occurrence, answer and list answer counts."""
    answers = coalesce(map_values(members(parse_json_object("responses"))), array())
    non_null_answers = F.filter("answers", lambda answer: ~is_variant_null(answer))
    list_answers = F.filter("answers", lambda answer: elements(answer).isNotNull())
    answer_counts = responses.withColumn("answers", answers).select(
        "response_id",
        parse_time("submitted_at").alias("submitted_at"),
        size(non_null_answers).alias("answer_count"),
        size(list_answers).alias("list_answer_count"),
    )
    response_counts = answer_counts.groupBy(*answer_counts.columns).agg(
        expr("count(1) AS times_seen")
    )
    return response_counts.select(
        "response_id", "times_seen", *answer_counts.columns[1:]
    )


def route_submissions(submissions: DataFrame, master: DataFrame) -> DataFrame:
    """Add a ``route`` column containing ``accepted`` or the first applicable rejection reason.

    Each row is validated against the master independently of other rows. A previously submitted
    field accepts only newer rows, compared at minute precision.
    """
    editable_fields = master.where(rules.is_editable()).selectExpr(
        "columnid", "true AS editable", "status", "date_last_changed"
    )
    is_unmatched = isnull("editable")
    is_stale = utc_minute("submitted_at") <= utc_minute("date_last_changed")
    route = (
        when(count_non_null(ANSWER_COLUMNS) == 0, "untouched")
        .when(
            is_unmatched
            & (count_non_null(NEW_FIELD_COLUMNS) == len(NEW_FIELD_COLUMNS)),
            "unmatched",
        )
        .when(is_unmatched, "incomplete")
        .when(rules.has_status(rules.CLOSED_TO_SUBMISSIONS), "blocked")
        .when(isnull("submitted_at"), "no_time")
        .when(rules.has_status(rules.SUBMITTED) & is_stale, "outdated")
        .otherwise("accepted")
    )
    # Distinct IDs cannot be skewed, so a plain join is safe and preserves the master's bucketing.
    referenced_fields = editable_fields.join(
        distinct_keys(submissions, "columnid"), "columnid", "left_semi"
    )
    return lookup_join(submissions, referenced_fields, "columnid").select(
        *submissions.columns, route.alias("route")
    )


def build_upload_receipts(
    uploads: DataFrame,
    routed_rows: DataFrame,
    accepted_sheets: DataFrame,
    rejects: DataFrame,
) -> DataFrame:
    """Count the sheets read, sheets skipped and rows per route for each upload.

    ``accepted_sheets`` lists the usable sheets; ``rejects`` lists the unusable files and sheets.
    """
    sheet_events = union_all(
        [
            accepted_sheets.selectExpr("download_url", "'read' AS event"),
            rejects.selectExpr(
                "download_url", "if(sheet_no IS NULL, NULL, 'skipped') AS event"
            ),
        ]
    )
    sheet_counts = sheet_events.groupBy("download_url").agg(
        *[
            expr(f"count_if(event = '{event}') AS sheets_{event}")
            for event in ("read", "skipped")
        ]
    )
    row_counts = routed_rows.groupBy("file_id").agg(
        *[expr(f"count_if(route = '{route}') AS {route}_rows") for route in ROUTES]
    )
    receipts = uploads.join(sheet_counts, "download_url", "left").join(
        row_counts, "file_id", "left"
    )
    return receipts.drop("download_url").na.fill(0)


def get_unmatched_rows(routed_rows: DataFrame) -> DataFrame:
    """Return complete rows that match no editable field, for manual review."""
    return routed_rows.where("route = 'unmatched'").drop("route")


def merge_edits(edits: DataFrame) -> DataFrame:
    """Merge edits per field. Per-value sort keys make this idempotent and safe for late data."""
    latest_values = [
        expr(f"max({name}) AS {name}") for name in (*ANSWER_COLUMNS, "submitted_at")
    ]
    return edits.groupBy("columnid").agg(*latest_values)


def accepted_edits(routed_rows: DataFrame) -> DataFrame:
    """Return each field's latest accepted value per answer column, in ``merge_edits`` format."""
    versioned_columns = [
        f"if({name} IS NULL, NULL, struct({ROW_ORDER} AS place, {name} AS text)) AS {name}"
        for name in ANSWER_COLUMNS
    ]
    return merge_edits(
        routed_rows.where("route = 'accepted'").selectExpr(
            "columnid", *versioned_columns, "submitted_at"
        )
    )


def submission_patch(edits: DataFrame) -> DataFrame:
    """Convert edits to a master patch. An empty cell never overwrites an existing value."""
    return edits.select(
        "columnid",
        *[expr(f"{name}.text AS {name}") for name in ANSWER_COLUMNS],
        *rules.status_update_columns(rules.SUBMITTED_BY_STEWARD, col("submitted_at")),
        expr("if(field_definition IS NULL, NULL, true) AS field_documented"),
    )


def find_invalid_values(submissions: DataFrame, field_types: DataFrame) -> DataFrame:
    """Return one row per missing ID, duplicate ID or value outside the drop-down options."""
    duplicate_ids = (
        submissions.where("columnid IS NOT NULL")
        .groupBy("file_id", "columnid")
        .agg(
            expr("min(struct(sheet_no, sheet_row)) AS first_row"),
            expr("count(1) AS times"),
        )
        .where("times > 1")
    )
    flagged_rows = lookup_join(
        lookup_join(submissions, duplicate_ids, ["file_id", "columnid"]),
        field_types.withColumn("known_type", lit(True)),
        "field_type",
    ).withColumn("known_flag", col("field_type_flag").isin(*rules.TYPE_FLAGS))
    checks_sql = """stack(4,
        'missing_id', columnid, columnid IS NULL,
        'repeated_id', columnid, struct(sheet_no, sheet_row) > first_row,
        'bad_type', field_type, field_type IS NOT NULL AND known_type IS NULL,
        'bad_flag', field_type_flag, NOT known_flag
    ) AS (problem, bad_value, found)"""
    return flagged_rows.selectExpr(*ROW_KEY, checks_sql).where("found").drop("found")
