"""Data dictionary statuses and the business rules for updating master rows.

Each definition source intentionally has its own list of protected statuses. The status
``Do Not Process`` is set manually and is unrelated to the computed ``do_not_process`` flag.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from fieldlore.functions.text import is_not_blank, null_to_empty

# Field review statuses.
FOR_REVIEW = "For Review by Steward"
ENTERED_ON_PORTAL = "Entered on Portal"
SUBMITTED_BY_STEWARD = "Submitted by Steward"
SUBMITTED_BY_COORDINATOR = "Submitted by Coordinator"
DO_NOT_PROCESS = "Do Not Process"
COMPLETE = "Complete"

SUBMITTED = (SUBMITTED_BY_STEWARD, SUBMITTED_BY_COORDINATOR)
# These definitions were manually written or approved, so portal descriptions don't overwrite them.
CURATED = (*SUBMITTED, COMPLETE)
CLOSED_TO_SUBMISSIONS = (DO_NOT_PROCESS, COMPLETE)
CLOSED_TO_REVIEW = (*SUBMITTED, *CLOSED_TO_SUBMISSIONS)
DONE = (ENTERED_ON_PORTAL, *CLOSED_TO_REVIEW)
KNOWN_STATUSES = ("", FOR_REVIEW, *DONE)

# Allowed values for a steward's "Field Type Flag" response.
TYPE_FLAGS = ("Category", "Unique")
# Spreadsheet error value left by a failed dataset ID lookup.
BAD_DATASET_ID = "#N/A"
# Asset types and view types that define their own fields.
DATASET_ASSET_TYPES = ("dataset", "esri map", "gis map")
DATASET_VIEW_TYPES = ("tabular", "geo")


def has_status(statuses: Sequence[str], column: str = "status") -> Column:
    """Check whether the status exactly matches one of ``statuses``, treating null as ``''``."""
    return null_to_empty(column).isin(*statuses)


def is_done(column: str = "status") -> Column:
    """Check whether the field needs no further action from the steward."""
    return has_status(DONE, column)


def is_set(flag: str) -> Column:
    """Check whether a boolean column is true, treating null as false."""
    return col(flag).eqNullSafe(True)


def is_valid() -> Column:
    """Check that the row's dataset ID is not ``BAD_DATASET_ID``; a null ID passes."""
    return ~col("datasetid").eqNullSafe(BAD_DATASET_ID)


def is_valid_dataset_id(column: str = "datasetid") -> Column:
    """Check that a dataset ID is neither blank nor ``BAD_DATASET_ID``."""
    return is_not_blank(column) & (col(column) != BAD_DATASET_ID)


def is_public() -> Column:
    """Match rows known to be public on the portal; rows with a null flag are excluded."""
    return col("privateordeleted") == lit(False)


def is_editable() -> Column:
    """Match rows whose text stewards may edit; rows with a null flag are excluded."""
    return is_valid() & ~col("do_not_process") & ~col("global_field")


def is_assignable() -> Column:
    """Match rows that stewards are asked to document."""
    return is_editable() & is_public()


def is_documented(count_attachments: bool = True) -> Column:
    """Check whether a field has a glossary term, its own definition or an attached dictionary."""
    has_definition = is_set("global_field") | is_not_blank("field_definition")
    return (
        has_definition | is_set("data_dictionary_attached")
        if count_attachments
        else has_definition
    )


def status_update_columns(status: str, changed_at: datetime | Column) -> list[Column]:
    """Return the status and timestamp columns that every patch uses to record a status change."""
    return [lit(status).alias("status"), lit(changed_at).alias("date_last_changed")]
