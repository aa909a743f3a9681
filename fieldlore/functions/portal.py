"""Expressions for the IDs, URLs, types and attachments of the portal and the form service."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, split_part, try_element_at

from fieldlore.functions import ColumnOrName, as_column
from fieldlore.functions.documents import parse_json_object, get_json_string
from fieldlore.functions.text import null_to_empty

# Portal render types, grouped by the type label shown in the data dictionary.
RENDER_TYPES_BY_LABEL = {
    "text": ("text", "url", "html", "drop_down_list", "phone"),
    "numeric": ("number", "money", "percent"),
    "timestamp": ("calendar_date", "date"),
    "boolean": ("checkbox",),
    "blob": ("document", "photo"),
    "geometry: point": ("location", "point"),
    "geometry: line": ("line",),
    "geometry: polygon": ("polygon",),
    "geometry: multipoint": ("multipoint",),
    "geometry: multiline": ("multiline",),
    "geometry: multipolygon": ("multipolygon",),
}

DEPARTMENT_PATH = "$['Department Metrics']['Publishing Department']"


def column_id(dataset_id: ColumnOrName, api_name: ColumnOrName) -> Column:
    """Build a field's key as ``<dataset_id>_<api_name>``."""
    return concat(dataset_id, lit("_"), api_name)


def type_label(render_type: ColumnOrName) -> Column:
    """Map a render type to its data dictionary label, or null if the type is unknown."""
    pairs = ", ".join(
        f"'{name}', '{label}'"
        for label, names in RENDER_TYPES_BY_LABEL.items()
        for name in names
    )
    return try_element_at(expr(f"map({pairs})"), as_column(render_type))


def publishing_department(custom_fields: ColumnOrName) -> Column:
    """Extract the department from a view's custom fields, or ``''`` if missing or malformed."""
    return null_to_empty(
        get_json_string(parse_json_object(custom_fields), DEPARTMENT_PATH)
    )


def resource_url(host: str, dataset_id: ColumnOrName) -> Column:
    """Build the URL of a dataset's row data."""
    return concat(lit(f"http://{host}/resource/"), dataset_id)


def dataset_url(host: str, dataset_id: ColumnOrName) -> Column:
    """Build the URL of a dataset's portal page."""
    return concat(lit(f"https://{host}/d/"), dataset_id)


def document_url(
    host: str, endpoint: ColumnOrName, requested_id: ColumnOrName
) -> Column:
    """Build the API URL of a ``views`` or ``migrations`` document."""
    prefix = lit(f"https://{host}/api/")
    return concat(prefix, endpoint, lit("/"), requested_id, lit(".json"))


def attachment_url(
    host: str, dataset_id: ColumnOrName, file_id: ColumnOrName, file_name: ColumnOrName
) -> Column:
    """Build an attachment's download URL. Nothing is URL-encoded, matching the portal."""
    prefix = lit(f"https://{host}/api/views/")
    query = lit("?download=true&filename=")
    return concat(prefix, dataset_id, lit("/files/"), file_id, query, file_name)


def attachment_file_name(url: ColumnOrName) -> Column:
    """Extract the file name from an attachment URL, or ``''`` if it has none."""
    return split_part(null_to_empty(url), lit("&filename="), lit(2))


def upload_url(form_host: str, file_id: ColumnOrName) -> Column:
    """Build the download URL of a file uploaded through the form."""
    return concat(lit(f"https://{form_host}/attachments/"), file_id, lit("/download"))


def is_dictionary_name(file_name: ColumnOrName) -> Column:
    """Check whether a file follows the naming convention for data dictionaries."""
    return as_column(file_name).rlike("(?i)datadict")


def has_extension(file_name: ColumnOrName, extension: str) -> Column:
    """Check whether a file name ends with ``.<extension>``, ignoring case."""
    return as_column(file_name).rlike(rf"(?i)\.{extension}\z")
