"""DuckDB SQL fragments shared by the ``*_sql`` modules. All assume default settings."""

RUN_TIME = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"
SUBMITTED_STATUSES = "('Submitted by Steward', 'Submitted by Coordinator')"
CURATED_STATUSES = "('Complete', 'Submitted by Steward', 'Submitted by Coordinator')"
DONE_STATUSES = """('Complete', 'Do Not Process', 'Entered on Portal',
           'Submitted by Steward', 'Submitted by Coordinator')"""
IS_DOCUMENTED = "coalesce(global_field OR data_dictionary_attached OR field_definition <> '', false)"

MASTER_TEXT_COLUMNS = """
    datasetid dataset_name inventoryid field_name portal_field_type field_type api_key
    field_definition field_alias global_field_definition data_steward data_steward_name
    department_from_inventory department_from_catalog department data_coordinator
    attachment_url open_data_portal_url field_type_flag status nbeid
""".split()
MASTER_FLAG_COLUMNS = """
    global_field field_documented do_not_process privateordeleted data_dictionary_attached
""".split()


def coalesce_to_blank(*columns: str) -> str:
    """Build a select list that replaces nulls in the given columns with ``''``."""
    return ", ".join(f"coalesce({column}, '') AS {column}" for column in columns)


def normalize_text(expr: str) -> str:
    """Build SQL that lowercases a string and trims ASCII whitespace, treating null as ``''``."""
    whitespace = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    return f"lower(trim(coalesce({expr}, ''), {whitespace}))"


def last_non_blank(expr: str, order_by: str) -> str:
    """Build a SQL aggregate that returns the last non-empty string, ordered by ``order_by``."""
    return f"arg_max({expr}, {order_by}) FILTER ({expr} <> '')"


def parse_json_object(expr: str) -> str:
    """Build SQL that casts a string to JSON, or returns null if it is not a valid JSON object."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr}::JSON END"


def extract_json_string(document: str, path: str) -> str:
    """Build SQL that extracts the value at ``path``, or returns null if it is not a JSON string."""
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN {document} ->> '{path}' END"


def parse_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO timestamp or ``MM/DD/YYYY`` date as UTC, or returns null."""
    return rf"""timezone('UTC', CASE
        WHEN regexp_full_match({expr},
            '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?Z?')
            THEN try_cast(rtrim({expr}, 'Z') AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '\d\d/\d\d/\d{{4}}')
            THEN try_strptime({expr}, '%m/%d/%Y') END)"""


def select_lookup_entries(list_name: str) -> str:
    """Build a subquery selecting a lookup list as ``row_no``, ``k``, ``v`` and ``is_primary``."""
    return f"""(
        SELECT row_no, coalesce(lookup_key, '') AS k, coalesce(lookup_value, '') AS v, is_primary
        FROM lookup_lists WHERE list_name = '{list_name}')"""


FILLED_MASTER = f"SELECT * REPLACE ({coalesce_to_blank(*MASTER_TEXT_COLUMNS)}) FROM master_dictionary"

ASSIGNABLE_FIELDS = f"""
SELECT * FROM ({FILLED_MASTER})
WHERE NOT do_not_process AND NOT global_field AND NOT privateordeleted AND datasetid <> '#N/A'
"""
