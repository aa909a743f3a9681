"""Query the manually maintained ``lookup_lists``. Duplicate keys resolve to the latest entry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, max_by

from fieldlore.functions.text import last_non_blank, normalize_key
from fieldlore.operators.frames import fill_blanks


def entries(lookups: DataFrame, list_name: str) -> DataFrame:
    """Return the entries of one lookup list, replacing null strings with ``''``."""
    return fill_blanks(lookups.where(col("list_name") == list_name)).drop("list_name")


def get_latest_entries(
    lookup_entries: DataFrame, key_alias: str, value_alias: str
) -> DataFrame:
    """Return the latest value for each lookup key, using the given column aliases."""
    return lookup_entries.groupBy(col("lookup_key").alias(key_alias)).agg(
        max_by("lookup_value", "row_no").alias(value_alias)
    )


def get_lookup_keys(lookups: DataFrame, list_name: str, key_alias: str) -> DataFrame:
    """Return a list's distinct keys. Blank keys are padding and are dropped so they never match."""
    keys = entries(lookups, list_name).where("lookup_key != ''")
    return keys.select(col("lookup_key").alias(key_alias)).distinct()


def get_primary_coordinators(lookups: DataFrame) -> DataFrame:
    """Return the latest primary ``data_coordinator`` with an email address per ``department``."""
    primary = entries(lookups, "coordinators").where("is_primary = 'Yes'")
    return primary.groupBy(expr("lookup_key AS department")).agg(
        last_non_blank("lookup_value", "row_no").alias("data_coordinator")
    )


def get_term_definitions(lookups: DataFrame) -> DataFrame:
    """Return each glossary ``term`` and its ``term_definition``."""
    return get_latest_entries(
        entries(lookups, "global_field_defs"), "term", "term_definition"
    )


def get_term_spellings(lookups: DataFrame, terms: DataFrame) -> DataFrame:
    """Map each ``field_name`` to its ``term``, ignoring entries whose term is not in ``terms``."""
    spellings = entries(lookups, "global_fields")
    matched = spellings.join(
        terms.selectExpr("term AS lookup_value"), "lookup_value", "left_semi"
    )
    return get_latest_entries(matched, "field_name", "term")


def get_global_names(lookups: DataFrame) -> DataFrame:
    """Return every glossary spelling and term as a normalized ``name``, even if undefined."""
    normalized_names = array(normalize_key("lookup_key"), normalize_key("lookup_value"))
    names = entries(lookups, "global_fields").select(
        explode(normalized_names).alias("name")
    )
    return names.where("name != ''").distinct()
