"""String expressions. *Blank* means null or ``''``; whitespace-only strings are not blank."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    upper,
    when,
)

from fieldlore.functions import ColumnOrName, as_column

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def or_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_not_blank(text: ColumnOrName) -> Column:
    """Check that text is not blank. Never returns null and supports Parquet predicate pushdown."""
    column = as_column(text)
    return column.isNotNull() & (column != "")


def first_non_blank(*texts: ColumnOrName) -> Column:
    """Return the first non-blank value, or ``''`` if all are blank."""
    return coalesce(*map(or_null, texts[:-1]), texts[-1], lit(""))


def last_non_blank(text: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate to the non-blank value with the highest ``order_by``, or null if there is none."""
    return max_by(text, when(is_not_blank(text), as_column(order_by)))


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace; ``trim`` would leave tabs and line breaks."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def normalize_key(text: ColumnOrName) -> Column:
    """Strip and lowercase a manually entered name for comparison, treating null as ``''``."""
    return lower(strip(null_to_empty(text)))


def normalize_prose(text: ColumnOrName) -> Column:
    """Collapse runs of ASCII whitespace to a single space, then apply ``normalize_key``."""
    return normalize_key(regexp_replace(text, r"\s+", " "))


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def strip_non_ascii(text: ColumnOrName) -> Column:
    """Remove non-ASCII characters (code points above 127)."""
    return regexp_replace(text, r"[^\x00-\x7F]", "")


def escape_html(text: ColumnOrName) -> Column:
    """Remove non-ASCII characters and escape the text for use as HTML element content."""
    escaped = strip_non_ascii(text)
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def split_words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words; ``zipCode`` and ``ZIP_CODE`` yield the same tokens."""
    spaced = regexp_replace(null_to_empty(text), r"(?<=\p{Ll})(?=\p{Lu})", " ")
    return regexp_extract_all(lower(spaced), lit(r"\p{L}+"), 0)
