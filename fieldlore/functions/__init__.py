"""Column expressions composed of Spark built-ins. A ``str`` argument is a column name."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
