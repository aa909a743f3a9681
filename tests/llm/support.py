"""Test helpers: synthetic text and the edge-case rows that every operator must handle."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

WORDS = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", "lmnrs", ["a", "en", "ö", ""])
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    version row fingerprint group score found words tokens window n_tokens bucket seed at passages
    remainder host payload range count first size start kept _block _their_doc_id
""".split()


def random_text(num_words, seed):
    """Generate ``num_words`` random words, grouped into ten-word sentences."""
    words = random.Random(seed).choices(WORDS, k=num_words)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, random_text(80, "repeated row")),
    (5, random_text(80, "repeated row")),
    (6, random_text(70, "shared id")),
    (6, random_text(70, "shared id, other text")),
    (None, random_text(60, "no id")),
    (None, None),
    (-(2**63), "日本語 😀 \x00 é ǅ İ ß <|endoftext|> ` it's"),
    (2**63 - 1, random_text(70_000, "very long")),
    (7, "x" * 30_000),
]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df):
    """Add columns whose names could collide with internal columns or require quoting."""
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def sample(folder, table):
    """Read a sample table as a list of dictionaries."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def to_multiset(rows):
    """Return rows as a sorted list of tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
