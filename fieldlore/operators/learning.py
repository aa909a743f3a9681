"""Predict type flags, type labels and departments from tokenized names and definitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    transform,
    when,
    xxhash64,
)

from fieldlore.functions import rules
from fieldlore.functions.text import null_to_empty, or_null, split_words
from fieldlore.operators.classifier import ANY, predict_out_of_fold
from fieldlore.operators.frames import (
    count_by,
    fill_blanks,
    repartition_by_keys,
    union_all,
)
from fieldlore.operators.joins import lookup_join

EXAMPLE_COLUMNS = ("id", "group", "label")
# Text columns used to build a dataset's features.
TEXT_COLUMNS = ("dataset_name", "field_name", "field_definition")


def _encode_tagged_tokens(tag: str, texts: Column) -> Column:
    """Hash an array of strings to token ids, namespaced by ``tag``."""
    return transform(texts, lambda text: xxhash64(lit(tag), text))


def _predict_for_fields(
    master: DataFrame, label: Column, *categorical_columns: str
) -> DataFrame:
    """Predict ``label`` from each field's words, full names and the last word of each name.

    The last word is a separate feature because it is the most informative.
    """
    name_columns = ("field_name", "api_key")
    fields = master.select(
        expr("columnid AS id"),
        null_to_empty("datasetid").alias("group"),
        label.alias("label"),
        "field_definition",
        *name_columns,
        *categorical_columns,
    )
    tokenized = repartition_by_keys(fields, "id").withColumns(
        {name: split_words(name) for name in (*name_columns, "field_definition")}
    )
    features = {
        "text": col("field_definition"),
        "word": concat(*name_columns),
        "name": array(*[array_join(name, " ") for name in name_columns]),
        **{name: F.slice(name, -1, 1) for name in name_columns},
        **{name: array(null_to_empty(name)) for name in categorical_columns},
    }
    tokens = concat(
        array(lit(ANY)),
        *[_encode_tagged_tokens(*feature) for feature in features.items()],
    )
    return predict_out_of_fold(
        tokenized.select(*EXAMPLE_COLUMNS, array_distinct(tokens).alias("tokens"))
    )


def predict_type_flags(master: DataFrame) -> DataFrame:
    """Return out-of-fold predictions of whether each field is a category or a unique identifier."""
    flag = col("field_type_flag")
    return _predict_for_fields(
        master, when(flag.isin(*rules.TYPE_FLAGS), flag), "field_type"
    )


def predict_field_types(master: DataFrame, field_types: DataFrame) -> DataFrame:
    """Return out-of-fold predictions of each field's type label from its names and definition."""
    known_types = field_types.withColumn("listed_type", col("field_type"))
    return _predict_for_fields(
        lookup_join(master, known_types, "field_type"), col("listed_type")
    )


def get_dataset_departments(master: DataFrame) -> DataFrame:
    """Return each dataset's most frequent ``department``, or null; ties go to the smallest name."""
    rows = fill_blanks(
        master.where(rules.is_valid_dataset_id()), "datasetid", "department"
    )
    sort_key = expr("struct(department = '', -votes, department)")
    grouped_counts = count_by(rows, rows.columns, "votes").groupBy("datasetid")
    return grouped_counts.agg(
        or_null(min_by("department", sort_key)).alias("department")
    )


def extract_dataset_words(master: DataFrame) -> DataFrame:
    """Return each distinct ``word`` per dataset, with a ``sources`` bitmask of ``TEXT_COLUMNS``."""
    texts = master.where(rules.is_valid_dataset_id()).select(
        "datasetid", posexplode(array(*TEXT_COLUMNS)).alias("source", "text")
    )
    return (
        texts.where("text != ''")
        .distinct()
        .withColumn("word", explode(split_words("text")))
        .groupBy("datasetid", "word")
        .agg(expr("bit_or(shiftleft(1, source)) AS sources"))
    )


def predict_departments(master: DataFrame) -> DataFrame:
    """Return out-of-fold predictions of each dataset's department from its name and field text."""
    examples = get_dataset_departments(master).selectExpr(
        "datasetid AS id", "datasetid AS group", "department AS label"
    )
    # Keep one row per word, since a dataset's vocabulary can be very large.
    token_exprs = [
        f"if(getbit(sources, {n}) = 1, xxhash64({n}, word), NULL)"
        for n in range(len(TEXT_COLUMNS))
    ]
    tokens = extract_dataset_words(master).selectExpr(
        "datasetid AS id", f"array_compact(array({', '.join(token_exprs)})) AS tokens"
    )
    labeled_tokens = lookup_join(tokens, examples, "id", "inner")
    return predict_out_of_fold(
        union_all([labeled_tokens, examples.withColumn("tokens", array(lit(ANY)))])
    )
