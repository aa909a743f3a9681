"""Summarise usage of the shared glossary, and find candidate terms and synonyms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2, unhex

from fieldlore.functions import rules
from fieldlore.functions.text import normalize_key, or_null
from fieldlore.operators import lookups as lists
from fieldlore.operators.frames import (
    count_by,
    fill_blanks,
    get_mode_per_key,
    union_all,
)
from fieldlore.operators.graphs import connected_components
from fieldlore.operators.joins import lookup_join
from fieldlore.operators.master import filter_master_by_scope


def glossary_usage(master: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count the public fields, datasets, types and near misses for each term.

    A near miss is a field whose name matches the term only after normalisation.
    """
    terms = lists.get_lookup_keys(lookups, "global_field_defs", "term")
    spellings = lists.get_term_spellings(lookups, terms).where("field_name != ''")
    fields = filter_master_by_scope(master, "public")
    usage_counts = (
        lookup_join(fields, spellings, "field_name", "inner")
        .groupBy("term")
        .agg(
            expr("count(1) AS field_count"),
            expr("count(DISTINCT datasetid) AS dataset_count"),
            expr("count(DISTINCT nullif(field_type, '')) AS type_count"),
        )
    )
    name = normalize_key("field_name").alias("name")
    unmatched = lookup_join(fields, spellings, "field_name", "left_anti").select(name)
    near_misses = lookup_join(
        unmatched, spellings.select(name, "term").distinct(), "name", "inner"
    )
    near_miss_counts = count_by(near_misses, ["term"], "near_miss_count")
    return (
        terms.join(usage_counts, "term", "left")
        .join(near_miss_counts, "term", "left")
        .na.fill(0)
    )


def glossary_candidates(
    master: DataFrame,
    lookups: DataFrame,
    min_datasets: int = 3,
    min_departments: int = 2,
) -> DataFrame:
    """Find field names shared across datasets and departments but missing from the glossary."""
    public_fields = master.where(
        rules.is_public() & rules.is_valid_dataset_id()
    ).select(
        normalize_key("field_name").alias("name"),
        "datasetid",
        or_null("department").alias("department"),
        or_null("field_type").alias("usual_type"),
        # Count distinct definitions by hash to avoid shuffling long text values.
        unhex(sha2(or_null("field_definition"), 256)).alias("definition"),
    )
    local_fields = lookup_join(
        public_fields.where("name != ''"),
        lists.get_global_names(lookups),
        "name",
        "left_anti",
    )
    candidates = (
        local_fields.groupBy("name")
        .agg(
            expr("count(1) AS field_count"),
            expr("count(DISTINCT datasetid) AS dataset_count"),
            expr("count(DISTINCT department) AS department_count"),
            expr("count(DISTINCT definition) AS definition_count"),
        )
        .where(
            f"dataset_count >= {min_datasets} AND department_count >= {min_departments}"
        )
    )
    with_types = candidates.join(
        get_mode_per_key(local_fields, ["name"], "usual_type"), "name", "left"
    )
    return fill_blanks(with_types).withColumnRenamed("name", "field_name")


def group_synonyms(master: DataFrame, lookups: DataFrame) -> DataFrame:
    """Group the names linked by aliases and glossary entries, directly or transitively."""

    def build_edges(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
        return df.select(
            normalize_key(src_column).alias("a"), normalize_key(dst_column).alias("b")
        )

    edges = union_all(
        [
            build_edges(master, "field_name", "field_alias"),
            build_edges(
                lists.entries(lookups, "global_fields"), "lookup_key", "lookup_value"
            ),
        ]
    )
    groups = connected_components(edges.where("a != '' AND b != ''"))
    return groups.toDF("field_name", "group_name", "group_size")
