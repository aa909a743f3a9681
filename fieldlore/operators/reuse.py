"""Find existing definitions that can be reused for another field or dataset."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from fieldlore.functions import rules
from fieldlore.functions.text import (
    is_not_blank,
    normalize_key,
    null_to_empty,
    or_null,
    strip,
)
from fieldlore.operators.frames import (
    count_by,
    fill_blanks,
    get_latest_per_key,
    union_all,
)
from fieldlore.operators.graphs import connected_components, resolve_roots
from fieldlore.operators.joins import lookup_join
from fieldlore.operators.maintenance import stale_fields
from fieldlore.operators.master import filter_master_by_scope
from fieldlore.operators.sequences import rank_within
from fieldlore.operators.similarity import group_equal_sets, find_similar_sets
from fieldlore.operators.stewards import open_fields
from fieldlore.scratch import materialize

# Schemas with fewer field names match by chance too often.
MIN_SCHEMA_NAMES = 5


def suggest_definitions(master: DataFrame) -> DataFrame:
    """Suggest the most common donor definition for each open field that has no definition.

    Donors are curated public fields with the same name and type in other datasets. To avoid a
    pairwise join of fields and donors, definitions are ranked once per name and type. Each dataset
    then subtracts its own votes and rescores only the top definition, those it uses itself, and
    the one ranked just below each of those. The best definition it does not use is always included.
    """
    match_keys = ["name", "field_type"]
    normalized_name = normalize_key("field_name")
    dataset_keys = [*match_keys, "datasetid"]
    donors = (
        filter_master_by_scope(master, "public")
        .withColumn("name", normalized_name)
        .where(
            rules.has_status(rules.CURATED)
            & (strip("field_definition") != "")
            & (col("name") != "")
        )
    )
    dataset_votes = materialize(
        count_by(donors, [*dataset_keys, "field_definition"], "own_votes")
    )
    total_votes = dataset_votes.groupBy(*match_keys, "field_definition").agg(
        expr("sum(own_votes) AS all_votes")
    )
    ranked = materialize(
        rank_within(total_votes, match_keys, [desc("all_votes"), "field_definition"])
    )

    targets = (
        open_fields(master)
        .where("field_definition = ''")
        .withColumn("name", normalized_name)
    )
    donor_counts = ranked.groupBy(*match_keys).agg(expr("sum(all_votes) AS all_donors"))
    targets = lookup_join(
        targets.select("columnid", *dataset_keys), donor_counts, match_keys, "inner"
    )
    own_and_next_ranks = lookup_join(
        dataset_votes, ranked, [*match_keys, "field_definition"]
    ).selectExpr(
        *dataset_keys, "stack(2, place, own_votes, place + 1, 0L) AS (place, own_votes)"
    )
    candidates = (
        union_all(
            [
                own_and_next_ranks,
                targets.selectExpr(*dataset_keys, "1L AS place", "0L AS own_votes"),
            ]
        )
        .groupBy(*dataset_keys, "place")
        .agg(expr("sum(own_votes) AS own_votes"))
    )
    best_definitions = (
        lookup_join(candidates, ranked, [*match_keys, "place"], "inner")
        .groupBy(*dataset_keys)
        .agg(
            expr(
                "min(struct(own_votes - all_votes AS against, field_definition)) AS best"
            ),
            expr("sum(own_votes) AS own_donors"),
        )
    )
    return (
        lookup_join(targets, best_definitions, dataset_keys, "inner")
        .where("best.against < 0")
        .selectExpr(
            "columnid",
            "best.field_definition AS suggested_definition",
            "-best.against AS votes",
            "all_donors - own_donors AS donor_count",
        )
    )


def detect_renamed_fields(master: DataFrame, fields: DataFrame) -> DataFrame:
    """Match stale fields that have a definition one-to-one with new fields, by dataset and name."""
    keyed = fields.where(is_not_blank("columnid")).selectExpr(
        "columnid", "row_no", "systemid AS datasetid", "field_name"
    )
    new_fields = get_latest_per_key(keyed, ["columnid"], "row_no").join(
        master, "columnid", "left_anti"
    )

    def filter_unique_names(df: DataFrame, *columns: str) -> DataFrame:
        return (
            df.withColumn("name", normalize_key("field_name"))
            .where("datasetid != '' AND name != ''")
            .groupBy("datasetid", "name")
            .agg(
                expr("count(1) AS fields"),
                *[expr(f"max({name}) AS {name}") for name in columns],
            )
            .where("fields = 1")
            .drop("fields")
        )

    preserved_columns = ("field_definition", "field_alias", "status")
    before = filter_unique_names(
        stale_fields(master, fields).withColumnRenamed("columnid", "old_columnid"),
        "old_columnid",
        *preserved_columns,
    )
    after = filter_unique_names(
        new_fields.withColumnRenamed("columnid", "new_columnid"), "new_columnid"
    )
    pairs = before.where("field_definition != ''").join(after, ["datasetid", "name"])
    return fill_blanks(
        pairs, "old_columnid", "new_columnid", "datasetid", *preserved_columns
    )


def _get_schema_tokens(master: DataFrame) -> DataFrame:
    """Return distinct pairs of dataset id (``item``) and normalised field name (``token``)."""
    names = master.where(rules.is_valid_dataset_id()).select(
        expr("datasetid AS item"), normalize_key("field_name").alias("token")
    )
    return names.where("token != ''").distinct()


def similar_schemas(
    master: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all dataset pairs whose field names have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(_get_schema_tokens(master), threshold, MIN_SCHEMA_NAMES)
    return pairs.toDF("dataset_a", "dataset_b", "shared_names", "name_overlap")


def dataset_families(master: DataFrame, inventory: DataFrame) -> DataFrame:
    """Group datasets connected by identical schemas or shared inventory entries.

    Datasets that share a schema or entry get an edge to its minimum dataset id, not to each other.
    """
    datasets = master.where(rules.is_valid_dataset_id()).select("datasetid").distinct()
    inventory_entries = inventory.where(is_not_blank("inventory_id")).selectExpr(
        "inventory_id", "dataset_id AS datasetid"
    )
    matched_entries = lookup_join(inventory_entries, datasets, "datasetid", "left_semi")
    representatives = matched_entries.groupBy("inventory_id").agg(
        expr("min(datasetid) AS twin")
    )
    edges = [
        lookup_join(matched_entries, representatives, "inventory_id").selectExpr(
            "datasetid AS item", "twin"
        ),
        group_equal_sets(_get_schema_tokens(master), MIN_SCHEMA_NAMES).drop("size"),
    ]
    components = connected_components(union_all(edges)).withColumnRenamed(
        "node", "datasetid"
    )
    return datasets.join(components, "datasetid", "left").selectExpr(
        "datasetid",
        "coalesce(component, datasetid) AS family_id",
        "coalesce(size, 1) AS family_size",
    )


def resolve_view_lineage(assets: DataFrame) -> DataFrame:
    """Resolve each derived view's root asset and the nearest steward in its lineage."""
    nodes = assets.select(
        expr("u_id AS node"),
        or_null("parent_uid").alias("parent"),
        or_null("data_steward_email").alias("value"),
    )
    return resolve_roots(nodes.distinct()).select(
        expr("node AS u_id"),
        "outcome",
        expr("top AS root_id"),
        expr("int(hops) AS hops"),
        null_to_empty("value").alias("effective_steward"),
    )
