"""Data quality checks for the inputs and the master, and catalog documentation coverage reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    row_number,
    size,
    when,
    xxhash64,
)

from fieldlore.functions import rules
from fieldlore.functions.portal import column_id
from fieldlore.functions.text import (
    first_non_blank,
    normalize_key,
    normalize_prose,
    null_to_empty,
    or_null,
)
from fieldlore.operators import lookups as lists
from fieldlore.operators.frames import count_by, fill_blanks, filter_values, union_all
from fieldlore.operators.harvest import filter_views, get_latest_hits
from fieldlore.operators.joins import lookup_join
from fieldlore.operators.master import (
    attach_coordinators,
    flag_documented,
    build_master_base,
    filter_master_by_scope,
    build_public_dictionary,
    resolve_department,
)
from fieldlore.operators.submissions import ROW_ORDER


def profile_keys(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, blank keys and duplicate keys in each named one-column table, even if empty."""
    rows = union_all(
        df.select(
            lit(name).alias("input_name"), null_to_empty(df.columns[0]).alias("key")
        )
        for name, df in keys.items()
    )
    input_names = rows.sparkSession.range(1).select(
        explode(lit(list(keys))).alias("input_name")
    )
    key_counts = union_all(
        [
            count_by(rows, ["input_name", "key"], "n"),
            input_names.selectExpr("*", "'' AS key", "0L AS n"),
        ]
    )
    return key_counts.groupBy("input_name").agg(
        expr("sum(n) AS row_count"),
        expr("sum(if(key = '', n, 0)) AS blank_key_rows"),
        expr("count_if(key != '') AS distinct_keys"),
        expr("count_if(key != '' AND n > 1) AS repeated_keys"),
        expr("max(if(key = '', 0, n)) AS max_rows_per_key"),
    )


def find_integrity_violations(master: DataFrame, field_types: DataFrame) -> DataFrame:
    """Return one row per field and data dictionary rule that it violates."""
    rows = lookup_join(
        fill_blanks(master),
        field_types.withColumn("known_type", lit(True)),
        "field_type",
    )
    checks = {
        "bad_id": col("columnid") != column_id("datasetid", "api_key"),
        "missing_flag": expr(
            "do_not_process IS NULL OR global_field IS NULL OR privateordeleted IS NULL"
        ),
        "unknown_status": ~rules.has_status(rules.KNOWN_STATUSES),
        "unknown_type": isnull("known_type"),
        "complete_without_definition": (col("status") == rules.COMPLETE)
        & (col("field_definition") == ""),
        "wrong_documented_flag": rules.is_set("field_documented")
        != rules.is_documented(),
        "attachment_without_url": expr(
            "data_dictionary_attached AND attachment_url = ''"
        ),
    }
    violation = explode(
        array(*[when(is_violated, name) for name, is_violated in checks.items()])
    )
    return rows.select("columnid", violation.alias("problem"), "data_steward").where(
        "problem IS NOT NULL"
    )


def inventory_gaps(
    catalog: DataFrame, assets: DataFrame, register: DataFrame, master: DataFrame
) -> DataFrame:
    """Return the dataset ids that appear in some but not all of the four sources."""
    base_datasets = filter_values(
        assets, "asset_type", rules.DATASET_ASSET_TYPES
    ).where("derived_view = 'false'")
    sources = {
        "in_catalog": filter_views(
            get_latest_hits(catalog, "view_type", "flags")
        ).select("view_id"),
        "in_assets": base_datasets.select("u_id"),
        "in_register": register.select("dataset_id"),
        "in_master": master.select("datasetid"),
    }
    ids_by_source = union_all(
        ids.toDF("datasetid").withColumn("source", lit(name))
        for name, ids in sources.items()
    )
    return (
        ids_by_source.where(rules.is_valid_dataset_id())
        .groupBy("datasetid")
        .agg(
            *[expr(f"bool_or(source = '{name}') AS {name}") for name in sources],
            expr("count_if(source = 'in_master') AS master_fields"),
        )
        .where(f"NOT ({' AND '.join(sources)})")
    )


def unmapped_departments(
    fields: DataFrame, inventory: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Find unmapped department spellings in the catalog and suggest matches by normalised key."""
    datasets = count_by(
        build_master_base(fields), ["datasetid", "department_from_catalog"], "fields"
    )
    with_inventory = lookup_join(
        datasets, attach_coordinators(inventory, lookups), "datasetid"
    )
    spellings = (
        resolve_department(with_inventory, lookups)
        .where("department = '' AND department_from_catalog != ''")
        .groupBy(expr("department_from_catalog AS spelling"))
        .agg(expr("count(1) AS dataset_count"), expr("sum(fields) AS field_count"))
    )
    entries = lists.entries(lookups, "department_lookup").withColumn(
        "lookup_key", normalize_key("lookup_key")
    )
    suggestions = lists.get_latest_entries(
        entries.where("lookup_key != '' AND lookup_value != ''"),
        "key",
        "suggested_department",
    )
    return fill_blanks(
        lookup_join(
            spellings.withColumn("key", normalize_key("spelling")), suggestions, "key"
        ).drop("key")
    )


def documentation_coverage(master: DataFrame) -> DataFrame:
    """Count public fields by documentation category, per steward, per department and overall."""
    categories = (
        "global_fields",
        "defined_fields",
        "attached_fields",
        "undocumented_fields",
    )
    category_index = expr(
        "CASE WHEN global_field THEN 0 WHEN field_definition != '' THEN 1"
        " WHEN data_dictionary_attached THEN 2 ELSE 3 END"
    )
    # Pre-aggregate by dataset so that the rollup triples dataset rows rather than field rows.
    datasets = (
        filter_master_by_scope(master, "public")
        .withColumns(
            {
                "department": first_non_blank("department", "department_from_catalog"),
                "means": category_index,
            }
        )
        .groupBy("department", "data_steward", "datasetid")
        .agg(
            *[
                expr(f"count_if(means = {n}) AS {name}")
                for n, name in enumerate(categories)
            ]
        )
    )
    grain = "CASE grouping_id() WHEN 0 THEN 'steward' WHEN 1 THEN 'department' ELSE 'all' END"
    totals = datasets.rollup("department", "data_steward").agg(
        expr(f"{grain} AS grain"),
        expr("count(DISTINCT datasetid) AS dataset_count"),
        expr(f"sum({' + '.join(categories)}) AS field_count"),
        *[expr(f"sum({name}) AS {name}") for name in categories],
    )
    return fill_blanks(totals).selectExpr(
        "grain",
        "department",
        "data_steward",
        "dataset_count",
        "field_count",
        *categories,
        "(field_count - undocumented_fields) / field_count AS documented_share",
    )


def rank_undocumented_datasets(master: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each department's ``top_n`` public datasets by undocumented field count.

    Spark applies the row number limit in every task before the shuffle, so a department with
    very many datasets is not sorted in a single task.
    """
    rank_window = Window.partitionBy("department").orderBy(
        desc("undocumented_fields"), "datasetid"
    )
    return (
        build_public_dictionary(flag_documented(master))
        .where(rules.is_valid_dataset_id())
        .groupBy("department", "datasetid")
        .agg(
            expr("count(1) AS field_count"),
            expr("count_if(NOT field_documented) AS undocumented_fields"),
        )
        .where("undocumented_fields > 0")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "department", "place", "datasetid", "field_count", "undocumented_fields"
        )
    )


def profile_departments(master: DataFrame) -> DataFrame:
    """Estimate distinct counts and definition lengths per department using fixed-size sketches.

    The distinct counts have a standard error under 1%, and the quantiles' ranks are within 0.1%.
    """
    rows = master.select(
        null_to_empty("department").alias("department"),
        or_null("datasetid").alias("dataset"),
        or_null(normalize_key("field_name")).alias("name"),
        length(or_null("field_definition")).alias("length"),
    )
    stats = rows.groupBy("department").agg(
        expr("count(1) AS field_count"),
        expr("hll_sketch_estimate(hll_sketch_agg(dataset, 14)) AS dataset_count"),
        expr("hll_sketch_estimate(hll_sketch_agg(name, 14)) AS name_count"),
        expr("percentile_approx(length, array(0.5, 0.95), 1000) AS lengths"),
    )
    return stats.selectExpr(
        *stats.columns[:-1], "lengths[0] AS median_length", "lengths[1] AS p95_length"
    )


def frequent_definitions(master: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Return exact counts of normalised definitions with support of at least ``1 / inverse_support``.

    A first pass finds at most ``2 * inverse_support`` candidates with a frequent-items sketch of
    hashes. Only those are counted individually, so the long tail of unique texts is never shuffled.
    """
    texts = master.select(normalize_key("field_definition").alias("definition_text"))
    hashed = texts.where("definition_text != ''").withColumn(
        "code", xxhash64("definition_text")
    )
    candidates = hashed.stat.freqItems(["code"], 1 / (2 * inverse_support)).selectExpr(
        "explode(code_freqItems) AS code", "true AS candidate"
    )
    # Count non-candidate rows under a null key, because the threshold needs the overall total.
    counts = (
        lookup_join(hashed, candidates, "code")
        .groupBy(expr("if(candidate, definition_text, NULL) AS definition_text"))
        .agg(expr("count(1) AS estimated_fields"))
    )
    total = counts.selectExpr("sum(estimated_fields)").scalar()
    return counts.where(
        isnotnull("definition_text")
        & (col("estimated_fields") * inverse_support >= total)
    )


def find_definition_conflicts(
    master: DataFrame, portal: DataFrame, attachments: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Find fields whose definitions differ between sources, ignoring case and whitespace.

    ``portal`` and ``attachments`` have one ``field_definition`` per field; ``submissions`` holds
    the rows of stewards' workbooks.
    """
    latest_submissions = (
        submissions.where("submitted_at IS NOT NULL AND field_definition IS NOT NULL")
        .groupBy("columnid")
        .agg(expr(f"max_by(field_definition, {ROW_ORDER}) AS field_definition"))
    )
    sources = {
        "portal_definition": portal,
        "attachment_definition": attachments,
        "submitted_definition": latest_submissions,
    }
    definitions = union_all(
        df.where("field_definition != ''").selectExpr(
            "columnid", f"field_definition AS {name}"
        )
        for name, df in sources.items()
    )
    variants = array_remove(array_distinct(array(*map(normalize_prose, sources))), "")
    return (
        fill_blanks(
            definitions.where("columnid IS NOT NULL")
            .groupBy("columnid")
            .agg(*[F.max(name).alias(name) for name in sources])
        )
        .withColumn("variant_count", size(variants))
        .where("variant_count > 1")
        .join(master, "columnid", "left_semi")
    )
