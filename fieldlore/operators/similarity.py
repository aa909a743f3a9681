"""Exact similarity joins that use signature-based blocking to avoid all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, levenshtein

from fieldlore.operators.frames import count_by, union_all
from fieldlore.operators.joins import lookup_join, tiled_join
from fieldlore.operators.sequences import rank_within
from fieldlore.scratch import materialize
from fieldlore.session import run_concurrently

# For groups with up to this many names, comparing all pairs is cheaper than building signatures.
SMALL_GROUP_THRESHOLD = 16
# Maximum name length and set size for the more selective signature schemes, whose signature
# count grows quadratically with the length or size.
SHORT_NAME_THRESHOLD = 64
SMALL_SET_THRESHOLD = 64

# Hash each variant of the name with up to two deletions; out-of-range positions delete nothing.
_DELETION_SIGNATURES_SQL = """
    flatten(transform(sequence(1, n + 1), i ->
        transform(sequence(i + 1, greatest(n + 1, i + 1)), j ->
            xxhash64(concat(
                substr(name, 1, i - 1), substr(name, i + 1, j - i - 1), substr(name, j + 1))))))
"""
# Two edits leave at least one of three segments intact, shifted by at most two positions.
_SEGMENT_SIGNATURES_SQL = """
    flatten(transform(sequence(n - {slack}, n + {slack}), m ->
        flatten(transform(sequence(-{slack}, {slack}), shift ->
            transform(sequence(0, 2), k ->
                xxhash64(m, k, substr(name, k * int(m / 3) + 1 + shift, int(m / 3))))))))
"""


def match_within_two_edits(
    left: DataFrame,
    right: DataFrame,
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Find pairs of names in the same group with a Levenshtein distance of at most 2.

    Both inputs must have distinct ``group`` and ``name`` rows. Returns ``group``, ``left_name``,
    ``right_name`` and ``distance``.
    """
    group_sizes = count_by(right, ["group"], "names")

    def build_signatures(names: DataFrame, alias: str, slack: int) -> DataFrame:
        signatures_sql = f"""
            if(names <= {small_group_threshold}, array(0L), array_distinct(concat(
                if(n - {slack} <= {SHORT_NAME_THRESHOLD}, {_DELETION_SIGNATURES_SQL}, array()),
                if(n + {slack} > {SHORT_NAME_THRESHOLD}, {_SEGMENT_SIGNATURES_SQL.format(slack=slack)}, array()))))
        """
        with_sizes = lookup_join(names, group_sizes, "group", "inner").withColumn(
            "n", length("name")
        )
        return with_sizes.selectExpr(
            "group", f"name AS {alias}", f"explode({signatures_sql}) AS signature"
        )

    # Any number of long names can share a segment signature, so the join key may be skewed.
    join_inputs = run_concurrently(
        left.sparkSession,
        lambda: materialize(build_signatures(left, "left_name", 2)),
        lambda: materialize(build_signatures(right, "right_name", 0)),
    )
    candidates = tiled_join(*join_inputs, ["group", "signature"])
    distance = levenshtein("left_name", "right_name", 2)
    return (
        candidates.drop("signature")
        .withColumn("distance", distance)
        .where("distance >= 0")
        .distinct()
    )


def group_equal_sets(item_tokens: DataFrame, min_size: int = 1) -> DataFrame:
    """Group items with identical token sets, given distinct ``item`` and ``token`` rows.

    Returns ``item``, ``size`` and ``twin``, the smallest item with the same set. Sets are compared
    by an order-independent 128-bit fingerprint, which avoids collecting their tokens.
    """
    fingerprints = (
        item_tokens.groupBy("item")
        .agg(
            count("*").alias("size"),
            expr("bit_xor(xxhash64(1, token)) AS high"),
            expr("bit_xor(xxhash64(2, token)) AS low"),
        )
        .where(col("size") >= min_size)
    )
    representatives = fingerprints.groupBy("size", "high", "low").agg(
        F.min("item").alias("twin")
    )
    return lookup_join(fingerprints, representatives, ["size", "high", "low"]).select(
        "item", "size", "twin"
    )


def _build_prefix_signatures(item_tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Build prefix-filter signatures such that any two similar sets share at least one.

    With tokens sorted by ascending frequency, the first two tokens that similar sets share fall in
    both prefixes. Small sets use pairs of prefix tokens, which stay selective even when every token
    is frequent; large sets use single tokens. ``most`` is the upper bound on the overlap, assuming
    the signature contains the first shared tokens.
    """
    with_frequency = lookup_join(
        item_tokens, count_by(item_tokens, ["token"], "uses"), "token"
    )
    ranked = rank_within(with_frequency, ["item"], ["uses", "token"]).where("uses > 1")
    tokens = ranked.selectExpr(
        "item",
        "group_size AS size",
        "group_size - place AS after",
        "xxhash64(token) AS code",
    )
    numerator, denominator = threshold.as_integer_ratio()

    single_tokens = tokens.where(
        f"size * {denominator} > {SMALL_SET_THRESHOLD * numerator} AND (after + 1) * {denominator} >= size * {numerator}"
    )
    prefix_tokens = tokens.where(
        f"size <= {SMALL_SET_THRESHOLD} AND (after + 2) * {denominator} >= size * {numerator}"
    )
    token_pairs = (
        prefix_tokens.groupBy("item", "size")
        .agg(expr("collect_list(struct(after, code)) AS early"))
        .selectExpr("*", "explode(early) AS one")
        .selectExpr("*", "explode(early) AS two")
        .where("one.after > two.after")
    )
    return union_all(
        [
            single_tokens.selectExpr(
                "code AS signature", "item", "size", "after + 1 AS most"
            ),
            token_pairs.selectExpr(
                "xxhash64(one.code, two.code) AS signature",
                "item",
                "size",
                "two.after + 2 AS most",
            ),
        ]
    )


def _find_similar_distinct_sets(
    item_tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``a``, ``b``, ``shared`` and ``either`` for similar pairs of deduplicated sets."""
    numerator, denominator = threshold.as_integer_ratio()

    def build_overlap_predicate(overlap: str, total_size: str) -> str:
        return f"{overlap} * {numerator + denominator} >= ({total_size}) * {numerator}"

    signatures = materialize(_build_prefix_signatures(item_tokens, threshold))
    smaller_sets = signatures.where(build_overlap_predicate("most", "2 * size")).toDF(
        "signature", "a", "size_a", "most_a"
    )
    larger_sets = signatures.toDF("signature", "b", "size_b", "most_b")
    candidates = materialize(
        tiled_join(larger_sets, smaller_sets, ["signature"])
        .where("size_a < size_b OR (size_a = size_b AND a < b)")
        .where(build_overlap_predicate("least(most_a, most_b)", "size_a + size_b"))
        .selectExpr("a", "b", "size_a + size_b AS sizes")
        .distinct()
    )
    tokens_of_a = tiled_join(candidates, item_tokens.toDF("a", "token"), ["a"])
    shared_tokens = tokens_of_a.join(
        item_tokens.toDF("b", "token"), ["b", "token"], "left_semi"
    )
    verified_pairs = count_by(shared_tokens, ["a", "b", "sizes"], "shared").where(
        build_overlap_predicate("shared", "sizes")
    )
    return verified_pairs.selectExpr("a", "b", "shared", "sizes - shared AS either")


def find_similar_sets(
    item_tokens: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of items whose sets have a Jaccard similarity of at least ``threshold``.

    ``item_tokens`` must have distinct ``item`` and ``token`` rows. Returns ``item_a`` < ``item_b``,
    the ``shared`` token count and the ``similarity``. Identical sets are deduplicated before the
    search and expanded afterwards. Uses the prefix, length and positional filters of Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("the threshold must be above 1/2 and at most 1")
    item_tokens = materialize(item_tokens.select("item", "token"))
    items = materialize(group_equal_sets(item_tokens, min_size))
    distinct_sets = lookup_join(
        item_tokens, items.where("item = twin").select("item"), "item", "left_semi"
    )
    near_duplicates = _find_similar_distinct_sets(materialize(distinct_sets), threshold)
    exact_duplicates = items.where("item != twin").selectExpr(
        "twin AS a", "twin AS b", "size AS shared", "size AS either"
    )

    pairs = materialize(union_all([near_duplicates, exact_duplicates.distinct()]))
    for side in "ab":
        pairs = tiled_join(
            items.selectExpr(f"twin AS {side}", f"item AS item_{side}"), pairs, [side]
        )
    return pairs.where("a != b OR item_a < item_b").selectExpr(
        "least(item_a, item_b) AS item_a",
        "greatest(item_a, item_b) AS item_b",
        "shared",
        "shared / either AS similarity",
    )
