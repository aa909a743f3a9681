"""A text classifier that is trained, cross-validated and applied using only counts and joins.

The model is a noisy-OR: each token independently lowers the probability that a label is *not*
correct. Because it is count-based, all folds are trained in one aggregation, by subtracting a
fold's own counts from the totals, and neither labels nor vocabulary need to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    when,
    zeroifnull,
)

from fieldlore.operators.frames import union_all
from fieldlore.operators.joins import lookup_join
from fieldlore.scratch import materialize, write_snapshot
from fieldlore.session import get_shuffle_partitions

# Sentinel token present exactly once in every example. Its counts are the overall label counts.
ANY = 0
NUM_FOLDS = 5
# A token is evidence for a label only if at least this fraction of its occurrences have that
# label; rarer pairs are treated as noise.
MIN_LABEL_SHARE = 0.05
# Pseudo-count added to each token, distributed according to the label priors.
SMOOTHING = 2
# Frequent labels already accumulate more evidence, so the prior gets only a small weight.
PRIOR_WEIGHT = 0.1
# Tokens compress so well that byte size underestimates the work, so size tasks by token count.
TOKENS_PER_TASK = 2_000_000
# Number of most frequent tokens whose weights are broadcast. The rest are too rare to cause skew.
COMMON_TOKENS = 5_000


def _count_training_tokens(labelled: DataFrame) -> DataFrame:
    """Count token-label pairs outside each ``fold`` as ``n``; fold ``NUM_FOLDS`` uses all rows."""
    count_exprs = ", ".join(
        f"count_if(fold != {fold})" for fold in range(NUM_FOLDS + 1)
    )
    fold_counts = labelled.groupBy("token", "label").agg(
        expr(f"array({count_exprs}) AS counts")
    )
    return fold_counts.selectExpr(
        "token", "label", "posexplode(counts) AS (fold, n)"
    ).where("n > 0")


def _fit_model(token_counts: DataFrame) -> DataFrame:
    """Compute each fold's ``weight`` per token and label, and each label's prior ``base`` score.

    Weights are integers scaled by 1e6, so their sums do not depend on row order. The ``ANY`` row
    holds the most frequent label and ``mass``, the sum of all labels' base scores.
    """
    totals = token_counts.groupBy("token", "fold").agg(expr("sum(n) AS total"))
    with_totals = lookup_join(token_counts, totals, ["token", "fold"])
    priors = with_totals.where(f"token = {ANY}").selectExpr(
        "fold", "label", "n / total AS prior", f"pow(n / total, {PRIOR_WEIGHT}) AS base"
    )
    complement_ratio = (
        f"(total - n + {SMOOTHING} * (1 - prior)) / (total + {SMOOTHING}) / (1 - prior)"
    )
    token_weights = (
        lookup_join(with_totals, priors, ["fold", "label"])
        .where(
            f"token != {ANY} AND n >= total * {MIN_LABEL_SHARE} AND n > total * prior"
        )
        .selectExpr(
            "fold",
            "token",
            "label",
            "base",
            f"bigint(-1e6 * ln({complement_ratio})) AS weight",
        )
    )
    defaults = (
        priors.groupBy("fold")
        .agg(expr("max(struct(base, label)) AS usual"), expr("sum(base) AS mass"))
        .selectExpr("fold", f"{ANY}L AS token", "usual.*", "0L AS weight", "mass")
    )
    return union_all([token_weights, defaults])


def _score_examples(
    examples: DataFrame, model: DataFrame, num_partitions: int
) -> DataFrame:
    """Score each example's candidate labels, in ``num_partitions`` partitions keyed by ``id``.

    Weights of common tokens are broadcast and summed within the example's partition. Only rare
    tokens need a shuffle join.
    """
    token = explode("tokens").alias("token")
    join_keys = ["fold", "token"]
    token_counts = examples.select(token).groupBy("token").count()
    top_tokens = token_counts.orderBy(desc("count"), "token").limit(COMMON_TOKENS)
    common_tokens = broadcast(materialize(top_tokens.select("token")))
    columns = "id", expr("label AS known"), "fold", token
    common_rows = (
        examples.repartition(num_partitions, "id")
        .select(*columns)
        .join(common_tokens, "token", "left_semi")
    )
    rare_rows = examples.select(*columns).join(common_tokens, "token", "left_anti")
    weighted_dfs = (
        common_rows.join(
            broadcast(model.join(common_tokens, "token", "left_semi")),
            join_keys,
            "left",
        ),
        rare_rows.repartition(num_partitions, *join_keys).join(
            model.repartition(num_partitions, *join_keys), join_keys, "left"
        ),
    )

    def sum_weights(df: DataFrame) -> DataFrame:
        aggregations = expr("sum(weight) AS weight"), expr("max(mass) AS mass")
        return df.groupBy("id", "known", "label", "base").agg(*aggregations)

    partial_sums = union_all(
        sum_weights(df.where(f"label IS NOT NULL OR token = {ANY}"))
        for df in weighted_dfs
    )
    totals = sum_weights(partial_sums.repartition(num_partitions, "id"))
    return totals.withColumn("score", expr("weight / 1e6 + ln(base)"))


def predict_out_of_fold(examples: DataFrame) -> DataFrame:
    """Predict a label for every example, using a model trained without its group's labels.

    Args:
        examples: Each ``id`` with its ``group``, its ``label`` or null, and an array of distinct
            ``tokens`` that includes ``ANY``. The tokens of one id may be spread over several rows.

    Returns:
        ``id``, ``label``, ``predicted`` and a ``confidence`` from 0 to 1. The last two are null
        only if no other group has a label to train on.
    """
    labelled_group = expr("if(label IS NULL, NULL, group)")
    snapshot = write_snapshot(
        examples,
        first=F.min(labelled_group),
        last=F.max(labelled_group),
        tokens=zeroifnull(F.sum(array_size("tokens"))),
    )
    # Pin two groups to different folds, so a small set of groups cannot all hash to the same fold.
    fold = (
        when(isnull("label"), NUM_FOLDS)
        .when(col("group") == snapshot.metrics["first"], 0)
        .when(col("group") == snapshot.metrics["last"], 1)
        .otherwise(pmod(F.hash("group"), lit(NUM_FOLDS)))
    )
    with_folds = snapshot.rows.withColumn("fold", fold)
    labelled = with_folds.where("label IS NOT NULL").withColumn(
        "token", explode("tokens")
    )
    model = materialize(_fit_model(materialize(_count_training_tokens(labelled))))
    min_partitions = snapshot.metrics["tokens"] // TOKENS_PER_TASK

    predictions = (
        _score_examples(
            with_folds,
            model,
            max(min_partitions, get_shuffle_partitions(examples.sparkSession)),
        )
        .groupBy("id", "known")
        .agg(
            expr("max(struct(score, label)) AS best"),
            expr("max(mass) + sum(exp(least(score, 600)) - base) AS mass"),
        )
    )
    return predictions.selectExpr(
        "id",
        "known AS label",
        "best.label AS predicted",
        "bround(exp(least(best.score, 600)) / mass, 6) AS confidence",
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled example count, correct prediction count and accuracy."""
    return predictions.selectExpr(
        "count(label) AS labelled",
        "count_if(label = predicted) AS predicted_right",
        "try_divide(count_if(label = predicted), count(label)) AS held_out_accuracy",
    )
