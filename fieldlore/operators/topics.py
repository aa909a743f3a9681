"""Cluster datasets into topics using the words in their names, fields and definitions.

No words are filtered out. Feature hashing keeps the model size independent of the vocabulary,
and common words are down-weighted by inverse document frequency (IDF) instead of being dropped.
"""

from functools import partial
from math import isqrt

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    row_number,
)
from pyspark.sql.types import StructType

from fieldlore.functions import rules
from fieldlore.operators.frames import count_by, fill_blanks
from fieldlore.operators.joins import lookup_join
from fieldlore.operators.learning import get_dataset_departments, extract_dataset_words
from fieldlore.scratch import (
    materialize,
    write_with_metrics,
    new_scratch_path,
    write_snapshot,
)
from fieldlore.session import run_concurrently

NUM_FEATURES = 1 << 15
# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
NUM_INITIALIZATIONS = 4
WORDS_PER_LABEL = 5
NO_TOPIC = -1


def _build_sparse_vectors(weights: DataFrame) -> tuple[DataFrame, int]:
    """Return a sparse vector of ``NUM_FEATURES`` summed weights per dataset, and the dataset count.

    Vectors are written directly in Spark's ``VectorUDT`` storage format to avoid a Python UDF.
    """
    feature_index = pmod(F.hash("word"), lit(NUM_FEATURES)).alias("slot")
    vector_structs = (
        weights.groupBy("datasetid", feature_index)
        .agg(expr("double(sum(weight)) AS weight"))
        .groupBy("datasetid")
        .agg(expr("sort_array(collect_list(struct(slot, weight))) AS filled"))
        .selectExpr(
            "datasetid",
            f"struct(0Y AS type, {NUM_FEATURES} AS size, filled.slot AS indices, filled.weight AS values)"
            " AS features",
        )
        .sortWithinPartitions("datasetid")
    )
    path = new_scratch_path(weights.sparkSession)
    dataset_count = write_with_metrics(
        vector_structs, lambda df: df.write.parquet(path)
    )["rows"]
    schema = StructType().add("datasetid", "string").add("features", VectorUDT())
    return weights.sparkSession.read.schema(schema).parquet(path), dataset_count


def _assign_topics(weights: DataFrame, num_topics: int) -> DataFrame:
    """Assign a ``topic_id`` to every dataset that has at least one word."""
    vectors, dataset_count = _build_sparse_vectors(weights)
    if min(dataset_count, num_topics) < 2:
        return vectors.selectExpr("datasetid", "0 AS topic_id")
    options = {
        "k": num_topics,
        "distanceMeasure": "cosine",
        "predictionCol": "topic_id",
        "maxIter": 12,
    }
    fit_tasks = [
        partial(KMeans(seed=seed, **options).fit, vectors)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(weights.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return materialize(best_model.transform(vectors).drop("features"))


def _label_topics(weights: DataFrame, assignments: DataFrame) -> DataFrame:
    """Label each topic with its top words by weight. Each task emits only its local top-k."""
    weight_window = Window.partitionBy("topic_id").orderBy(desc("weight"), "word")
    top_words = expr("sort_array(collect_list(struct(place, word))).word")
    return (
        lookup_join(weights, assignments, "datasetid")
        .groupBy("topic_id", "word")
        .agg(expr("sum(weight) AS weight"))
        .withColumn("place", row_number().over(weight_window))
        .where(col("place") <= WORDS_PER_LABEL)
        .groupBy("topic_id")
        .agg(array_join(top_words, ", ").alias("topic_label"))
    )


def dataset_topics(master: DataFrame, num_topics: int | None = None) -> DataFrame:
    """Return each dataset's topic, department, and total and undocumented field counts.

    Datasets are clustered by cosine distance between IDF-weighted word vectors, and each topic is
    labelled with its top words. Only datasets with no words get ``NO_TOPIC``. For large catalogs,
    the default number of topics grows logarithmically with the dataset count.
    """
    dataset_stats = (
        master.where(rules.is_valid_dataset_id())
        .groupBy("datasetid")
        .agg(
            expr("max(dataset_name) AS dataset_name"),
            expr("count(1) AS field_count"),
            count_if(~rules.is_documented()).alias("undocumented_fields"),
        )
        .join(get_dataset_departments(master), "datasetid")
    )
    datasets, dataset_words = run_concurrently(
        master.sparkSession,
        lambda: write_snapshot(dataset_stats),
        lambda: materialize(extract_dataset_words(master)),
    )
    # Scale to integer thousandths so sums do not depend on row order; round up to avoid zeros.
    weight_sql = f"ceil(1000 * bit_count(sources) * ln({datasets.count + 1} / holders)) AS weight"
    with_doc_frequency = lookup_join(
        dataset_words, count_by(dataset_words, ["word"], "holders"), "word"
    )
    weights = materialize(
        with_doc_frequency.selectExpr("datasetid", "word", weight_sql)
    )
    default_num_topics = min(isqrt(datasets.count), 3 * datasets.count.bit_length())
    assignments = _assign_topics(weights, num_topics or default_num_topics)
    labelled = lookup_join(assignments, _label_topics(weights, assignments), "topic_id")
    descriptive_columns = (
        "datasetid",
        "dataset_name",
        "department",
        "topic_id",
        "topic_label",
    )
    dataset_topics = datasets.rows.join(labelled, "datasetid", "left").na.fill(
        {"topic_id": NO_TOPIC}
    )
    return fill_blanks(
        dataset_topics, *descriptive_columns, "field_count", "undocumented_fields"
    )
