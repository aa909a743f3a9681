"""Jobs that run each corpus operator on a directory of tables, using production settings.

The directory contains ``documents`` (``doc_id``, ``text``), ``pages`` (``page_id``, ``url``,
``html``), ``labels`` (``doc_id``, ``toxic``) and ``benchmark`` (``item_id``, ``text``), each stored
as ``<name>.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad

from fieldlore.llm.corpus import read_corpus_table, tokenizer_file
from fieldlore.llm.decontamination import contamination_report
from fieldlore.llm.main_text import extract_main_text
from fieldlore.llm.packing import plan_batches
from fieldlore.llm.passages import passage_report
from fieldlore.llm.quality import score_quality
from fieldlore.llm.simhash import find_near_duplicates
from fieldlore.llm.token_counts import count_tokens
from fieldlore.llm.token_shards import (
    read_token_shards,
    stored_lengths,
    write_token_shards,
)
from fieldlore.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from fieldlore.llm.warc import read_warc, write_warc
from fieldlore.scratch import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
SHARD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1_024
END_OF_DOCUMENT = 1
# The pages table has no fetch timestamp, and wall-clock time would make the files nondeterministic.
DEFAULT_CAPTURE_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def _documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents")


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context length."""
    tokenizer = tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(_documents(spark, input_dir), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def token_shards(
    spark: SparkSession,
    input_dir: str,
    files_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards, then read them back to report each document's offset and checksum."""
    output_dir = files_dir or new_scratch_path(spark)
    tokenizer = tokenizer_file(SHARD_TOKENIZER, tokenizer_dir)
    write_token_shards(
        _documents(spark, input_dir), output_dir, tokenizer, END_OF_DOCUMENT
    )
    stored_docs = read_token_shards(spark, output_dir, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def warc_archives(
    spark: SparkSession,
    input_dir: str,
    files_dir: str | None = None,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
) -> DataFrame:
    """Write the pages as WARC archives, then read them back to report their record metadata."""
    output_dir = files_dir or new_scratch_path(spark)
    write_warc(read_corpus_table(spark, input_dir, "pages"), output_dir, captured_at)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file",
    )
    return read_warc(spark, output_dir).select(*columns)


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(_documents(spark, input_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_corpus_table(spark, input_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``input_dir``, excluding the holdout set."""
    train_labels = read_corpus_table(spark, input_dir, "labels").where(~is_held_out())
    return fit_toxicity(_documents(spark, input_dir), train_labels)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scores = score_toxicity(
        _documents(spark, input_dir), toxicity_model(spark, input_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "n_clauses"
    )


def deduplicated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove and report long passages that already appear in an earlier document."""
    return passage_report(_documents(spark, input_dir))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the benchmark items leaked by each document."""
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    return contamination_report(_documents(spark, input_dir), benchmark)


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's quality metrics and combine rule votes into a keep/drop decision."""
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    scores = score_quality(_documents(spark, input_dir))
    return scores.select("doc_id", *base_columns, "kept", "p_good", "objections")


def training_batches(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign all tokens, as stored in the shards, to padded batches grouped by length."""
    tokenizer = tokenizer_file(SHARD_TOKENIZER, tokenizer_dir)
    return plan_batches(stored_lengths(_documents(spark, input_dir), tokenizer))
