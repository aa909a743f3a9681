"""Plan training batches that minimise padding.

Every sequence is padded to the length of its bucket. The bucket lengths are optimal for the whole
corpus: they are computed by dynamic programming over the sequence length histogram, which has at
most ``max_length`` rows. Each bucket is then split into batches that fit a token budget.
"""

from collections import deque
from collections.abc import Mapping
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from fieldlore.llm.columns import bucketize, long_array, index_array
from fieldlore.llm.corpus import doc_id
from fieldlore.operators.joins import lookup_join
from fieldlore.operators.sequences import rank_within
from fieldlore.scratch import materialize

MAX_LENGTH = 2_048
BUCKETS = 16
TOKEN_BUDGET = 65_536


def _add_bucket(
    costs: dict[int, int], lengths: list[int], cum_counts: list[int]
) -> tuple[dict[int, int], dict[int, int]]:
    """Run one DP step, returning the minimum costs with one more bucket and its start indices.

    ``costs[i]`` is the minimum padded size of the ``cum_counts[i]`` sequences with the ``i``
    shortest lengths. A bucket from ``i`` to ``j`` adds
    ``lengths[j] * (cum_counts[j] - cum_counts[i])``, a line in ``lengths[j]``. Keeping only the
    lower envelope of those lines (the convex hull trick) makes the step run in linear time.
    """

    def padded_size(start: int, end: int) -> int:
        return costs[start] + lengths[end] * (cum_counts[end] - cum_counts[start])

    def is_dominated(a: int, b: int, c: int) -> bool:
        delta_ab = costs[b] - costs[a]
        delta_bc = costs[c] - costs[b]
        return delta_ab * (cum_counts[c] - cum_counts[b]) >= delta_bc * (
            cum_counts[b] - cum_counts[a]
        )

    envelope, starts = deque(), {}
    for end in range(min(costs) + 1, len(lengths)):
        if end - 1 in costs:
            while len(envelope) > 1 and is_dominated(
                envelope[-2], envelope[-1], end - 1
            ):
                envelope.pop()
            envelope.append(end - 1)
        while len(envelope) > 1 and padded_size(envelope[1], end) < padded_size(
            envelope[0], end
        ):
            envelope.popleft()
        starts[end] = envelope[0]
    return {end: padded_size(start, end) for end, start in starts.items()}, starts


def optimal_bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending bucket lengths that minimise padding for a histogram."""
    lengths = [0, *sorted(histogram)]
    cum_counts = [0, *accumulate(histogram[length] for length in lengths[1:])]
    costs, backpointers = {0: 0}, []
    for _ in range(min(buckets, len(histogram))):
        costs, starts = _add_bucket(costs, lengths, cum_counts)
        backpointers.append(starts)
    bucket_lengths, end = [], len(histogram)
    for starts in reversed(backpointers):
        bucket_lengths.append(lengths[end])
        end = starts[end]
    return bucket_lengths[::-1]


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    """Split each document into sequences of ``max_length`` tokens; the last may be shorter."""
    total_tokens = col("n_tokens").cast("long")
    piece_indices = index_array(ceil(total_tokens / max_length).cast("int"))
    start = col("piece").cast("long") * max_length
    return lengths_df.select(
        doc_id(), "n_tokens", explode(piece_indices).alias("piece")
    ).select(
        "doc_id",
        "piece",
        start.alias("token_start"),
        least(total_tokens - start, lit(max_length)).cast("int").alias("n_tokens"),
    )


def plan_batches(
    lengths_df: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Assign every token to exactly one batch, given each document's ``doc_id`` and ``n_tokens``.

    Returns one row per sequence with ``doc_id``, ``piece``, ``token_start``, ``n_tokens``,
    ``bucket``, ``bucket_length``, ``padding``, ``batch_id`` and ``slot``. Indices are zero-based.
    A padded batch has at most ``token_budget`` tokens, and only the last batch in a bucket can be
    partial. ``seed`` sets the random order within each bucket, including among equal lengths.

    Documents longer than ``max_length`` are split into multiple sequences. Documents with a null
    or zero token count produce none. Null ids and duplicate rows are packed like any other row.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "there must be a bucket, and the budget must hold the longest sequence"
        )
    sequences_df = materialize(_split_into_sequences(lengths_df, max_length))
    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    bucket_lengths = optimal_bucket_lengths(histogram, buckets)
    batch_sizes = [token_budget // length for length in bucket_lengths]
    bucket_counts = [
        sum(n for length, n in histogram.items() if lower < length <= upper)
        for lower, upper in pairwise([0, *bucket_lengths])
    ]
    batch_offsets = [
        0,
        *accumulate(-(-n // size) for n, size in zip(bucket_counts, batch_sizes)),
    ]

    bucketed_df = sequences_df.withColumns(
        {
            "bucket": bucketize(col("n_tokens"), bucket_lengths),
            "lot": xxhash64("doc_id", "piece", lit(seed)),
        }
    )
    ranked_df = rank_within(
        bucketed_df, ["bucket"], ["lot", "doc_id", "piece", "n_tokens"]
    )
    bucket_length, batch_size, batch_offset = (
        get(long_array(values), "bucket")
        for values in (bucket_lengths, batch_sizes, batch_offsets)
    )
    index_in_bucket = col("place") - 1
    return ranked_df.select(
        *sequences_df.columns,
        "bucket",
        bucket_length.cast("int").alias("bucket_length"),
        (bucket_length - col("n_tokens")).cast("int").alias("padding"),
        (batch_offset + call_function("div", index_in_bucket, batch_size)).alias(
            "batch_id"
        ),
        (index_in_bucket % batch_size).cast("int").alias("slot"),
    )


def build_padded_batches(
    plan_df: DataFrame, tokens_df: DataFrame, pad_id: int
) -> DataFrame:
    """Build the planned batches of padded ``input_ids``, with ``doc_ids`` and unpadded ``lengths``.

    ``tokens_df`` must have one row of ``token_ids`` per ``doc_id``, as from ``read_token_shards``.
    """
    per_document_df = plan_df.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("sequences")
    )
    sequence_ids = F.slice(
        "token_ids", col("token_start").cast("int") + 1, col("n_tokens")
    )
    padded_ids = concat(sequence_ids, array_repeat(lit(pad_id), col("padding"))).alias(
        "ids"
    )
    sequence = struct("slot", "doc_id", "n_tokens", padded_ids)
    return (
        lookup_join(per_document_df, tokens_df.select("doc_id", "token_ids"), "doc_id")
        .select("token_ids", inline("sequences"))
        .groupBy("batch_id", "bucket_length")
        .agg(sort_array(collect_list(sequence)).alias("s"))
        .selectExpr(
            "batch_id",
            "bucket_length",
            "s.doc_id AS doc_ids",
            "s.n_tokens AS lengths",
            "s.ids AS input_ids",
        )
    )
