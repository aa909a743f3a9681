"""Tests that buckets minimize padding and batches contain each token once within the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from fieldlore.llm import jobs
from fieldlore.llm.packing import (
    build_padded_batches,
    optimal_bucket_lengths,
    plan_batches,
)
from tests.llm.support import to_multiset, with_conflicting_columns

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def padded_size(histogram, bucket_lengths):
    return sum(
        n * min(b for b in bucket_lengths if b >= length)
        for length, n in histogram.items()
    )


@pytest.mark.parametrize("seed", range(40))
def test_bucket_lengths_minimize_padding(seed):
    rng = random.Random(seed)
    histogram = {
        n: rng.choice([1, 2, 9, 10**12])
        for n in rng.sample(range(1, 60), 1 + seed % 13)
    }
    n_buckets = min(1 + seed % 5, len(histogram))
    bucket_lengths = optimal_bucket_lengths(histogram, 1 + seed % 5)
    candidates = (
        [*subset, max(histogram)] for subset in combinations(histogram, n_buckets - 1)
    )
    assert len(bucket_lengths) == n_buckets
    assert padded_size(histogram, bucket_lengths) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


def test_batches_contain_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(0)
    tokens = {
        n: [*range(1, 1 + (7 if n % 3 else rng.randrange(150)))] for n in range(600)
    }
    docs = spark.createDataFrame(
        [(n, len(ids), ids) for n, ids in tokens.items()],
        f"{LENGTHS_SCHEMA}, token_ids array<int>",
    )
    plan = plan_batches(docs, max_length=40, buckets=4, token_budget=100)
    rows = plan.collect()
    assert to_multiset(plan_batches(docs.repartition(3), 40, 4, 100)) == to_multiset(
        rows
    )
    bucket_lengths = optimal_bucket_lengths(Counter(row.n_tokens for row in rows), 4)
    assert all(
        row.bucket_length == min(b for b in bucket_lengths if b >= row.n_tokens)
        for row in rows
    )

    batches = {
        batch.batch_id: batch
        for batch in build_padded_batches(plan, docs, pad_id=0).collect()
    }
    assert sorted(batches) == [*range(len(batches))]
    free_slots = [
        100 // batch.bucket_length - len(batch.input_ids) for batch in batches.values()
    ]
    assert min(free_slots) == 0 and sum(map(bool, free_slots)) <= 4
    restored = defaultdict(list)
    for row in sorted(rows):
        ids = batches[row.batch_id].input_ids[row.slot]
        assert ids[row.n_tokens :] == [0] * row.padding
        restored[row.doc_id] += ids[: row.n_tokens]
    assert restored == {n: ids for n, ids in tokens.items() if ids}


def test_job_packs_all_shard_tokens_with_low_padding_overhead(spark, sample_dir):
    totals = (
        jobs.training_batches(spark, sample_dir)
        .groupBy("doc_id")
        .sum("n_tokens", "padding")
    )
    rows = totals.collect()
    counts = jobs.token_shards(spark, sample_dir).select("doc_id", "n_tokens")
    assert to_multiset(row[:2] for row in rows) == to_multiset(counts)
    assert sum(row[2] for row in rows) < 0.08 * sum(row[1] for row in rows)


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None),
        (2, 0),
        (None, 3),
        (4, 5),
        (4, 5),
        (5, 2 * 2_048),
        (6, 10**7 + 1),
    ]
    lengths = spark.createDataFrame(rows, "doc_id long, tokens_in_it long")
    lengths = with_conflicting_columns(lengths).withColumn(
        "n_tokens", lengths.tokens_in_it
    )
    totals = plan_batches(lengths).groupBy("doc_id").sum("n_tokens")
    assert to_multiset(totals) == to_multiset(
        [(None, 3), (4, 10), (5, 4_096), (6, 10**7 + 1)]
    )
    assert plan_batches(lengths.limit(0)).collect() == []
    with pytest.raises(ValueError, match="budget"):
        plan_batches(lengths, max_length=10, token_budget=9)
