"""Tests that SimHash fingerprints, links and groups match a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fieldlore.llm import jobs, simhash
from fieldlore.llm.bit_slices import find_pairs_within_distance
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, get_physical_plan, sample


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints, radius=2):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return groups


def make_fingerprint_cluster(size, free_bits, seed):
    """Generate distinct fingerprints that differ only within `free_bits` random bit positions."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    bits = rng.sample(range(64), free_bits)
    return list(
        {centre ^ sum(1 << b for b in rng.sample(bits, n % 7)) for n in range(size)}
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_finds_exactly_the_pairs_within_hamming_radius_per_bucket(radius):
    values = (make_fingerprint_cluster(300, 20, 1) * 2)[:330]
    bucket_sizes = np.array([1, 63, 64, 2, 200])
    bucket_ends = np.repeat(bucket_sizes.cumsum(), bucket_sizes)
    pairs = zip(
        *find_pairs_within_distance(np.array(values, np.uint64), bucket_ends, radius)
    )
    assert sorted(pairs) == [
        (i, j)
        for i, j in combinations(range(330), 2)
        if j < bucket_ends[i] and (values[i] ^ values[j]).bit_count() <= radius
    ]


def test_splits_oversized_buckets_without_losing_links(spark):
    values = (
        np.array(
            make_fingerprint_cluster(500, 26, 2) + make_fingerprint_cluster(60, 64, 3),
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    expected = [
        (v, min(group))
        for v, group in reference_groups(values).items()
        if len(group) > 1
    ]
    assert to_multiset(
        simhash.link_fingerprints(fingerprints, bucket_limit=40)
    ) == to_multiset(expected)
    assert len({group for _, group in expected}) > 2
    assert (
        max(
            len(row.members)
            for row in simhash._build_candidate_buckets(fingerprints, 2, 40).collect()
        )
        <= 40
    )


def test_job_matches_reference_groups_on_sample(spark, larger_dir):
    fingerprints = {
        r["doc_id"]: reference_fingerprint(r["text"])
        for r in sample(larger_dir, "documents")
    }
    groups = reference_groups(fingerprints.values())
    result = jobs.simhash_groups(spark, larger_dir)
    assert result.columns == ["doc_id", "fingerprint", "component_id", "component_size"]
    members = {
        n: [m for m in fingerprints if fingerprints[m] in groups[value]]
        for n, value in fingerprints.items()
    }
    assert to_multiset(result) == to_multiset(
        (n, f"{fingerprints[n]:016x}", min(members[n]), len(members[n]))
        for n in fingerprints
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = simhash.find_near_duplicates(odd_docs).collect()
    assert to_multiset(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in rows
    ) == to_multiset(
        (doc_id, value, doc_id if value else 1)
        for doc_id, text in EDGE_CASE_ROWS
        for value in [reference_fingerprint(text)]
    )
    deduplicated = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert get_physical_plan(deduplicated).count("Exchange hashpartitioning(key") == 2
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        {
            (doc_id, text)
            for doc_id, text in EDGE_CASE_ROWS
            if doc_id == 1 or (text or "").strip()
        }
    )
    assert simhash.find_near_duplicates(no_docs).collect() == []
