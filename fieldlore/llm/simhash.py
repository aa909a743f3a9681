"""Group near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

Fingerprints are deduplicated first. By the pigeonhole principle, two that differ in at most ``r``
bits match on at least one of any ``r + 1`` disjoint sets of bits, so they share a *bucket*: the
fingerprints that are equal under a mask. Oversized buckets are split the same way on their remaining
bits until they fit the size limit. Buckets are then searched using bit planes. No matches are missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from fieldlore.llm.bit_slices import find_pairs_within_distance
from fieldlore.llm.columns import bucketize, long_array
from fieldlore.llm.corpus import KEY, with_document_key
from fieldlore.llm.workers import map_texts
from fieldlore.operators.frames import union_all
from fieldlore.operators.graphs import connected_components
from fieldlore.operators.joins import lookup_join
from fieldlore.scratch import materialize, write_snapshot
from fieldlore.sources.tasks import pickle_module_by_value

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_LIMIT = 2_048

_BUCKET_KEY = ["mask", "masked"]
_HASHES_PER_BATCH = 65_535


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``KEY`` columns and SimHash ``fingerprint`` for every row.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` is one
    shingle. A bit is set if it is set in over half of the shingles' XXH64 hashes, counting duplicates.
    """

    def fingerprint_batch(texts: list[bytes]) -> list[int]:
        return [_fingerprint(text, shingle_words) for text in texts]

    fingerprint = map_texts(col("text").cast("binary"), fingerprint_batch, "long")
    return with_document_key(docs).select(*KEY, fingerprint.alias("fingerprint"))


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits into ``radius + 1`` groups and OR each with ``mask``, as signed integers."""
    unset_bits = [
        1 << bit if bit < 63 else -1 << bit for bit in range(64) if not mask >> bit & 1
    ]
    return [mask | sum(unset_bits[group :: radius + 1]) for group in range(radius + 1)]


def _build_candidate_buckets(
    distinct_df: DataFrame, radius: int, max_size: int
) -> DataFrame:
    """Build buckets of at most ``max_size`` fingerprints so every pair within ``radius`` shares one.

    Splitting terminates because at most ``2 ** f`` distinct fingerprints can share a bucket whose
    mask leaves ``f`` bits unset.
    """
    pending_df, masks, completed_dfs = (
        distinct_df.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        refined_masks = [
            refined for mask in masks for refined in _refine_mask(mask, radius)
        ]
        slice_start = bucketize(col("mask"), masks) * (radius + 1) + 1
        bucketed_df = pending_df.select(
            "fingerprint",
            explode(F.slice(long_array(refined_masks), slice_start, radius + 1)).alias(
                "mask"
            ),
        ).withColumn("masked", expr("fingerprint & mask"))
        sizes_df = bucketed_df.groupBy(*_BUCKET_KEY).count()
        oversized = write_snapshot(
            sizes_df.where(col("count") > max_size).drop("count")
        )
        if not oversized.count:
            break
        completed_dfs.append(
            lookup_join(bucketed_df, oversized.rows, _BUCKET_KEY, "left_anti")
        )
        pending_df = materialize(
            lookup_join(
                bucketed_df, oversized.rows, _BUCKET_KEY, "left_semi"
            ).distinct()
        )
        masks = sorted(set(refined_masks))
    members = collect_set("fingerprint").alias("members")
    buckets_df = (
        union_all([*completed_dfs, bucketed_df]).groupBy(*_BUCKET_KEY).agg(members)
    )
    return buckets_df.select("members").where(size("members") > 1)


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _spanning_links(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per bucket member, preserving the connectivity of all matching pairs."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            buckets = batch["members"][start : start + 256]
            members = buckets.flatten().to_numpy()
            sizes = buckets.value_lengths().to_numpy()
            pairs = find_pairs_within_distance(
                members.view("<u8"), np.repeat(sizes.cumsum(), sizes), radius
            )
            roots = members[_find_component_roots(len(members), *pairs)]
            is_child = roots != members
            yield pa.record_batch({"a": roots[is_child], "b": members[is_child]})


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Assign a ``group`` to each ``fingerprint`` within ``max_distance`` of a different one."""
    if max_distance < 0 or bucket_limit < 4**max_distance:
        raise ValueError(
            "max_distance must be from 0, and bucket_limit from 4 ** max_distance"
        )
    buckets_df = _build_candidate_buckets(
        fingerprints_df.select("fingerprint").distinct(), max_distance, bucket_limit
    )
    edges_df = buckets_df.mapInArrow(
        partial(_spanning_links, radius=max_distance), "a long, b long"
    )
    return connected_components(edges_df).selectExpr(
        "node AS fingerprint", "component AS group"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``KEY`` and ``fingerprint`` with its group's ``size`` and ``first`` key."""
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    labeled_df = lookup_join(
        fingerprints_df, link_fingerprints(fingerprints_df, max_distance), "fingerprint"
    )
    labeled_df = materialize(
        labeled_df.withColumn("group", coalesce("group", "fingerprint"))
    )
    groups_df = labeled_df.groupBy("group").agg(
        F.min(struct(isnull("doc_id"), *KEY)).alias("first"), count("*").alias("size")
    )
    return lookup_join(labeled_df, groups_df, "group")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for every row.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest id. Null, empty and blank texts have fingerprint 0 and
    are linked like any other. Long texts are not truncated. Duplicate rows are kept and count toward
    the size. ``component_id`` is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).selectExpr(
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``find_near_duplicates``.

    Rows with the same id and text are deduplicated. All columns are returned unchanged.
    """
    first_keys_df = _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "first.*"
    )
    # Struct fields compare null-safely, so the deduplication and the join can share one shuffle.
    join_key = struct(*KEY).alias("key")
    deduplicated_df = (
        with_document_key(docs).select(join_key, "row").dropDuplicates(["key"])
    )
    return deduplicated_df.join(
        first_keys_df.select(join_key).distinct(), "key"
    ).select("row.*")


pickle_module_by_value(__name__)
