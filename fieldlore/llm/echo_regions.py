"""Align text regions that are made up of previously seen word sequences.

The first occurrences of such a region's seeds are scattered across fragments, so they do not
identify a document containing the full passage. Each region is therefore compared with every
earlier region that shares a seed outside the passages found so far. Common phrases match many
regions, so a pair is only emitted and aligned if it also shares the minimum number of word trigrams
required for a passage, and if the surrounding words do not rule one out.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from fieldlore.llm import chaining
from fieldlore.llm.chaining import (
    GRAM_WORDS,
    SEED_WORDS,
    expand_window_mask,
    window_hashes,
    window_sums,
)
from fieldlore.llm.corpus import KEY
from fieldlore.llm.passage_bounds import SourceFilters, make_chain_filter, word_filter
from fieldlore.operators.joins import lookup_join
from fieldlore.scratch import materialize, write_snapshot
from fieldlore.sources.tasks import Record, map_records, pickle_module_by_value

REGIONS_SCHEMA = "array<struct<start: int, codes: binary, is_open: binary>>"
_PASSAGE_SCHEMA = "doc_id long, version int, first_word int, end_word int, source_id long, identity double"
_REGIONS_PER_TASK = 2_000
_REGION_KEY_SCHEMA = "struct<doc_id: long, version: int, start: int>"
_OPEN_REGION_SCHEMA = (
    f"region {_REGION_KEY_SCHEMA}, codes binary, is_open binary, seeds array<long>"
)
# Approximate number of words indexed per task. Each entry is a hash with a set ID in its low bits.
_WORDS_PER_INDEX = 6_000_000
_SET_ID_MASK = np.uint64(2**24 - 1)
# Comparing two regions directly costs about as much as counting this many index entries.
_ENTRIES_PER_PAIR = 2_000


def core_windows(is_repeated: np.ndarray, window_size: int) -> np.ndarray:
    """Flag each sliding window in which repeated seeds cover at least half of the words."""
    return (
        2 * window_sums(expand_window_mask(is_repeated, SEED_WORDS), window_size)
        >= window_size
    )


def find_regions(
    codes: np.ndarray, is_repeated: np.ndarray, is_covered: np.ndarray, window_size: int
) -> list:
    """Return a text's candidate regions as ``REGIONS_SCHEMA``, each with a bitmap of open seeds.

    A seed is *open* if it is repeated and not fully covered. A region contains a window of
    ``window_size`` words, at least half of them repeated, and extends as long as the next repeat is
    within half a window.
    """
    is_open = is_repeated & (window_sums(is_covered, SEED_WORDS) < SEED_WORDS)
    if not (
        is_open.any() and (is_core := core_windows(is_repeated, window_size)).any()
    ):
        return []
    is_repeated_word = expand_window_mask(is_repeated, SEED_WORDS)
    margin = window_size // 4
    in_region = (
        expand_window_mask(is_core, window_size)
        | expand_window_mask(is_repeated_word, 2 * margin + 1)[margin:][: len(codes)]
    )
    regions = []
    boundaries = np.diff(np.concatenate([[False], in_region, [False]]))
    for start, end in np.flatnonzero(boundaries).reshape(-1, 2).tolist():
        if is_open[start:end].any() and is_core[start:end].any():
            bits = np.packbits(is_open[start:end])
            regions.append((start, codes[start:end].tobytes(), bits.tobytes()))
    return regions


def _decode_region(row: Record) -> tuple[np.ndarray, np.ndarray]:
    """Decode a region's word codes and its open-seed mask."""
    codes = np.frombuffer(row["codes"], "<u4")
    bits = np.frombuffer(row["is_open"], np.uint8)
    return codes, np.unpackbits(bits, count=len(codes) - SEED_WORDS + 1).view(bool)


def _find_anchors(
    codes: np.ndarray, source: np.ndarray, is_open: np.ndarray, radius: int
) -> list[chaining.Anchor]:
    """Find anchors where a matching run starts or becomes open, near shared open seeds.

    Ties sort by descending source position, so a chain cannot contain two anchors for one word.
    """
    target_hashes = window_hashes(codes, SEED_WORDS)
    source_hashes = window_hashes(source, SEED_WORDS)
    is_shared = chaining.isin_sorted(target_hashes, np.sort(source_hashes))
    is_near = expand_window_mask(is_open & is_shared, 2 * radius + 1)[radius:-radius]
    target_positions = np.flatnonzero(is_near & is_shared)
    seed_index = defaultdict(lambda: defaultdict(list))
    source_positions = np.flatnonzero(
        chaining.isin_sorted(source_hashes, np.sort(target_hashes[target_positions]))
    )
    for pos, seed, prev_code in zip(
        source_positions.tolist(),
        source_hashes[source_positions].tolist(),
        source[source_positions - 1].tolist(),
    ):
        seed_index[seed][prev_code if pos else None].append(pos)
    open_start_mask = (target_positions == 0) | (
        is_open[target_positions] > is_open[target_positions - 1]
    )
    columns = (
        target_positions.tolist(),
        target_hashes[target_positions].tolist(),
        codes[target_positions - 1].tolist(),
        open_start_mask.tolist(),
    )
    anchors = [
        (pos, source_pos)
        for pos, seed, prev_code, is_open_start in zip(*columns)
        for source_prev_code, positions in seed_index[seed].items()
        if is_open_start or prev_code != source_prev_code
        for source_pos in positions
    ]
    return sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))


def _ngram_multiset(codes: np.ndarray) -> np.ndarray:
    """Return sorted n-gram hashes, salted by occurrence so that intersections count duplicates."""
    ngrams = np.sort(window_hashes(codes, GRAM_WORDS).view(np.uint64))
    occurrences = (np.arange(len(ngrams)) - ngrams.searchsorted(ngrams)).astype(
        np.uint64
    )
    return (
        np.sort(ngrams + occurrences * np.uint64(0xC2B2AE3D27D4EB4F))
        if occurrences.any()
        else ngrams
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(chaining.isin_sorted(left, right))


def _find_new_passages(
    codes: np.ndarray,
    source: np.ndarray,
    is_open: np.ndarray,
    min_words: int,
    min_identity: float,
) -> Iterator[chaining.AlignedSpan]:
    """Yield passages that contain an open seed, clearing their seeds in ``is_open`` in place."""
    if not (chain_filter := make_chain_filter(codes, source, min_words, min_identity)):
        return
    words = codes.tolist()
    source_words = source.tolist()
    for chain in chaining.chains(_find_anchors(codes, source, is_open, min_words)):
        if chain_filter(chain) and any(is_open[pos] for pos, _ in chain):
            for span in chaining.align_chain(
                words, source_words, chain, min_words, min_identity
            )[0]:
                if (seed_mask := is_open[span.first : span.end - SEED_WORDS + 1]).any():
                    seed_mask[:] = False
                    yield span


def _align_regions(
    rows: Iterator[Record], min_words: int, min_identity: float
) -> Iterator[Record]:
    """Buffer a partition's leading target rows, then align each source with its ``targets``."""
    targets_by_key = {}
    min_shared = chaining.min_shared_ngrams(min_words, min_identity)
    for row in rows:
        if row["targets"] is None:
            codes, is_open = _decode_region(row)
            targets_by_key[tuple(row["region"].values())] = (
                codes,
                _ngram_multiset(codes),
                is_open,
            )
            continue
        codes = np.frombuffer(row["codes"], "<u4")
        source_ngrams = _ngram_multiset(codes)
        for target in row["targets"]:
            target_codes, target_ngrams, is_open = targets_by_key[
                tuple(target.values())
            ]
            if (
                _intersection_size(target_ngrams, source_ngrams) >= min_shared
                and is_open.any()
            ):
                for span in _find_new_passages(
                    target_codes, codes, is_open, min_words, min_identity
                ):
                    yield target | {
                        "first_word": target["start"] + span.first,
                        "end_word": target["start"] + span.end,
                        "source_id": row["region"]["doc_id"],
                        "identity": span.identity,
                    }


def _update_open_seeds(rows: Iterator[Record]) -> Iterator[Record]:
    for row in rows:
        (codes, is_open), start = _decode_region(row), row["region"]["start"]
        for first, end in map(dict.values, row["cuts"] or []):
            is_open[max(first - start, 0) : max(end - start - SEED_WORDS + 1, 0)] = (
                False
            )
        if is_open.any():
            seeds = np.sort(window_hashes(codes, SEED_WORDS)[is_open])
            seeds = seeds[np.append(True, seeds[1:] != seeds[:-1])]
            yield row | {"is_open": np.packbits(is_open).tobytes(), "seeds": seeds}


def _exclude_covered_seeds(regions: DataFrame, passages: DataFrame) -> DataFrame:
    """Close the seeds covered by ``passages`` and drop regions with no open ``seeds`` left."""
    covered_spans = passages.groupBy(*KEY).agg(
        expr("collect_set(struct(first_word, end_word)) AS cuts")
    )
    keyed_regions = regions.select(
        *(f"region.{name}" for name in KEY), "region", "codes", "is_open"
    )
    return map_records(
        lookup_join(keyed_regions, covered_spans, KEY).drop(*KEY),
        _update_open_seeds,
        _OPEN_REGION_SCHEMA,
        256,
    )


def _seeds(regions: DataFrame, name: str) -> DataFrame:
    return regions.selectExpr(f"region AS {name}", "explode(seeds) AS seed")


def _join_first_region(regions: DataFrame) -> DataFrame:
    first_regions = (
        _seeds(regions, "source").groupBy("seed").agg(F.min("source").alias("source"))
    )
    return lookup_join(_seeds(regions, "region"), first_regions, "seed", "inner")


class _InvertedIndex:
    """Maps hashes to the sets containing them. Hashes are truncated, so counts are upper bounds."""

    def __init__(self, hash_sets: list[np.ndarray]):
        for set_id, hashes in enumerate(hash_sets):
            hash_sets[set_id] = hashes & ~_SET_ID_MASK | np.uint64(set_id)
        self._entries = np.concatenate(hash_sets)
        self._holders = len(hash_sets)
        self._entries.sort()

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and size of each hash's posting list."""
        starts = self._entries.searchsorted(hashes & ~_SET_ID_MASK)
        return (
            starts,
            self._entries.searchsorted(hashes | _SET_ID_MASK, "right") - starts,
        )

    def count(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Count the entries per set across the given posting lists."""
        indices = np.arange(sizes.sum()) + (starts - sizes.cumsum() + sizes).repeat(
            sizes
        )
        set_ids = (self._entries[indices] & _SET_ID_MASK).view(np.int64)
        return np.bincount(set_ids, minlength=self._holders)


def _region_sort_key(region: Record) -> tuple:
    return region["doc_id"] is not None, region["doc_id"] or 0, region["version"]


def _index_regions(
    rows: Iterator[Record],
) -> tuple[list[Record], _InvertedIndex, _InvertedIndex, SourceFilters]:
    """Return the region keys, an open-seed index, an n-gram index and the word filters."""
    regions = []
    seed_sets = []
    ngram_sets = []
    filters = []
    for row in rows:
        codes = np.frombuffer(row["codes"], "<u4")
        regions.append(row["region"])
        seed_sets.append(np.array(row["seeds"], np.int64).view(np.uint64))
        ngram_sets.append(_ngram_multiset(codes))
        filters.append(word_filter(codes))
    return (
        regions,
        _InvertedIndex(seed_sets),
        _InvertedIndex(ngram_sets),
        SourceFilters(filters),
    )


def _find_candidate_pairs(
    rows: Iterator[Record], min_words: int, min_identity: float
) -> Iterator[Record]:
    """Index a partition's leading source rows, then probe the index with each remaining region."""
    sources = []
    min_shared = chaining.min_shared_ngrams(min_words, min_identity)
    for is_source, group in groupby(rows, itemgetter("is_source")):
        if is_source:
            sources, seed_index, ngram_index, word_filters = _index_regions(group)
            continue
        for row in group:
            if not (
                num_earlier := bisect_left(
                    sources, _region_sort_key(row["region"]), key=_region_sort_key
                )
            ):
                continue
            seeds = np.array(row["seeds"], np.int64).view(np.uint64)
            candidates = np.flatnonzero(
                seed_index.count(*seed_index.find(seeds))[:num_earlier] > 0
            )
            if len(candidates):
                codes, is_open = _decode_region(row)
                starts, sizes = ngram_index.find(_ngram_multiset(codes))
                if sizes.sum() < max(len(candidates) * _ENTRIES_PER_PAIR, len(sources)):
                    candidates = candidates[
                        ngram_index.count(starts, sizes)[candidates] >= min_shared
                    ]
            if len(candidates):
                open_positions = np.flatnonzero(is_open)
                for source_idx in word_filters.quotable(
                    codes, open_positions, candidates, min_words, min_identity
                ):
                    yield {"region": row["region"], "source": sources[source_idx]}


def _with_all(regions: DataFrame, **limits: float) -> DataFrame:
    """Pair each region with every earlier ``source`` that shares a seed and may share a passage.

    Sources are hash-partitioned into index shards of bounded size. Each region probes every shard.
    """
    num_words = regions.agg(F.sum(octet_length("codes"))).first()[0] // 4
    num_shards = ceil(num_words / _WORDS_PER_INDEX)
    num_replicas = ceil(
        regions.sparkSession.sparkContext.defaultParallelism / num_shards
    )
    shard_expr, replica_expr = (
        f"int(pmod(xxhash64(region), {count}))" for count in (num_shards, num_replicas)
    )

    def replicate_to_tasks(is_source: bool, count: int, task_expr: str) -> DataFrame:
        explode_expr = (
            f"explode(transform(sequence(0, {count - 1}), n -> {task_expr})) AS task"
        )
        return regions.selectExpr("*", f"{is_source} AS is_source", explode_expr)

    sorted_regions = (
        replicate_to_tasks(True, num_replicas, f"{shard_expr} * {num_replicas} + n")
        .union(
            replicate_to_tasks(
                False, num_shards, f"n * {num_replicas} + {replica_expr}"
            )
        )
        .repartitionById(num_shards * num_replicas, "task")
        .sortWithinPartitions(desc("is_source"), "region")
    )
    find_pairs = partial(_find_candidate_pairs, **limits)
    return map_records(
        sorted_regions,
        find_pairs,
        f"region {_REGION_KEY_SCHEMA}, source {_REGION_KEY_SCHEMA}",
        4_096,
    )


def with_region_passages(
    passages: DataFrame, regions: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Extend ``passages`` with those that ``regions`` share with regions of earlier documents.

    The first pass tries only the earliest region for each seed, which resolves a large cluster of
    near-duplicates with one pair per duplicate. The second pass compares only the unresolved
    regions against all earlier ones.
    """
    align = partial(_align_regions, min_words=min_words, min_identity=min_identity)
    regions = regions.withColumn("region", struct(*KEY, "start"))
    new_passages = passages
    parallelism = regions.sparkSession.sparkContext.defaultParallelism
    join_all_regions = partial(
        _with_all, min_words=min_words, min_identity=min_identity
    )
    for find_pairs in (_join_first_region, join_all_regions):
        remaining = write_snapshot(_exclude_covered_seeds(regions, new_passages))
        if not remaining.count:
            break
        regions = remaining.rows
        num_partitions = max(parallelism, remaining.count // _REGIONS_PER_TASK)
        partition_id = (
            pmod(xxhash64("region"), lit(num_partitions)).cast("int").alias("task")
        )
        targets_by_source = (
            find_pairs(regions)
            .where(
                col("source").dropFields("start") < col("region").dropFields("start")
            )
            .groupBy(partition_id, "source")
            .agg(collect_set("region"))
            .toDF("task", "region", "targets")
        )
        sorted_regions = (
            lookup_join(
                targets_by_source, regions.select("region", "codes"), "region", "inner"
            )
            .unionByName(
                regions.select(partition_id, "region", "codes", "is_open"), True
            )
            .repartitionById(num_partitions, "task")
            .sortWithinPartitions(col("targets").isNotNull(), "region")
        )
        new_passages = materialize(map_records(sorted_regions, align, _PASSAGE_SCHEMA))
        passages = passages.union(new_passages)
    return passages


pickle_module_by_value(__name__)
