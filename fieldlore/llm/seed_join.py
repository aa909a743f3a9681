"""Join every seed in a corpus to its first occurrence.

A seed starts at every word, so one row per seed would be many times larger than the text. Seeds are
instead shuffled in compressed blocks: first bucketed by hash and then, if they occurred earlier, by
document. The number of buckets scales with the corpus size.

Chance seed matches become more common as the corpus grows. To filter them out, each short, isolated
run of words is first sent as a *probe* to its source document's bucket, with one byte per flanking
word. It is pruned there only if no alignment could extend it into a passage.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldlore.llm import chaining
from fieldlore.llm.chaining import FLANK_WORDS, SEED_WORDS, window_hashes
from fieldlore.llm.workers import slice_by_bytes
from fieldlore.operators.frames import union_all
from fieldlore.scratch import materialize
from fieldlore.sources.tasks import Record, pickle_module_by_value

# Shuffle the seeds one split at a time, so only one split's shuffle data is on disk.
_NUM_SEED_SPLITS = 2
_WORDS_PER_BUCKET = 1_000_000

_POSITION_DTYPE = np.dtype(
    [("has_id", "?"), ("doc_id", "<i8"), ("version", "<i4"), ("at", "<i4")]
)
_SEED_DTYPE = np.dtype([("seed", "<u8"), ("place", _POSITION_DTYPE)])
_ANCHOR_DTYPE = np.dtype([("place", _POSITION_DTYPE), ("first", _POSITION_DTYPE)])
_PROBE_DTYPE = np.dtype(
    [*_ANCHOR_DTYPE.descr, ("words", "<i4"), ("flanks", "u1", (2, FLANK_WORDS))]
)
_BLOCK_SCHEMA = "bucket long, size long, block binary"
_SKETCH_SCHEMA = "bucket long, document binary, sketch binary"


def _document_keys(positions: np.ndarray) -> list[tuple[int | None, int]]:
    """Return the ``(doc_id, version)`` key of each position."""
    doc_ids = np.where(positions["has_id"], positions["doc_id"], None)
    return list(zip(doc_ids.tolist(), positions["version"].tolist()))


def is_document_boundary(positions: np.ndarray) -> np.ndarray:
    """Return whether the document changes between each pair of adjacent positions."""
    return _is_different_document(positions[1:], positions[:-1])


def _is_different_document(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    has_id, doc_id, version = (
        left[name] != right[name] for name in _POSITION_DTYPE.names[:-1]
    )
    return has_id | doc_id | version


def _document_key_bytes(positions: np.ndarray) -> np.ndarray:
    """Encode each position's document key as a byte string for fast sorting and searching."""
    return (
        positions.copy()
        .view(f"S{_POSITION_DTYPE.itemsize}")
        .astype(f"S{_POSITION_DTYPE.fields['at'][1]}")
    )


def _starts(rows: list[Record]) -> np.ndarray:
    keys = [
        (row["doc_id"] is not None, row["doc_id"] or 0, row["version"], 0)
        for row in rows
    ]
    return np.array(keys, _POSITION_DTYPE)


def _assign_buckets(positions: np.ndarray, buckets: int) -> np.ndarray:
    doc_keys = (positions["doc_id"] ^ positions["version"]).view(np.uint64)
    bucket_ids = (doc_keys * np.uint64(0x9E3779B97F4A7C15) >> 32) % buckets
    return bucket_ids.astype(np.min_scalar_type(buckets))


def _document_indices(positions: np.ndarray) -> np.ndarray:
    """Dictionary-encode each position's document key as a dense integer index."""
    key_bytes = _document_key_bytes(positions)
    buffers = [None, pa.py_buffer(key_bytes)]
    keys = pa.Array.from_buffers(pa.binary(key_bytes.itemsize), len(key_bytes), buffers)
    return keys.dictionary_encode().indices.to_numpy().astype(np.int64)


def _planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into byte planes, with one row per byte offset."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T


def _build_blocks(planes: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Compress byte planes into one block per bucket. Records must already be sorted by bucket."""
    counts = np.bincount(buckets)
    codec = pa.Codec("zstd")
    bucket_ids = np.flatnonzero(counts)
    parts = (
        planes[:, a:b].ravel()
        for a, b in pairwise([0, *counts[bucket_ids].cumsum().tolist()])
    )
    blocks = pa.array(
        [codec.compress(part, asbytes=True) for part in parts], pa.binary()
    )
    return pa.record_batch(
        {"bucket": bucket_ids, "size": counts[bucket_ids], "block": blocks}
    )


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one block per bucket, using byte planes for better compression."""
    return _build_blocks(_planes(records.take(buckets.argsort(kind="stable"))), buckets)


def _unpack_records(blocks: pa.Table, kind: np.dtype) -> np.ndarray:
    sizes = blocks["size"].to_pylist()
    codec = pa.Codec("zstd")
    record_bytes = np.empty((sum(sizes), kind.itemsize), np.uint8)
    for end, size, block in zip(np.cumsum(sizes), sizes, blocks["block"]):
        planes = codec.decompress(block.as_buffer(), size * kind.itemsize)
        record_bytes[end - size : end] = (
            np.frombuffer(planes, np.uint8).reshape(-1, size).T
        )
    return record_bytes.view(kind).ravel()


def _seed_blocks(
    batches: Iterator[pa.RecordBatch], share: int, buckets: int
) -> Iterator:
    for rows in (
        batch[part].to_pylist()
        for batch in batches
        for part in slice_by_bytes(batch["codes"])
    ):
        hashes = [
            window_hashes(np.frombuffer(row["codes"], "<u4"), SEED_WORDS)
            for row in rows
        ]
        sizes = np.array(list(map(len, hashes)))
        hashes = np.concatenate(hashes).view(np.uint64)
        high_bits = (hashes >> 32).astype(np.uint32)
        selected = np.flatnonzero(_fast_mod(high_bits, _NUM_SEED_SPLITS) == share)
        bucket_ids = _fast_mod(high_bits[selected] // _NUM_SEED_SPLITS, buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = bucket_ids.argsort(kind="stable")
        counts = np.diff(selected.searchsorted(sizes.cumsum()), prepend=0)
        offsets = (selected - (sizes.cumsum() - sizes).repeat(counts)).astype("<i4")
        doc_indices = np.arange(len(rows)).repeat(counts)[order]
        key_planes = _planes(_document_key_bytes(_starts(rows))).take(
            doc_indices, axis=1
        )
        planes = [_planes(hashes[selected][order]), key_planes, _planes(offsets[order])]
        yield _build_blocks(np.concatenate(planes), bucket_ids)


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is several times faster in NumPy."""
    return values - values // divisor * divisor


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort hashes, using a fast presort on the high bits with indices packed into the low bits."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order[hashes[order].argsort(kind="stable")]


def _first_position_per_group(
    positions: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return the earliest position in each group. ``group_ids`` must be sorted ascending."""
    candidates = np.arange(len(positions))
    for name in _POSITION_DTYPE.names:
        starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        values = positions[name][candidates]
        is_min = values == np.minimum.reduceat(values, starts)[group_ids]
        candidates = candidates[is_min]
        group_ids = group_ids[is_min]
    return positions.take(candidates[np.diff(group_ids, prepend=-1) > 0])


def _anchor_blocks(blocks: pa.Table, buckets: int) -> pa.Table:
    seeds = _unpack_records(blocks, _SEED_DTYPE)
    hashes = seeds["seed"].copy()
    order = _argsort_hashes(hashes)
    is_duplicate = np.diff(hashes[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    matched = np.flatnonzero(equals_prev | equals_next)
    positions = seeds.take(order[matched])["place"]
    group_ids = (~equals_prev[matched]).cumsum() - 1
    anchors = np.empty(len(positions), _ANCHOR_DTYPE)
    anchors["place"], anchors["first"] = positions, _first_position_per_group(
        positions, group_ids
    ).take(group_ids)
    anchors = anchors.compress(anchors["place"] != anchors["first"])
    return pa.Table.from_batches(
        [_pack_records(anchors, _assign_buckets(anchors["place"], buckets))]
    )


def _build_sketches(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Build a sketch of each document from the low byte of every word code."""
    for rows in (
        batch[part].to_pylist()
        for batch in batches
        for part in slice_by_bytes(batch["codes"])
    ):
        positions = _starts(rows)
        yield pa.record_batch(
            {
                "bucket": _assign_buckets(positions, buckets).astype(np.int64),
                "document": _document_key_bytes(positions).tolist(),
                "sketch": [row["codes"][::4] for row in rows],
            }
        )


def _extract_flanks(
    sketches: pa.Table, positions: np.ndarray, words: np.ndarray, width: int
) -> np.ndarray:
    """Read sketch bytes outward from both ends of each run; bytes outside the document are arbitrary."""
    doc_keys = np.array(sketches["document"].to_pylist())
    sketch_bytes = sketches["sketch"].to_pylist()
    order = doc_keys.argsort()
    doc_indices = order[doc_keys[order].searchsorted(_document_key_bytes(positions))]
    starts = np.cumsum([0, *map(len, sketch_bytes)])[doc_indices] + positions["at"]
    padded = np.frombuffer(
        b"".join([bytes(width), *sketch_bytes, bytes(width)]), np.uint8
    )
    windows = sliding_window_view(padded, width)
    before, after = windows[
        np.minimum([starts, starts + width + words], len(windows) - 1)
    ]
    return np.stack([before[:, ::-1], after], axis=1)


def _in_dense_window(offsets: np.ndarray, min_count: int, width: int) -> np.ndarray:
    """Flag offsets that fall in a ``width``-word window containing at least ``min_count`` offsets."""
    if len(offsets) < min_count:
        return np.zeros(len(offsets), bool)
    is_window_start = (
        offsets[min_count - 1 :] - offsets[: len(offsets) - min_count + 1] < width
    )
    return np.convolve(is_window_start, np.ones(min_count, bool))


class _AnchorRuns:
    """A bucket's anchors, sorted and grouped into runs of consecutive word positions.

    A *link* is the set of runs for one (document, source) pair. A run is eligible only where there
    are enough repeated seeds to form a passage. A link needs probing if its eligible runs are all
    short and cannot be chained, because they are too far apart or repeat a single seed.
    """

    def __init__(self, blocks: pa.Table, min_words: int, min_identity: float):
        anchors = _unpack_records(blocks, _ANCHOR_DTYPE)
        offsets = (_document_indices(anchors["place"]) << 32) + anchors["place"]["at"]
        order = offsets.argsort()
        order = order[np.diff(offsets[order], prepend=-1) > 0]
        anchors = anchors.take(order)
        offsets = offsets[order]
        self.places = anchors["place"]
        self.firsts = anchors["first"]
        doc_indices, sources = offsets >> 32, self.firsts
        min_seeds = chaining.min_shared_seeds(min_words, min_identity)
        self.is_crowded = _in_dense_window(offsets, min_seeds, 2 * min_words)

        breaks = (
            is_document_boundary(sources)
            | (np.diff(offsets) != 1)
            | (np.diff(sources["at"]) != 1)
        )
        starts = np.flatnonzero(np.append(True, breaks))
        self._is_outer = np.append(True, breaks) | np.append(breaks, True)
        self._borders = np.flatnonzero(np.diff(doc_indices, prepend=-1, append=-1))
        self._heads = anchors.take(starts)
        self._seeds = np.diff(starts, append=len(offsets))
        pair_keys = (doc_indices[starts] << 32) + _document_indices(
            self._heads["first"]
        )
        self._links = link_ids = np.unique(pair_keys, return_inverse=True)[1]
        is_eligible = np.logical_or.reduceat(self.is_crowded, starts)
        is_eligible &= _is_different_document(
            self._heads["first"], self._heads["place"]
        )

        is_long = self._seeds + SEED_WORDS - 1 + 2 * (FLANK_WORDS - 1) >= min_words
        order = np.flatnonzero(is_eligible)[
            link_ids[is_eligible].argsort(kind="stable")
        ]
        run, next_run = order[:-1], order[1:]
        gaps = offsets[starts[next_run]] - offsets[starts[run] + self._seeds[run] - 1]
        can_chain = (link_ids[run] == link_ids[next_run]) & (gaps <= chaining.MAX_GAP)
        n_seeds = self._seeds
        source_offsets = self._heads["first"]["at"]
        can_chain &= (source_offsets[run] != source_offsets[next_run]) | (
            n_seeds[run] + n_seeds[next_run] > 2
        )
        self._sure = np.append(
            link_ids[is_eligible & is_long], link_ids[run[can_chain]]
        )
        self._in_doubt = np.flatnonzero(is_eligible & ~np.isin(link_ids, self._sure))

    def probes(self, sketches: pa.Table) -> np.ndarray:
        """Build a probe for each eligible run whose link needs probing."""
        heads = self._heads.take(self._in_doubt)
        probes = np.empty(len(self._in_doubt), _PROBE_DTYPE)
        probes["place"], probes["first"] = heads["place"], heads["first"]
        probes["words"] = self._seeds[self._in_doubt] + SEED_WORDS - 1
        probes["flanks"] = _extract_flanks(
            sketches, heads["place"], probes["words"], FLANK_WORDS
        )
        return probes

    def worth_chaining(self, passed_positions: np.ndarray) -> np.ndarray:
        """Flag anchors that may belong to a passage, given the positions of the probes that passed."""
        key_dtype = f"S{_POSITION_DTYPE.itemsize}"
        probed = self._heads["place"].take(self._in_doubt)
        passed_links = self._links[
            self._in_doubt[
                np.isin(probed.view(key_dtype), passed_positions.view(key_dtype))
            ]
        ]
        is_candidate = np.isin(self._links, np.append(self._sure, passed_links))
        return self.is_crowded & is_candidate.repeat(self._seeds)

    def documents(self, passed_positions: np.ndarray, spacing: int) -> Iterator[tuple]:
        """Yield (key, repeated seed offsets, anchors by source) for documents with a dense window."""
        offsets = self.places["at"].copy()
        starts = self._borders[:-1]
        is_sampled = self._is_outer | (offsets % spacing == 0)
        selected = np.flatnonzero(self.worth_chaining(passed_positions) & is_sampled)
        selected_offsets = offsets[selected]
        sources = self.firsts[selected]
        for key, has_dense_window, (start, end), (a, b) in zip(
            _document_keys(self.places[starts]),
            np.logical_or.reduceat(self.is_crowded, starts).tolist(),
            pairwise(self._borders.tolist()),
            pairwise(selected.searchsorted(self._borders).tolist()),
        ):
            by_source = defaultdict(list)
            if a < b:
                anchors = zip(
                    selected_offsets[a:b].tolist(), sources["at"][a:b].tolist()
                )
                for source_key, anchor in zip(_document_keys(sources[a:b]), anchors):
                    by_source[source_key].append(anchor)
            if has_dense_window:
                yield key, offsets[start:end], by_source


def map_anchors(
    coded: DataFrame,
    words: int,
    work: Callable[..., Record | None],
    schema: str,
    spacing: int,
    **limits: float,
) -> DataFrame:
    """Map ``work(key, offsets, by_source)`` over documents with a dense window of repeated seeds.

    ``coded`` holds each document's word ``codes``, and ``words`` is the total word count.
    ``offsets`` holds the sorted word offsets of seeds that occurred earlier. ``by_source`` maps the
    keys of other documents to anchors that may form a passage satisfying ``limits`` (``min_words``
    and ``min_identity``). Each run of consecutive anchors is downsampled to its endpoints and one
    anchor every ``spacing`` words.
    """
    buckets = max(
        coded.sparkSession.sparkContext.defaultParallelism, words // _WORDS_PER_BUCKET
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def join_seeds(blocks: pa.Table) -> pa.Table:
        return _anchor_blocks(blocks, buckets)

    def build_probes(blocks: pa.Table, sketches: pa.Table) -> pa.Table:
        probes = (
            _AnchorRuns(blocks, **limits).probes(sketches)
            if len(blocks)
            else np.empty(0, _PROBE_DTYPE)
        )
        return pa.Table.from_batches(
            [_pack_records(probes, _assign_buckets(probes["first"], buckets))]
        )

    def filter_probes(blocks: pa.Table, sketches: pa.Table) -> pa.Table:
        positions = np.empty(0, _POSITION_DTYPE)
        if len(blocks):
            probes = _unpack_records(blocks, _PROBE_DTYPE)
            width = chaining.SOURCE_FLANK_WORDS
            source_flanks = _extract_flanks(
                sketches, probes["first"], probes["words"], width
            ).reshape(-1, width)
            may_align = chaining.may_align_flanks(
                probes["flanks"].reshape(-1, FLANK_WORDS), source_flanks
            )
            positions = probes["place"].compress(may_align.reshape(-1, 2).any(axis=1))
        return pa.Table.from_batches(
            [_pack_records(positions, _assign_buckets(positions, buckets))]
        )

    def map_documents(blocks: pa.Table, passed: pa.Table) -> pa.Table:
        rows = starmap(
            work,
            _AnchorRuns(blocks, **limits).documents(
                _unpack_records(passed, _POSITION_DTYPE), spacing
            ),
        )
        return pa.Table.from_pylist(list(filter(None, rows)), arrow_schema)

    def build_anchors(share: int) -> DataFrame:
        seeds_df = coded.mapInArrow(
            partial(_seed_blocks, share=share, buckets=buckets), _BLOCK_SCHEMA
        )
        return materialize(
            seeds_df.groupBy("bucket").applyInArrow(join_seeds, _BLOCK_SCHEMA)
        )

    anchors = union_all(map(build_anchors, range(_NUM_SEED_SPLITS))).groupBy("bucket")
    sketches_df = materialize(
        coded.mapInArrow(partial(_build_sketches, buckets=buckets), _SKETCH_SCHEMA)
    )
    probe_groups = (
        anchors.cogroup(sketches_df.groupBy("bucket"))
        .applyInArrow(build_probes, _BLOCK_SCHEMA)
        .groupBy("bucket")
    )
    passed_df = materialize(
        probe_groups.cogroup(sketches_df.groupBy("bucket")).applyInArrow(
            filter_probes, _BLOCK_SCHEMA
        )
    )
    return anchors.cogroup(passed_df.groupBy("bucket")).applyInArrow(
        map_documents, schema
    )


pickle_module_by_value(__name__)
