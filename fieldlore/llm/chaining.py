"""Seed-chain-extend alignment of word sequences, as used in genome read mapping.

Positions are word offsets. An *anchor* ``(at, source_at)`` is a seed shared by two documents.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldlore.sources.tasks import pickle_module_by_value

# Seed length in words. With an edit at every fifth word (an identity of 0.8), this is the
# longest exact match that remains.
SEED_WORDS = 4
# N-gram length for prefiltering. Matches share many n-grams, which rules out most other texts.
GRAM_WORDS = 3
# Anchors score one point per word. This penalty applies per gap word, in either sequence.
GAP_COST = 0.04
MAX_GAP = 100
# Alignments score one point per word, minus a penalty per edit. The X-drop thresholds limit how
# far the score may fall below its best: lenient between anchors, strict beyond the outer ones.
EDIT_COST, DROP_BETWEEN, DROP_BEYOND = 3, 30, 8
# Flank length used to test if a match can be extended, and the most source words it can align with.
FLANK_WORDS = 16
SOURCE_FLANK_WORDS = (
    FLANK_WORDS + int((FLANK_WORDS + DROP_BEYOND) / (EDIT_COST - 0.5)) + 1
)

Anchor = tuple[int, int]

_PUNCTUATION = ".,;:!?\"'()"
_POWERS = np.full(SEED_WORDS, 0x9E3779B97F4A7C15, np.uint64).cumprod()
# If the sequences share no word within this many words, the X-drop threshold is exceeded.
_MAX_UNMATCHED_WORDS = DROP_BEYOND // (EDIT_COST - 1) + 2
# An anchor always extends its chain if the gap, summed over both sequences, is below this.
_SURE_GAP = min(MAX_GAP, int(SEED_WORDS / GAP_COST))
# Chunk size in words for comparing long exact matches.
_STRIDE = 16


class AlignedSpan(NamedTuple):
    """An alignment of the word range ``[first, end)`` to a source range, with its edit count."""

    first: int
    end: int
    source_first: int
    source_end: int
    edits: int = 0

    @property
    def identity(self) -> float:
        """The fraction of the longer range that needed no edits."""
        return 1 - self.edits / max(
            self.end - self.first, self.source_end - self.source_first
        )


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the word hashes of each text, ignoring ASCII case and surrounding punctuation."""
    unsliced = pa.concat_arrays([texts]).cast(pa.large_binary()).view(pa.large_string())
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(unsliced))
    nonempty = np.flatnonzero(pc.binary_length(tokens.values).to_numpy())
    trimmed = (
        pc.ascii_trim(tokens.values, _PUNCTUATION)
        .view(pa.large_binary())
        .dictionary_encode()
    )
    hashes = np.fromiter(
        map(crc32, trimmed.dictionary.to_numpy(zero_copy_only=False)), "<u4"
    )
    ends = nonempty.searchsorted(tokens.offsets.to_numpy()[1:])
    return np.split(hashes[trimmed.indices.to_numpy()[nonempty]], ends)[:-1]


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` words."""
    if len(codes) < width:
        return np.empty(0, np.int64)
    powers = (
        _POWERS[:width] if width <= SEED_WORDS else np.full(width, _POWERS[0]).cumprod()
    )
    return np.correlate(codes.astype(np.uint64), powers).view(np.int64)


def window_sums(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the set flags in each sliding window of size ``width``."""
    prefix_sums = np.zeros(len(flags) + 1, np.int32)
    flags.cumsum(out=prefix_sums[1:])
    return prefix_sums[width:] - prefix_sums[:-width]


def expand_window_mask(flags: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions covered by windows of size ``width`` starting at set flags."""
    mask = np.zeros(len(flags) + width - 1, bool)
    current_width = 1
    mask[: len(flags)] = flags
    while step := min(current_width, width - current_width):
        mask[step:] = mask[step:] | mask[:-step]
        current_width += step
    return mask


def isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    """Return whether each hash occurs in ``sorted_hashes``."""
    if not len(sorted_hashes):
        return np.zeros(len(hashes), bool)
    return sorted_hashes.take(sorted_hashes.searchsorted(hashes), mode="clip") == hashes


def min_shared_seeds(words: int, identity: float) -> int:
    """Return the minimum number of shared seeds in a match of at least ``words`` words.

    Each edit breaks up to ``SEED_WORDS`` seeds.
    """
    edits = round(words * (1 - identity), 9)
    return max(1, int(words - SEED_WORDS + 1 - SEED_WORDS * edits))


def _max_ngram_loss_per_word(words: int, identity: float) -> float:
    """Return an upper bound on the n-grams lost per word at the given identity.

    A word found only in the source breaks one fewer n-gram than other edits, but allows more edits.
    """
    return max(GRAM_WORDS, (GRAM_WORDS - 1) / max(identity, 1 / words)) * (1 - identity)


def min_shared_ngrams(words: int, identity: float) -> int:
    """Return the minimum number of shared n-grams in a match of at least ``words`` words."""
    max_lost = round(words * _max_ngram_loss_per_word(words, identity), 9)
    return max(1, int(words - GRAM_WORDS + 1 - max_lost))


def passes_ngram_filter(
    codes: np.ndarray, source: np.ndarray, min_words: int, min_identity: float
) -> bool:
    """Return False if no span of the text shares enough n-grams with the source to be a match."""
    ngrams = window_hashes(codes, GRAM_WORDS)
    source_ngrams = np.sort(window_hashes(source, GRAM_WORDS))
    if len(codes) < min_words or not len(source_ngrams):
        return False
    is_unmatched = ~isin_sorted(ngrams, source_ngrams)
    max_loss = _max_ngram_loss_per_word(min_words, min_identity)
    min_ngrams = min_words - GRAM_WORDS + 1
    excess = np.append(0, is_unmatched.cumsum()) - max_loss * np.arange(len(ngrams) + 1)
    min_excess = (
        excess[min_ngrams:] - np.maximum.accumulate(excess[:-min_ngrams])
    ).min()
    return min_excess <= max_loss * (GRAM_WORDS - 1) + 1e-6


def best_predecessors(anchors: list[Anchor]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each sorted anchor, and its predecessor's index.

    The gap cost is a sum of one term per anchor, so the best predecessor is a maximum over the
    earlier anchors with a smaller source position. A Fenwick tree finds it in logarithmic time.
    """
    ranks = {
        pos: rank
        for rank, pos in enumerate(sorted({source_pos for _, source_pos in anchors}), 1)
    }
    tree = [(0.0, -1)] * (len(ranks) + 1)
    scores, predecessors = [], []
    for index, (pos, source_pos) in enumerate(anchors):
        position_cost = GAP_COST * (pos + source_pos)
        best = (position_cost, -1)
        node = ranks[source_pos] - 1
        while node:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        scores.append(best[0] - position_cost + SEED_WORDS)
        predecessors.append(best[1])
        entry = (best[0] + SEED_WORDS, index)
        node = ranks[source_pos]
        while node < len(tree) and entry > tree[node]:
            tree[node], node = entry, node + (node & -node)
    return scores, predecessors


def chains(anchors: list[Anchor]) -> Iterator[list[Anchor]]:
    """Split sorted anchors into collinear chains, highest score first.

    Anchors form a single chain if all are collinear and each scores more than its gap penalty.
    """
    if anchors and all(
        source_pos < next_source_pos
        and next_pos - pos + next_source_pos - source_pos < _SURE_GAP
        for (pos, source_pos), (next_pos, next_source_pos) in pairwise(anchors)
    ):
        yield anchors
        return
    scores, predecessors = best_predecessors(anchors)
    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            pos, source_pos = anchors[index]
            if chain and max(chain[-1][0] - pos, chain[-1][1] - source_pos) > MAX_GAP:
                break
            chain.append(anchors[index])
            visited.add(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _iter_prefix_alignments(
    words: list[int], source: list[int], drop: int
) -> Iterator[tuple]:
    """Yield prefix alignments as ``(score, length, source_length, edits)``, fewest edits first."""
    best_score = 0.0
    frontier = {0: 0}
    edits = 0
    size = len(words)
    source_size = len(source)
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, pos in frontier.items():
            limit = size if size + diagonal < source_size else source_size - diagonal
            while pos < limit and words[pos] == source[pos + diagonal]:
                pos += 1
            score = pos + diagonal / 2 - EDIT_COST * edits
            if pos <= limit and score >= best_score - drop:
                yield score, pos, pos + diagonal, edits
                if score > best_score:
                    best_score = score
                for next_diagonal, next_pos in (
                    (diagonal - 1, pos + 1),
                    (diagonal, pos + 1),
                    (diagonal + 1, pos),
                ):
                    if next_frontier.get(next_diagonal, -1) < next_pos:
                        next_frontier[next_diagonal] = next_pos
        frontier, edits = next_frontier, edits + 1


def _extend_exact_matches(
    words: list[int], source: list[int], chain: list[Anchor]
) -> list[AlignedSpan]:
    """Extend each anchor in both directions into a maximal run of matching words."""
    runs: list[AlignedSpan] = []
    for pos, source_pos in chain:
        first, end, diagonal = pos, pos, source_pos - pos
        if (
            runs
            and pos < runs[-1].end
            and diagonal == runs[-1].source_end - runs[-1].end
        ):
            continue
        min_first = max(0, -diagonal)
        max_end = min(len(words), len(source) - diagonal)
        while (chunk_end := end + _STRIDE) <= max_end:
            if words[end:chunk_end] != source[end + diagonal : chunk_end + diagonal]:
                break
            end = chunk_end
        while end < max_end and words[end] == source[end + diagonal]:
            end += 1
        while first > min_first and words[first - 1] == source[first - 1 + diagonal]:
            first -= 1
        if end > pos:
            runs.append(AlignedSpan(first, end, first + diagonal, end + diagonal))
    return runs


def _group_alignable_runs(
    words: list[int], source: list[int], runs: list[AlignedSpan]
) -> list[list[AlignedSpan]]:
    """Group consecutive runs wherever the gap between them can be aligned.

    Each run's ``edits`` is cumulative from the start of its group.
    """
    groups = [[run] for run in runs[:1]]
    for run in runs[1:]:
        prev = groups[-1][-1]
        overlap = max(0, prev.end - run.first, prev.source_end - run.source_first)
        if overlap >= run.end - run.first:
            continue
        first = run.first + overlap
        source_first = run.source_first + overlap
        gap = words[prev.end : first]
        source_gap = source[prev.source_end : source_first]
        gap_lengths = [len(gap), len(source_gap)]
        alignments = _iter_prefix_alignments(gap, source_gap, DROP_BETWEEN)
        edits = next(
            (
                prev.edits + edits
                for _, *lengths, edits in alignments
                if lengths == gap_lengths
            ),
            None,
        )
        if edits is None:
            groups.append([run])
        else:
            groups[-1].append(
                AlignedSpan(first, run.end, source_first, run.source_end, edits)
            )
    return groups


def _take_words(words: list[int], at: int, count: int, backwards: bool) -> list[int]:
    return words[max(at - count, 0) : at][::-1] if backwards else words[at : at + count]


def _extend_alignment(
    cursors: list[tuple[list[int], int]], backwards: bool
) -> tuple[int, int, int, bool]:
    """Run an X-drop extension from a position in each of two sequences.

    Returns both lengths and the edit count at the best score, and whether the source was exhausted.
    """
    (words, pos), (source, source_pos), lookahead = *cursors, MAX_GAP
    source_flank = _take_words(source, source_pos, _MAX_UNMATCHED_WORDS, backwards)
    if set(source_flank).isdisjoint(
        _take_words(words, pos, _MAX_UNMATCHED_WORDS, backwards)
    ):
        return 0, 0, 0, len(source_flank) < _MAX_UNMATCHED_WORDS
    while True:
        flank, source_flank = [
            _take_words(*cursor, lookahead, backwards) for cursor in cursors
        ]
        alignments = list(_iter_prefix_alignments(flank, source_flank, DROP_BEYOND))
        _, max_length, max_source_length, _ = map(max, zip(*alignments))
        if max(max_length, max_source_length) < lookahead:
            return *max(alignments)[1:], max_source_length == len(source_flank)
        lookahead *= 4


def may_align_flanks(flanks: np.ndarray, source_flanks: np.ndarray) -> np.ndarray:
    """Return False for each flank (a row of words going outward from a run) that can't fully align.

    Each word outside the longest common subsequence (LCS) costs an edit, and only the last edit may
    drop the score past ``DROP_BEYOND``. Uses a bit-parallel LCS, vectorized over all rows.
    """
    unmatched = np.full(len(flanks), 2**FLANK_WORDS - 1, f"<u{FLANK_WORDS // 8}")
    for source_words in source_flanks.T:
        matches = np.packbits(flanks == source_words[:, None], bitorder="little").view(
            unmatched.dtype
        )
        matches &= unmatched
        unmatched = (unmatched + matches) | (unmatched - matches)
    return (
        np.bitwise_count(unmatched) <= (FLANK_WORDS - 1 + DROP_BEYOND) // EDIT_COST + 1
    )


def _merge_spans(head: AlignedSpan, tail: AlignedSpan) -> AlignedSpan:
    edits = tail.edits - head.edits
    return AlignedSpan(head.first, tail.end, head.source_first, tail.source_end, edits)


def _qualifying_spans(
    group: list[AlignedSpan], min_words: int, min_identity: float
) -> Iterator[AlignedSpan]:
    """Yield the full span if it meets the length and identity thresholds, else subspans that do."""
    full_span = _merge_spans(group[0], group[-1])
    if full_span.end - full_span.first < min_words:
        return
    if full_span.identity >= min_identity:
        yield full_span
        return
    (_, ends, _, source_ends, edits), tail_index = np.array(group).T, -1
    for head_index, head in enumerate(group):
        low = max(tail_index + 1, head_index, ends.searchsorted(head.first + min_words))
        lengths = np.maximum(
            ends[low:] - head.first, source_ends[low:] - head.source_first
        )
        if len(
            qualifying := np.flatnonzero(
                1 - (edits[low:] - head.edits) / lengths >= min_identity
            )
        ):
            tail_index = low + qualifying[-1]
            yield _merge_spans(head, group[tail_index])


def align_chain(
    words: list[int],
    source: list[int],
    chain: list[Anchor],
    min_words: int,
    min_identity: float,
) -> tuple[list[AlignedSpan], bool, bool]:
    """Return the fuzzy matches along a non-empty chain of anchors, followed by the exact matches.

    Also returns whether the search reached the start of ``source``, and whether it reached the end.
    """
    runs = _extend_exact_matches(words, source, chain)
    spans = []
    reached_start = 0 in [run.source_first for run in runs]
    reached_end = len(source) in [run.source_end for run in runs]
    for group in _group_alignable_runs(words, source, runs):
        head, tail = group[0], group[-1]
        starts = [(words, head.first), (source, head.source_first)]
        left_len, source_left_len, left_edits, at_start = _extend_alignment(
            starts, backwards=True
        )
        ends = [(words, tail.end), (source, tail.source_end)]
        right_len, source_right_len, right_edits, at_end = _extend_alignment(
            ends, backwards=False
        )
        reached_start = reached_start or at_start
        reached_end = reached_end or at_end
        first = head.first - left_len
        source_first = head.source_first - source_left_len
        end = tail.end + right_len
        source_end = tail.source_end + source_right_len
        if end - first >= min_words:
            start_sentinel = AlignedSpan(
                first, first, source_first, source_first, -left_edits
            )
            end_sentinel = AlignedSpan(
                end, end, source_end, source_end, tail.edits + right_edits
            )
            spans += _qualifying_spans(
                [start_sentinel, *group, end_sentinel], min_words, min_identity
            )
    return (
        spans + [run for run in runs if run.end - run.first >= min_words],
        reached_start,
        reached_end,
    )


def mark_covered(
    covered: np.ndarray, spans: list[AlignedSpan]
) -> Iterator[AlignedSpan]:
    """Mark the spans in ``covered`` in place, yielding those that cover at least one new word."""
    for span in spans:
        if not (span_mask := covered[span.first : span.end]).all():
            span_mask[:] = True
            yield span


pickle_module_by_value(__name__)
