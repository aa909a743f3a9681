"""Prune regions where two texts cannot share a passage, without running an alignment.

Texts that repeat a common line share many seeds and n-grams, and produce a chain for every pair of
copies. These are false positives: the words between the copies need too many edits, and alignments
do not extend into the surrounding words. Both cases can be detected by checking which words and
bigrams occur in the other text.
"""

from collections.abc import Callable, Iterable
from math import ceil

import numpy as np

from fieldlore.llm.chaining import (
    EDIT_COST,
    SEED_WORDS,
    Anchor,
    passes_ngram_filter,
    expand_window_mask,
    window_sums,
)
from fieldlore.sources.tasks import pickle_module_by_value

# Sources are checked in batches, sized so that text length times source count is about this value.
_WORDS_PER_BATCH = 50_000
# Maps the low 15 bits of a hash to the three bits it sets in a Bloom filter block.
_BLOOM_MASKS = np.bitwise_or.reduce(
    [1 << (np.arange(2**15, dtype="u4") >> n & 31) for n in (0, 5, 10)]
)


def _bloom_keys(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes and Bloom filter bit masks for all words, followed by all bigrams."""
    words = codes.astype(np.uint64)
    keys = np.concatenate([words, words[:-1] << 32 | words[1:]]) * np.uint64(
        0x9E3779B97F4A7C15
    )
    hashes = keys >> 32
    return hashes, _BLOOM_MASKS.take(hashes.view(np.int64) & len(_BLOOM_MASKS) - 1)


def word_filter(codes: np.ndarray) -> np.ndarray:
    """Build a blocked Bloom filter of a text's words and bigrams, with one block per word."""
    blocks, (hashes, masks) = np.zeros(len(codes), np.uint32), _bloom_keys(codes)
    np.bitwise_or.at(blocks, (hashes * len(blocks) >> 32).view(np.int64), masks)
    return blocks


def _may_end_alignment(in_seed: np.ndarray, has_bigram: np.ndarray) -> np.ndarray:
    """Return a mask of the words in each row at which an alignment could reach its best score.

    After the last seed, matches must offset the edit penalties, which requires one matching bigram
    per ``EDIT_COST`` words.
    """
    bigrams_since_seed = has_bigram.cumsum(axis=1, dtype=np.int32)
    bigrams_since_seed -= np.maximum.accumulate(
        bigrams_since_seed * in_seed[:, 1:], axis=1
    )
    positions = np.arange(1, in_seed.shape[1], dtype=np.int32)
    words_since_seed = positions - np.maximum.accumulate(
        positions * in_seed[:, 1:], axis=1
    )
    may_end = in_seed.copy()
    may_end[:, 1:] |= has_bigram & (EDIT_COST * bigrams_since_seed >= words_since_seed)
    return may_end


def _candidate_windows(
    has_word: np.ndarray, has_bigram: np.ndarray, width: int, min_identity: float
) -> np.ndarray:
    """Return a mask of the ``width``-word windows in each row that could be part of a passage.

    A word missing from the other text costs one edit. Two adjacent words that occur there, but not
    as a bigram, cost half an edit or imply an insertion in the other text, which allows more edits.
    """
    in_seed = np.zeros_like(has_word)
    n_seeds = has_word.shape[1] - SEED_WORDS + 1
    is_seed = np.logical_and.reduce(
        [has_bigram[:, n : n + n_seeds] for n in range(SEED_WORDS - 1)]
    )
    for n in range(SEED_WORDS):
        in_seed[:, n : n + n_seeds] |= is_seed
    excess = min_identity - has_word.astype(float)
    excess[:, 1:] += min(0.5, min_identity) * (
        has_word[:, :-1] & has_word[:, 1:] & ~has_bigram
    )
    excess = excess.cumsum(axis=1)
    may_start = _may_end_alignment(in_seed[:, ::-1], has_bigram[:, ::-1])[:, ::-1]
    start_excess = np.maximum.accumulate(np.where(may_start, excess, -np.inf), axis=1)
    end_excess = np.where(_may_end_alignment(in_seed, has_bigram), excess, np.inf)
    end_excess = np.minimum.accumulate(end_excess[:, ::-1], axis=1)[:, ::-1][
        :, width - 1 :
    ]
    return end_excess <= start_excess[:, : end_excess.shape[1]] + (
        1 - min_identity + 1e-3
    )


class SourceFilters:
    """One ``word_filter`` per source text. They have no false negatives, so miss no passage."""

    def __init__(self, filters: list[np.ndarray]):
        self._cells = np.concatenate(filters)
        self._sizes = np.array(list(map(len, filters)), np.uint64)
        self._starts = self._sizes.cumsum() - self._sizes

    def windows(
        self,
        codes: np.ndarray,
        source_indices: np.ndarray,
        width: int,
        min_identity: float,
    ) -> np.ndarray:
        """Return a mask of the text's candidate ``width``-word windows for each given source."""
        hashes, masks = _bloom_keys(codes)
        offsets = self._starts[source_indices, None] + (
            hashes * self._sizes[source_indices, None] >> 32
        )
        in_filter = self._cells.take(offsets.view(np.int64)) & masks == masks
        has_word = in_filter[:, : len(codes)]
        has_bigram = in_filter[:, len(codes) :] & has_word[:, :-1] & has_word[:, 1:]
        return _candidate_windows(has_word, has_bigram, width, min_identity)

    def quotable(
        self,
        codes: np.ndarray,
        positions: np.ndarray,
        source_indices: np.ndarray,
        width: int,
        min_identity: float,
    ) -> list[int]:
        """Return the source indices that may share a passage with the text at any given position."""
        is_queried = np.zeros(len(codes), bool)
        is_queried[positions] = True
        queried_windows = window_sums(is_queried, width) > 0
        candidates = []
        batch_size = ceil(_WORDS_PER_BATCH / len(codes))
        for batch in (
            source_indices[i : i + batch_size]
            for i in range(0, len(source_indices), batch_size)
        ):
            windows = self.windows(codes, batch, width, min_identity)
            candidates += batch[(windows & queried_windows).any(axis=1)].tolist()
        return candidates


def _candidate_word_mask(
    codes: np.ndarray, other: np.ndarray, width: int, min_identity: float
) -> np.ndarray:
    return expand_window_mask(
        SourceFilters([word_filter(other)]).windows(codes, [0], width, min_identity)[0],
        width,
    )


def make_chain_filter(
    codes: np.ndarray, source_codes: np.ndarray, min_words: int, min_identity: float
) -> Callable[[Iterable[Anchor]], bool] | None:
    """Return a predicate that rejects chains that cannot yield a passage, or None if none can."""
    if min(len(codes), len(source_codes)) < SEED_WORDS:
        return None
    min_source_words = max(1, ceil(round(min_words * min_identity, 9)))
    if not (
        source_mask := _candidate_word_mask(
            source_codes, codes, min_source_words, min_identity
        )
    ).any():
        return None
    if not (
        doc_mask := _candidate_word_mask(codes, source_codes, min_words, min_identity)
    ).any():
        return None
    if not passes_ngram_filter(codes, source_codes, min_words, min_identity):
        return None
    return lambda chain: any(
        doc_mask[pos] and source_mask[source_pos] for pos, source_pos in chain
    )


pickle_module_by_value(__name__)
