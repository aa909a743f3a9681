"""Encode text as token IDs with the tokenizers library, caching per word where that is safe."""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from fieldlore.llm.workers import slice_by_bytes
from fieldlore.sources.tasks import pickle_module_by_value

# A worker's word cache stops growing at this size. Frequent words appear early, so little is lost.
MEMORY_BYTES = 40 << 20

_WORDS_PER_CALL = 256
_BYTES_IN_CACHE = 1 << 16
_PUNCTUATION = ".,;:!?#$%&*)"
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
# Words unchanged by normalization and pre-tokenization, and words likely to be a single pre-token.
_WORD_PATTERNS = r"^[a-z]+[ \n]?$", r"^\pL+[ \n]?$"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def _supports_per_word_encoding(tokenizer: Tokenizer, config: dict) -> bool:
    """Check that encoding each word from ``_split_words`` matches encoding the whole text.

    The model must also mark pre-token boundaries with an end-of-word suffix.
    """
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenize = (
        tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else None
    )
    probe = " a b\n1 2 ! ? " + "".join(f"a{char}" for char in _PUNCTUATION)
    added_token_chars = "".join(token["content"] for token in config["added_tokens"])
    return bool(
        pre_tokenize
        and config["model"].get("end_of_word_suffix")
        and [pre_token for pre_token, _ in pre_tokenize(probe)]
        == list("".join(probe.split()))
        and [pre_token for pre_token, _ in pre_tokenize(ascii_lowercase)]
        == [ascii_lowercase]
        and all(
            step["type"] in ("NFC", "NFD", "Lowercase") or step == _COLLAPSE_WHITESPACE
            for step in normalizer.get("normalizers", [normalizer])
        )
        and not any(token["content"].isalpha() for token in config["added_tokens"])
        and set(added_token_chars).isdisjoint(" \n" + _PUNCTUATION)
    )


def _get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes and their zero-based offsets, including the end."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag the bytes that end a word: a space, a newline, or a letter before ``_PUNCTUATION``."""
    lowercased = data | 0x20
    is_letter = lowercased - ord("a") < 26
    # UTF-8 encodes the letters U+00E0 to U+00F6 as the byte C3 followed by a byte from A0 to B6.
    is_letter[1:] |= (data[:-1] == 0xC3) & (lowercased[1:] - 0xA0 <= 0xB6 - 0xA0)
    is_punctuation = np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    is_word_end = (data == ord(" ")) | (data == ord("\n"))
    is_word_end[:-1] |= is_letter[:-1] & is_punctuation[1:]
    return is_word_end


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of the texts' words and the word offset of each text."""
    data, text_offsets = _get_string_buffers(texts)
    is_boundary = np.append(True, _word_ends(data))
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return _to_binary_array(data, offsets), np.searchsorted(offsets, text_offsets)


def _encode_text(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    texts = [text.decode(errors="replace")]
    return np.array(
        tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids, "<u4"
    )


class Encoder:
    """Encodes texts as token IDs, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = self._known_ids = pa.array([], pa.binary())
        self._model_alone = Tokenizer(self._tokenizer.model)
        self._model_alone.pre_tokenizer = WhitespaceSplit()
        self._ends_piece = None
        if _supports_per_word_encoding(self._tokenizer, config):
            vocabulary = self._tokenizer.get_vocab()
            suffix = config["model"]["end_of_word_suffix"]
            self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_piece[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token IDs of each text, without adding special tokens."""
        if self._ends_piece is None:
            yield from self._encode_each(
                texts.cast(pa.binary()).to_pylist()
            ).to_pylist()
            return
        chunks = [
            _split_words(texts[chunk_slice])
            for chunk_slice in slice_by_bytes(texts, _BYTES_IN_CACHE)
        ]
        words = pa.chunked_array([words for words, _ in chunks], pa.binary())
        dict_encoded = words.dictionary_encode().combine_chunks()
        ids_by_word = self._look_up(dict_encoded.dictionary)
        indices = dict_encoded.indices
        # Arrow would otherwise retain its hash table allocations, which dominate worker memory.
        pa.default_memory_pool().release_unused()
        for words, word_offsets in chunks:
            ids, offsets = _get_string_buffers(ids_by_word.take(indices[: len(words)]))
            indices = indices[len(words) :]
            yield from (
                ids[start:end].tobytes()
                for start, end in pairwise(offsets[word_offsets].tolist())
            )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token IDs of distinct words, tokenizing only the cache misses."""
        cache_matches = pc.index_in(self._known, distinct_words)
        indices = np.full(len(distinct_words), -1, np.int32)
        indices[cache_matches.drop_null()] = pc.indices_nonzero(
            cache_matches.is_valid()
        )
        cache_misses = np.flatnonzero(indices < 0)
        uncached_words = distinct_words.take(cache_misses).view(pa.string())
        match_counts = sum(
            np.asarray(pc.match_substring_regex(uncached_words, pattern))
            for pattern in _WORD_PATTERNS
        )
        other_indices, alpha_indices, lowercase_indices = (
            cache_misses[match_counts == count] for count in range(3)
        )
        ids = pa.concat_arrays(
            [
                self._known_ids,
                *self._encode_plain(
                    distinct_words.take(lowercase_indices), self._model_alone
                ),
                *self._encode_plain(
                    distinct_words.take(alpha_indices), self._tokenizer
                ),
                self._encode_each(distinct_words.take(other_indices).to_pylist()),
            ]
        )
        new_indices = np.concatenate([lowercase_indices, alpha_indices, other_indices])
        indices[new_indices] = np.arange(len(self._known), len(ids))
        if self._known.nbytes + self._known_ids.nbytes < MEMORY_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, distinct_words.take(new_indices)]),
                ids,
            )
        return ids.take(indices)

    def _encode_each(self, words: Sequence[bytes]) -> pa.Array:
        return pa.array(
            [_encode_text(self._tokenizer, word).tobytes() for word in words],
            pa.binary(),
        )

    def _encode_plain(
        self, words: pa.Array, tokenizer: Tokenizer
    ) -> Iterator[pa.Array]:
        """Encode alphabetic words in batches, with one tokenizer call per batch.

        If a batch has as many pre-tokens as words, each word is exactly one pre-token. Otherwise,
        fall back to encoding its words individually.
        """
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            ids = _encode_text(tokenizer, b" ".join(batch))
            end_offsets = np.flatnonzero(self._ends_piece[ids]) + 1
            is_one_to_one = len(end_offsets) == len(batch)
            yield (
                _to_binary_array(ids, 4 * np.append(0, end_offsets))
                if is_one_to_one
                else self._encode_each(batch)
            )


pickle_module_by_value(__name__)
