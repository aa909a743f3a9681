"""Compile a byte-level BPE tokenizer into a deterministic transducer that counts tokens.

Three finite-state machines run in series. The first extracts special tokens, the second splits the
remaining text like the byte-level pre-tokenizer, and the third tracks BPE merges within each
pre-token. Their product consumes one character per transition and emits the number of newly
finalized tokens.

The product has too many states to enumerate, and a corpus visits few of them. Transitions (arcs)
are therefore compiled lazily on first use and cached in a lookup table.
"""

import json
from math import inf

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from fieldlore.sources.tasks import pickle_module_by_value

# End-of-text symbol. Flushes pending tokens and resets the state to ``START``.
END = 0x110000
START = 0
# Suffixes that the byte-level pre-tokenizer splits into separate pre-tokens.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_CUT, _SPECIAL = "<cut>", "<special>"
_LOW_BITS, _SLOT_BITS = 21, 22
_LOW_MASK = (1 << _LOW_BITS) - 1
_BETWEEN_PIECES = ("", "")
_EMPTY_PIECE = (("", "", 0),)


def _match_special_tokens(
    specials: tuple[str, ...], buf: str, char: str
) -> tuple[str, list[str]]:
    """Match special tokens (stage 1). The state is the buffered prefix of a special token."""
    if char == _CUT:
        return "", [*buf, _CUT]
    buf, emitted = buf + char, []
    while buf and not any(special.startswith(buf) for special in specials):
        emitted.append(buf[0])
        buf = buf[1:]
    return ("", [*emitted, _CUT, _SPECIAL]) if buf in specials else (buf, emitted)


class _PreTokenizer:
    """Pre-tokenizer (stage 2). The state is the current pre-token's character class and a buffer.

    It buffers the last whitespace character of a run, which may belong to the next pre-token, and
    any partially matched contraction.
    """

    def __init__(self):
        self._library = ByteLevel(add_prefix_space=False)
        self._described = {_CUT: (_CUT, "")}

    def describe(self, char: str) -> tuple[str, str]:
        """Get a character's class and bytes from ``tokenizers``, to match its Unicode tables."""
        if char not in self._described:
            split = self._library.pre_tokenize_str
            char_class = next(
                (sample for sample in "a1!" if len(split(sample + char)) == 1), " "
            )
            self._described[char] = char_class, split(char)[0][0]
        return self._described[char]

    def step(
        self, state: tuple[str, str], char: str, out: list[str]
    ) -> tuple[str, str]:
        """Consume ``char``, append characters and boundaries to ``out``; return the next state."""
        (current_class, buf), char_class = state, self.describe(char)[0]
        if buf.startswith("'"):
            if buf + char in CONTRACTIONS:
                out += [*buf, char, _CUT]
                return _BETWEEN_PIECES
            if any(suffix.startswith(buf + char) for suffix in CONTRACTIONS):
                return current_class, buf + char
            out.append("'")
            state = self.step(("!", ""), buf[1], out) if buf[1:] else ("!", "")
            return self.step(state, char, out)
        if buf and char_class == " ":
            out.append(buf)
            return char_class, char
        if buf == " " and char != _CUT:
            out += [_CUT, buf, char]
            return char_class, ""
        if buf:
            out += [buf] if char == _CUT else [_CUT, buf]
        if char_class != current_class:
            out.append(_CUT)
            if char == _CUT:
                return _BETWEEN_PIECES
            if char_class == " " or char == "'":
                return char_class, char
        out.append(char)
        return char_class, ""


class _BpeMerger:
    """BPE merge automaton (stage 3), made deterministic by subset construction.

    A token sequence is a valid BPE output if and only if every adjacent pair remains separate when
    encoded in isolation. A state lists the pre-token's viable *candidate* tokenizations, each as
    (last complete token, pending bytes, number of complete tokens not yet emitted). The last
    candidate has no pending bytes and is the correct one if the pre-token ends here.
    """

    def __init__(self, merges: list[tuple[str, str]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._merges = merges
        self._made: dict[str, int] = {}
        seen_tokens: set[str] = set()
        for rank, (left, right) in enumerate(merges):
            parts = [part for part in (left, right) if len(part) > 1]
            if left + right in seen_tokens or not seen_tokens.issuperset(parts):
                raise ValueError("every merge must make a new token from earlier ones")
            if all(part in self._made for part in parts) and self._stay_apart(
                left, right, rank
            ):
                self._made[left + right] = rank
            seen_tokens.add(left + right)
        self._starts = {
            token[:end] for token in self._made for end in range(1, len(token))
        }

    def _stay_apart(self, left: str, right: str, rank_limit: float = inf) -> bool:
        """Undo both tokens' merges in reverse to check that no cross-boundary merge comes first."""
        while self._ranks.get((left, right), inf) >= rank_limit:
            left_rank = self._made.get(left, -1)
            right_rank = self._made.get(right, -1)
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._merges[left_rank][1]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self._merges[right_rank][0]
            else:
                return True
        return False

    def step(self, candidates: tuple, byte: str) -> tuple[tuple, int]:
        """Consume a byte; return the next state and the token count common to all candidates."""
        successors = []
        for prev, pending, n_tokens in candidates:
            pending += byte
            if pending in self._starts:
                successors.append((prev, pending, n_tokens))
            if (pending == byte or pending in self._made) and self._stay_apart(
                prev, pending
            ):
                completed = pending, "", n_tokens + 1
        successors.append(completed)
        n_emitted = min(candidate[2] for candidate in successors)
        return (
            tuple((prev, pending, n - n_emitted) for prev, pending, n in successors),
            n_emitted,
        )


def parse_bpe_config(
    tokenizer_json: str,
) -> tuple[list[tuple[str, str]], tuple[str, ...]]:
    """Parse a tokenizer's merges and special tokens; raise ``ValueError`` if it is unsupported."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    specials = tuple(token["content"] for token in added)
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], splitter.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(
            token != other and token in other
            for token in specials
            for other in specials
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    return merges, specials


class CountingTransducer:
    """Product of the three stages, with integer state IDs, vectorized over a batch of inputs."""

    def __init__(
        self, merges: list[tuple[str, str]], specials: tuple[str, ...], max_arcs: int
    ):
        self._specials = specials
        self._max_arcs = max_arcs
        self._splitter = _PreTokenizer()
        self._merger = _BpeMerger(merges)
        self._forget()

    def _forget(self) -> None:
        self._states, self._numbers, self._arcs, self._readings = [], {}, {}, {}
        # Direct-mapped cache of (key, arc) rows, indexed by key hash for vectorized NumPy lookups.
        self._slots = np.full((1 << _SLOT_BITS, 2), _LOW_MASK, np.uint64)
        self._number(("", *_BETWEEN_PIECES, *_EMPTY_PIECE))

    def _number(self, state: tuple) -> int:
        if (state_id := self._numbers.get(state)) is None:
            state = tuple(map(self._readings.setdefault, state, state))
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
        return state_id

    def _compile(self, key: int) -> int:
        """Compile a packed (state, symbol) key into a packed (next state, token count) arc."""
        state = self._states[key >> _LOW_BITS]
        symbol = key & _LOW_MASK
        char = _CUT if symbol == END else chr(symbol)
        buf, emitted = _match_special_tokens(self._specials, state[0], char)
        split_state = state[1:3]
        candidates = state[3:]
        n_tokens = 0
        pre_tokenized = []
        for char in emitted:
            if char == _SPECIAL:
                n_tokens += 1
            else:
                split_state = self._splitter.step(split_state, char, pre_tokenized)
        for char in pre_tokenized:
            if char == _CUT:
                n_tokens = n_tokens + candidates[-1][2]
                candidates = _EMPTY_PIECE
            for byte in self._splitter.describe(char)[1]:
                candidates, n_emitted = self._merger.step(candidates, byte)
                n_tokens += n_emitted
        arc = self._arcs[key] = (
            self._number((buf, *split_state, *candidates)) << _LOW_BITS | n_tokens
        )
        return arc

    def make_room(self, state_id: int) -> int:
        """Clear the arc cache if it exceeds ``max_arcs``, and return the given state's new ID."""
        state = self._states[state_id]
        if len(self._arcs) > self._max_arcs:
            self._forget()
        return self._number(state)

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of ``symbols`` from its start state; return end states and token counts."""
        keys = states.astype(np.uint64) << _LOW_BITS
        counts = np.zeros(len(states), np.uint64)
        for column in np.ascontiguousarray(symbols.T):
            keys |= column
            slots = (keys * 0x9E3779B97F4A7C15 >> 64 - _SLOT_BITS).view(np.int64)
            entries = self._slots.take(slots, axis=0)
            if len(misses := np.flatnonzero(entries[:, 0] != keys)):
                miss_keys = entries[misses, 0] = keys[misses].tolist()
                entries[misses, 1] = [
                    self._arcs.get(k) or self._compile(k) for k in miss_keys
                ]
                self._slots[slots[misses]] = entries[misses]
            n_emitted = entries[:, 1] & _LOW_MASK
            counts += n_emitted
            keys = entries[:, 1] - n_emitted
        return (keys >> _LOW_BITS).astype(np.int64), counts.astype(np.int64)


pickle_module_by_value(__name__)
