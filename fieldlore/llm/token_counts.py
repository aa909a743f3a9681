"""Compute exact token counts without materializing the tokens.

Texts are split into chunks, which run through the tokenizer's transducer as a vectorized batch. This
gives each chunk a *state map* from its possible entry states to the corresponding exit state and
number of tokens emitted. Map composition is associative, so a prefix scan yields the cumulative
token count at the end of every chunk, regardless of where the chunk boundaries fall.
"""

from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from fieldlore.llm.bpe_transducer import (
    END,
    START,
    CountingTransducer,
    parse_bpe_config,
)
from fieldlore.llm.corpus import doc_id, valid_utf8_text
from fieldlore.llm.workers import WorkerLocal, map_texts
from fieldlore.sources.tasks import pickle_module_by_value

CHUNK_CHARS = 256
CHUNKS_PER_SCAN = 2_048
# This many preceding characters are almost always enough to determine a chunk's entry state.
LOOK_BACK = 24
# About 250 MB of compiled transitions per worker.
MAX_ARCS = 1_000_000

_STATES = 1 << 32


def _state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, first: int
) -> np.ndarray:
    """Return sorted ``(entry, exit, count)`` rows, with states encoded as ``chunk * _STATES + state``.

    Each map starts with an entry state predicted from the preceding characters, then expands to cover
    all exit states of the previous map, so the actual path from state ``first`` is included. Long
    repeating patterns never converge, so unexpected states are tried with an increasing lookahead.
    """
    predicted_states, _ = transducer.run(
        np.full(len(chunks) - 1, START), chunks[:-1, -LOOK_BACK:]
    )
    pending = np.arange(len(chunks)) * _STATES + np.append(first, predicted_states)
    rows, lookahead = np.empty((0, 3), np.int64), 1
    while len(pending):
        chunk_ids, entry_states = np.divmod(pending, _STATES)
        exit_states, counts = transducer.run(entry_states, chunks[chunk_ids])
        exits = (chunk_ids + 1) * _STATES + exit_states
        rows = np.vstack([rows, np.column_stack([pending, exits, counts])])
        candidates = np.add.outer(
            np.setdiff1d(exits, rows[:, 0]), np.arange(lookahead) * _STATES
        )
        pending = np.setdiff1d(
            candidates[candidates < len(chunks) * _STATES], rows[:, 0]
        )
        lookahead = min(2 * lookahead, len(chunks))
    return rows[np.argsort(rows[:, 0])]


def _prefix_scan(state_maps: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the cumulative token count at the end of each chunk, and the final state.

    Maps are composed by recursive doubling. Row ``k`` of each table holds the map composed so far
    for the chunks ending at ``k``, with one column per entry state of the first of those chunks.
    """
    entries, exits, emitted = state_maps.T
    chunk_ids = entries // _STATES
    first_rows = np.searchsorted(chunk_ids, np.arange(chunk_ids[-1] + 2))
    columns = np.arange(len(state_maps)) - first_rows[chunk_ids]
    next_columns, counts, states = tables = np.zeros(
        (3, chunk_ids[-1] + 1, columns.max() + 1), np.int64
    )
    next_columns[chunk_ids, columns] = (
        np.searchsorted(entries, exits) - first_rows[chunk_ids + 1]
    )
    counts[chunk_ids, columns], states[chunk_ids, columns] = emitted, exits % _STATES
    for level in range(int(chunk_ids[-1]).bit_length()):
        step = 1 << level
        composed = np.take_along_axis(
            tables[:, step:], next_columns[None, :-step], axis=2
        )
        composed[1] += counts[:-step]
        tables[:, step:] = composed
    return counts[:, 0], states[-1, 0]


def count_tokens_per_text(
    transducer: CountingTransducer, texts: list[str]
) -> np.ndarray:
    """Return the number of tokens in each text."""
    bounds = np.cumsum([0, *(len(text) // CHUNK_CHARS + 1 for text in texts)])
    symbols = np.full(bounds[-1] * CHUNK_CHARS, END, np.uint32)
    for text, start in zip(texts, (bounds * CHUNK_CHARS).tolist()):
        symbols[start : start + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        )
    chunks = symbols.reshape(-1, CHUNK_CHARS)
    totals, state = [[0]], START
    for batch in np.array_split(chunks, len(chunks) // CHUNKS_PER_SCAN + 1):
        counts, state = _prefix_scan(
            _state_maps(transducer, batch, transducer.make_room(state))
        )
        totals.append(totals[-1][-1] + counts)
    return np.diff(np.concatenate(totals)[bounds])


def token_count(spark: SparkSession, text: Column, tokenizer: str | Path) -> Column:
    """Count the tokens in a non-null text column using a byte-level BPE tokenizer file."""
    bpe_config = parse_bpe_config(Path(tokenizer).read_text(encoding="utf-8"))
    transducer = WorkerLocal(spark, CountingTransducer, *bpe_config, MAX_ARCS)
    return map_texts(
        text, lambda texts: count_tokens_per_text(transducer.get(), texts), "long"
    )


def count_tokens(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, without a shuffle.

    Counts match the tokenizers library with no special tokens added; a special token in the text
    counts as one. Null and empty texts have 0 tokens, and long texts are not truncated. Null ids
    and duplicate rows are kept, other columns are ignored, and empty input returns no rows.
    """
    text = valid_utf8_text()
    return docs.select(
        doc_id(),
        octet_length(text).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, text, tokenizer).alias("n_tokens"),
    )


pickle_module_by_value(__name__)
