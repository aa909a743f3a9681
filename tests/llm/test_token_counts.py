"""Tests that the BPE transducer's token counts match the tokenizers library."""

import json
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from fieldlore.llm import jobs, token_counts
from fieldlore.llm.bpe_transducer import CountingTransducer, parse_bpe_config
from fieldlore.llm.corpus import tokenizer_file
from fieldlore.llm.token_counts import count_tokens_per_text, count_tokens
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, get_physical_plan, sample

FRAGMENTS = [
    *"'stredvl aT1½!=<\n\t\xa0\N{IDEOGRAPHIC SPACE}\x1c\x85\x00\N{COMBINING ACUTE ACCENT}é日😀",
    *["re", "ll", "  ", "the", "23", "<|endoftext|>", "<|end", "|>"],
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def machine(path):
    return CountingTransducer(
        *parse_bpe_config(path.read_text(encoding="utf-8")), max_arcs=20_000
    )


@pytest.fixture(scope="module")
def expected(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda texts: [
        len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_counts_edge_case_fragments_in_random_order(machine, expected):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=n)) for n in [*range(14)] * 700 + [3_000] * 10
    ]
    assert count_tokens_per_text(machine, texts).tolist() == expected(texts)


def test_counts_long_runs_where_state_never_converges(machine, expected):
    texts = [
        "a" * 10_001,
        " " * 5_000 + "x",
        "x" + "=" * 30_003,
        "b" + "abc" * 5_000,
        "0" * 777,
    ]
    assert count_tokens_per_text(machine, texts).tolist() == expected(texts)


@pytest.mark.parametrize("chunk", [17, 33, 64])
def test_counts_are_independent_of_chunking_and_cache_eviction(
    machine, expected, monkeypatch, chunk
):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 200 // chunk)
    monkeypatch.setattr(machine, "_max_arcs", 10)
    texts = ["They'll say it's  unbelievable <|endoftext|> 12345 " * 9, "", "=" * 300]
    assert count_tokens_per_text(machine, texts).tolist() == expected(texts)


@pytest.mark.parametrize("seed", range(4))
def test_handles_merge_tables_with_overlapping_and_unreachable_rules(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        if "".join(pair := tuple(rng.choices(tokens[:9], k=2))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = ["".join(rng.choices("ab", k=n)) for n in [*range(40)] * 20]
    transducer = CountingTransducer(
        *parse_bpe_config(tokenizer.to_str()), max_arcs=10**6
    )
    assert count_tokens_per_text(transducer, texts).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_rejects_unsupported_tokenizers(path):
    with pytest.raises(ValueError, match="byte-level"):
        parse_bpe_config(
            tokenizer_file(jobs.SHARD_TOKENIZER).read_text(encoding="utf-8")
        )
    config = json.loads(path.read_text(encoding="utf-8"))
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="earlier"):
        CountingTransducer(*parse_bpe_config(json.dumps(config)), max_arcs=1)


def test_job_counts_sample_tokens_without_shuffle(spark, sample_dir, expected):
    rows = sample(sample_dir, "documents")
    result = jobs.token_counts(spark, sample_dir)
    counts = expected([row["text"] for row in rows])
    assert result.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert to_multiset(result) == to_multiset(
        (row["doc_id"], len(row["text"].encode()), n, n > 1024)
        for row, n in zip(rows, counts)
    )
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, path, expected):
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    assert to_multiset(count_tokens(odd_docs.coalesce(1), path)) == to_multiset(
        (row[0], len(text.encode()), n)
        for row, text, n in zip(EDGE_CASE_ROWS, texts, expected(texts))
    )
    assert count_tokens(no_docs, path).collect() == []
