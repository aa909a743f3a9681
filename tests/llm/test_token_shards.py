"""Tests that shards round-trip the tokenizer's IDs and wavelet matrix queries match a plain array."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from fieldlore.llm import encoding, jobs
from fieldlore.llm import token_shards as shards
from fieldlore.llm.corpus import tokenizer_file
from fieldlore.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    sample,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(jobs.SHARD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize(
    ("size", "symbols"),
    [(1, 1), (511, 2), (512, 3), (5_000, 256), (5_000, 257), (90_000, 200_000)],
)
def test_wavelet_matrix_queries_match_plain_array(size, symbols):
    values = np.random.default_rng(size).integers(symbols, size=size).astype("<u4") * 3
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.decode().tolist()
        == values.tolist()
        == matrix.access(np.arange(size)).tolist()
    )
    for symbol in (*values[:20].tolist(), int(values.max()), 1, 10**7):
        assert matrix.count(symbol) == (values == symbol).sum()
        assert (
            matrix.locate(symbol).tolist() == np.flatnonzero(values == symbol).tolist()
        )


@pytest.mark.parametrize("name", [jobs.SHARD_TOKENIZER, jobs.COUNTING_TOKENIZER])
def test_encoder_matches_reference_tokenizer_on_full_texts(name, monkeypatch):
    monkeypatch.setattr(encoding, "MEMORY_BYTES", 1_000)
    fragments = [
        *" \n\x0b\x1c\x85\xa0`'sΣJ̌İ1.,!*éÖ×",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "the",
    ]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(fragments, n)) for n in [*range(15)] * 100]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    encoder = encoding.Encoder(tokenizer.to_str())
    for batch in (
        texts[:500],
        texts,
        [random_text(99, n) for n in range(9)],
        [""] * 5,
        texts[::-1],
    ):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(batch)[3:])
        ]
        assert actual == [
            e.ids for e in tokenizer.encode_batch(batch[3:], add_special_tokens=False)
        ]


def test_job_round_trips_sample_in_doc_id_order(spark, sample_dir, ids_of):
    rows = sorted(
        (row["doc_id"], ids_of(row["text"])) for row in sample(sample_dir, "documents")
    )
    starts = [0, *accumulate(len(ids) for _, ids in rows)]
    result = jobs.token_shards(spark, sample_dir)
    assert result.dtypes == [
        (c, "bigint") for c in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert to_multiset(result) == to_multiset(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(rows, starts)
    )


def test_queries_across_multiple_shards(spark, tmp_path, path, ids_of):
    rows = [(n, random_text(40, n)) for n in range(60)]
    shard_dir = str(tmp_path)
    manifest = shards.write_token_shards(
        documents(spark, rows[::-1]), shard_dir, path, 1, 200
    )
    stream = [
        (n, offset, token)
        for n, text in rows
        for offset, token in enumerate(ids_of(text))
    ]
    target_token = stream[3][2]
    occurrences = [
        (n, offset, position)
        for position, (n, offset, token) in enumerate(stream)
        if token == target_token
    ]
    (tmp_path / "shard-left-by-a-lost-task.wm.zst").write_bytes(b"made-up rubbish")

    assert manifest.count() > 16
    assert to_multiset(
        shards.find_token(spark, shard_dir, target_token)
    ) == to_multiset(occurrences)
    assert to_multiset(
        shards.token_frequencies(spark, shard_dir, [1, target_token, 49_000])
    ) == to_multiset([(1, 60), (target_token, len(occurrences)), (49_000, 0)])
    assert to_multiset(
        shards.read_token_range(spark, shard_dir, 150, 900)
    ) == to_multiset((position, stream[position][2]) for position in range(150, 900))
    with pytest.raises(FileExistsError):
        shards.write_token_shards(documents(spark, rows), shard_dir, path, 1)

    # Flip one bit to simulate a corrupted shard.
    content = bytearray((tmp_path / manifest.first().file).read_bytes())
    content[-9] ^= 1
    with pytest.raises(zstandard.ZstdError):
        shards.Shard.from_bytes(bytes(content))


def test_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, tmp_path, path, ids_of
):
    shards.write_token_shards(odd_docs, str(tmp_path / "odd"), path, 1)
    stored = (
        shards.read_token_shards(spark, str(tmp_path / "odd"))
        .orderBy("start")
        .collect()
    )
    assert to_multiset((row.doc_id, row.token_ids) for row in stored) == to_multiset(
        (doc_id, ids_of(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in stored][:4] == [None, None, -(2**63), 1]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    assert (
        shards.write_token_shards(no_docs, str(tmp_path / "none"), path, 1).count() == 0
    )
    assert shards.read_token_shards(spark, str(tmp_path / "none")).collect() == []
