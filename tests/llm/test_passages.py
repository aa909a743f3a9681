"""Tests that duplicate passages are removed from all but the first document, preserving other text."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fieldlore.llm import chaining, echo_regions, jobs, passage_bounds, seed_join
from fieldlore.llm import passages as passage_steps
from fieldlore.llm.passages import remove_repeated_passages, passage_report
from fieldlore.sources import tasks
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    sample,
)


def collect_report(spark, texts):
    report = passage_report(documents(spark, list(enumerate(texts))))
    return report.orderBy("doc_id").collect()


def find_shared_windows(texts, width):
    """Map each window of `width` words shared by multiple documents to their IDs."""
    doc_ids_by_window = defaultdict(set)
    for doc_id, text in texts.items():
        words = text.split()
        for pos in range(len(words) - width + 1):
            doc_ids_by_window[" ".join(words[pos : pos + width])].add(doc_id)
    return {window: ids for window, ids in doc_ids_by_window.items() if len(ids) > 1}


@pytest.mark.parametrize("seed", range(10))
def test_fenwick_tree_chaining_matches_quadratic_dp(seed):
    rng = random.Random(seed)
    anchors = [(pos, rng.randrange(300)) for pos in sorted(rng.sample(range(900), 80))]
    best_scores = []
    for pos, source_pos in anchors:
        predecessor_scores = [
            score - chaining.GAP_COST * (pos - a + source_pos - b)
            for (a, b), score in zip(anchors, best_scores)
            if b < source_pos
        ]
        best_scores.append(chaining.SEED_WORDS + max([0, *predecessor_scores]))
    assert chaining.best_predecessors(anchors)[0] == pytest.approx(best_scores)
    chains = list(chaining.chains(anchors))
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all(
        list(positions) == sorted(set(positions))
        for chain in chains
        for positions in zip(*chain)
    )


def test_handles_exact_fuzzy_moved_and_short_passages(spark):
    shared = random_text(200, "shared").split()
    other = random_text(60, "other")
    edited = [
        *shared[:30],
        "changed",
        *shared[31:70],
        *shared[73:110],
        "two",
        "more",
        *shared[110:],
    ]
    edited[150] = "again"
    unique = [random_text(25, n) for n in range(14)]
    texts = [
        f"{unique[0]} {' '.join(shared)}\n{other}",
        f"  {unique[1]}\n{' '.join(shared)} {unique[2]}\n",
        f"{unique[3]} {' '.join(edited)} {unique[4]}",
        f"{other} {unique[5]} {' '.join(shared[:50])}",
        f"{unique[6]} {' '.join(shared[100:149])} {unique[7]}",
        f"{' '.join(shared[:60])} {unique[8]} {' '.join(shared[85:])}",
        f"{random_text(60, 'twice')} {unique[9]} {random_text(60, 'twice')}",
    ]
    report = collect_report(spark, texts)
    assert [row.text for row in report] == [
        texts[0],
        f"  {unique[1]}\n{unique[2]}\n",
        f"{unique[3]} {unique[4]}",
        f"{unique[5]} ",
        texts[4],
        f"{unique[8]} ",
        texts[6],
    ]
    assert [row.n_removed_words for row in report] == [0, 200, 199, 110, 0, 175, 0]
    assert [tuple(passage) for passage in report[2].passages] == [
        (25, 224, 0, 1 - 7 / 200)
    ]


def mutate_words(words, positions):
    """Join the words into a string, replacing those at `positions` with placeholders."""
    return " ".join(
        f"edit{pos}" if pos in positions else word for pos, word in enumerate(words)
    )


def test_removes_passages_with_evenly_spaced_edits(spark):
    texts, expected = [], []
    for size in (54, 99, 199):
        for step in (5, 6, 8, 10):
            words = random_text(size, f"{size} {step}").split()
            texts += [" ".join(words), mutate_words(words, range(4, size - 4, step))]
            expected += [0, size]
    assert [row.n_removed_words for row in collect_report(spark, texts)] == expected


def test_extends_single_anchor_until_score_drops(spark):
    words = random_text(604, "lone").split()
    earlier_seeds = [
        " ".join(words[pos : pos + 4]) for pos in range(0, 604, 5) if pos != 300
    ]
    texts = [*earlier_seeds, " ".join(words), mutate_words(words, range(4, 604, 5))]
    assert [row.n_removed_words for row in collect_report(spark, texts)] == [
        0
    ] * 121 + [604]


def test_flank_filter_has_no_false_negatives():
    rng = np.random.default_rng(0)
    aligned_flanks = []
    for _ in range(3_000):
        words = rng.integers(0, 200, 80).tolist()
        source = []
        for pos, word in enumerate(words):
            edit = rng.integers(7) if pos < 18 else 3
            source += [[], [255], [255, word], [word]][min(edit, 3)]
        if (
            chaining._extend_alignment([(words, 0), (source, 0)], False)[0]
            >= chaining.FLANK_WORDS
        ):
            aligned_flanks.append(
                (words[: chaining.FLANK_WORDS], source[: chaining.SOURCE_FLANK_WORDS])
            )
    flanks, source_flanks = map(np.array, zip(*aligned_flanks))
    assert len(flanks) > 500 and chaining.may_align_flanks(flanks, source_flanks).all()
    assert not chaining.may_align_flanks(flanks[1:], source_flanks[:-1]).any()


def test_spurious_seed_matches_do_not_fetch_source_pages(spark, monkeypatch):
    sources = [[f"w{n}-{pos}" for pos in range(60)] for n in range(20)]
    spurious_text = " ".join(
        f"{' '.join(words[20:24])} own{n}" for n, words in enumerate(sources)
    )
    original_source_pages = passage_steps._source_pages
    requesting_ids = set()

    def spy_source_pages(chained, texts):
        requesting_ids.update(
            row.doc_id for row in chained.where("size(chains) > 0").collect()
        )
        return original_source_pages(chained, texts)

    monkeypatch.setattr(passage_steps, "_source_pages", spy_source_pages)
    report = collect_report(
        spark, [*map(" ".join, sources), spurious_text, " ".join(sources[0])]
    )
    assert [row.n_removed_words for row in report] == [0] * 21 + [60]
    assert requesting_ids == {21}


def test_removes_high_identity_segment_of_low_identity_alignment(spark):
    words = random_text(200, "loose").split()
    positions = {*range(4, 60, 5), *(pos for pos in range(64, 196) if pos % 8 < 3)}
    _, row = collect_report(spark, [" ".join(words), mutate_words(words, positions)])
    assert 64 <= row.n_removed_words < 100
    assert all(passage.identity >= 0.8 for passage in row.passages)


def test_repeated_line_removal_matches_brute_force(spark):
    texts = []
    for period in range(1, 15):
        for case, sizes in enumerate(
            [(200, 200), (50, 50, 49), (30, 60, 300), (300, 77)]
        ):
            for shift, size in enumerate(sizes):
                words = [
                    f"w{period}-{case}-{(pos + shift * case) % period}"
                    for pos in range(size)
                ]
                unique = [f"own{len(texts)}-{n}" for n in range(10 * case)]
                texts.append(" ".join([*unique[::2], *words, *unique[1::2]]))
    doc_ids_by_window = find_shared_windows(dict(enumerate(texts)), 50)
    expected = []
    for doc_id, words in enumerate(map(str.split, texts)):
        removed_positions = set()
        for pos in range(len(words) - 49):
            if (
                min(doc_ids_by_window.get(" ".join(words[pos : pos + 50]), [doc_id]))
                < doc_id
            ):
                removed_positions.update(range(pos, pos + 50))
        expected.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    assert [row.text.split() for row in collect_report(spark, texts)] == expected


def test_detects_duplicate_passage_despite_earlier_fragments(spark):
    words = random_text(55, "mosaic").split()
    fragments = [" ".join(words[pos : pos + 30]) for pos in range(0, 30, 5)]
    texts_with_passage = [
        f"{random_text(20, n)} {' '.join(words)} {random_text(20, -n)}"
        for n in (1, 2, 3)
    ]
    report = collect_report(spark, fragments + texts_with_passage)
    assert [row.n_removed_words for row in report] == [0] * 7 + [55, 55]


def test_detects_near_duplicate_despite_earlier_fragments(spark):
    words = random_text(55, "mosaic").split()
    fragments = [" ".join(words[pos : pos + 30]) for pos in range(0, 30, 5)] * 3
    passages = [
        *fragments,
        *(mutate_words(words, positions) for positions in ([], [27], [9, 30, 44])),
    ]
    texts = [
        f"{random_text(20, n)} {text} {random_text(20, f'end {n}')}"
        for n, text in enumerate(passages)
    ]
    report = collect_report(spark, texts)
    assert [row.n_removed_words for row in report] == [0] * 19 + [55, 55]
    assert [tuple(passage) for passage in report[19].passages] == [
        (20, 75, 18, 1 - 1 / 55)
    ]


def test_detects_near_duplicate_within_boilerplate_of_previously_seen_lines(spark):
    words = random_text(300, "boilerplate").split()
    lines = [" ".join(words[pos : pos + 20]) for pos in range(0, 300, 10)]
    report = collect_report(
        spark, [*lines, " ".join(words), mutate_words(words[230:290], [15, 30, 45])]
    )
    assert [row.n_removed_words for row in report] == [0] * 31 + [60]


def test_regions_that_share_only_a_common_line_are_not_paired(spark, monkeypatch):
    line = [f"line{pos}" for pos in range(13)]
    passage = [f"mosaic{pos}" for pos in range(55)]
    fragments = [" ".join(passage[pos : pos + 30]) for pos in range(0, 30, 5)] * 2
    common_line_texts = [" ".join([*line, *[f"own{n}"] * 40]) for n in range(60)]
    parts = [
        *common_line_texts,
        *fragments,
        " ".join(passage),
        mutate_words(passage, [27]),
    ]
    texts = [
        f"{random_text(200, n)} {part} {random_text(20, f'end {n}')}"
        for n, part in enumerate(parts)
    ]
    original_with_all = echo_regions._with_all
    paired_ids = set()

    def spy_with_all(*args, **kwargs):
        pairs = original_with_all(*args, **kwargs)
        paired_ids.update(row.region.doc_id for row in pairs.collect())
        return pairs

    monkeypatch.setattr(echo_regions, "_with_all", spy_with_all)
    monkeypatch.setattr(echo_regions, "_WORDS_PER_INDEX", 2_500, raising=False)
    assert [row.n_removed_words for row in collect_report(spark, texts)] == [0] * 73 + [
        55
    ]
    assert 73 in paired_ids and min(paired_ids) >= len(common_line_texts)


def test_regions_that_repeat_a_common_line_are_not_paired(spark, monkeypatch):
    line = [f"line{pos}" for pos in range(13)]
    passage = [f"mosaic{pos}" for pos in range(55)]
    fragments = [" ".join(passage[pos : pos + 30]) for pos in range(0, 30, 5)] * 2
    common_line_texts = [
        " ".join([*line * (2 + n % 2), random_text(40, f"gap {n}"), *line])
        for n in range(60)
    ]
    parts = [
        *common_line_texts,
        *fragments,
        " ".join(passage),
        mutate_words(passage, [27]),
    ]
    texts = [
        f"{random_text(40, n)} {part} {random_text(40, f'end {n}')}"
        for n, part in enumerate(parts)
    ]
    original_with_all = echo_regions._with_all
    paired_ids = []

    def spy_with_all(*args, **kwargs):
        pairs = original_with_all(*args, **kwargs)
        paired_ids.extend(row.region.doc_id for row in pairs.collect())
        return pairs

    monkeypatch.setattr(echo_regions, "_with_all", spy_with_all)
    assert [row.n_removed_words for row in collect_report(spark, texts)] == [0] * 73 + [
        55
    ]
    assert 73 in paired_ids and min(paired_ids) >= len(common_line_texts)


@pytest.mark.parametrize(
    "limits", [(50, 0.8), (20, 0.9), (30, 0.6), (12, 0.3), (4, 1.0)]
)
def test_chain_and_source_filters_have_no_false_negatives(limits):
    rng, n_passages = np.random.default_rng(0), 0
    for _ in range(400):
        vocab_size = rng.choice([8, 40, 10_000])
        edit_rarity = rng.choice([9, 12, 16, 30])
        words = rng.integers(0, vocab_size, limits[0] + rng.integers(30)).tolist()
        source = []
        for word, random_word in zip(
            words, rng.integers(0, vocab_size, len(words)).tolist()
        ):
            source += [[], [random_word], [random_word, word], [word]][
                min(rng.integers(edit_rarity), 3)
            ]
        codes = np.array(words, "<u4")
        source_codes = np.array(source, "<u4")
        is_open = np.ones(len(words) - chaining.SEED_WORDS + 1, bool)
        for chain in chaining.chains(
            echo_regions._find_anchors(codes, source_codes, is_open, limits[0])
        ):
            for passage in chaining.align_chain(words, source, chain, *limits)[0]:
                n_passages += 1
                assert passage_bounds.make_chain_filter(codes, source_codes, *limits)(
                    chain
                )
                source_filters = passage_bounds.SourceFilters(
                    [*map(passage_bounds.word_filter, (codes, source_codes))]
                )
                for pos in (passage.first, passage.end - 1):
                    assert source_filters.quotable(
                        codes, np.array([pos]), np.array([1]), *limits
                    ) == [1]
    assert n_passages > 50


def test_word_hashes_match_crc32_of_normalized_words_for_any_slice():
    # Synthetic data, including bytes that are not valid UTF-8.
    texts = [
        b" A.\t(C) ",
        b"",
        b" \n",
        b". '' x",
        "É\xa0é\x1cz".encode(),
        b"\xff\x00 \x85a\x0bb",
    ]
    expected = [
        [crc32(word.strip(b".,;:!?\"'()")) for word in t.lower().split()] for t in texts
    ]
    for start in range(len(texts)):
        for end in range(start, len(texts) + 1):
            actual = chaining.hash_words(pa.array(texts)[start:end])
            assert [codes.tolist() for codes in actual] == expected[start:end]


def test_ngram_filter_rejects_single_repeated_seed_but_accepts_near_duplicates():
    line = np.arange(30)
    source_line = np.append(np.arange(4), np.arange(100, 126))
    assert not chaining.passes_ngram_filter(
        np.tile(line, 100), np.tile(source_line, 100), 50, 0.8
    )
    words = np.arange(50)
    positions = np.arange(4, 44, 4)
    sources = [
        np.where(np.isin(words, positions), 99, words),
        np.delete(words, positions),
        np.insert(words, np.arange(3, 39, 3), 99),
    ]
    assert all(
        chaining.passes_ngram_filter(words, source, 50, 0.8) for source in sources
    )


def test_groups_chains_into_one_entry_per_source(spark, monkeypatch):
    text = " ".join([f"line{pos}" for pos in range(7)] * 300)
    original_source_pages = passage_steps._source_pages
    entry_counts = []

    def spy_source_pages(chained, texts):
        entry_counts.extend(
            len(row.chains) for row in chained.where("doc_id = 1").collect()
        )
        return original_source_pages(chained, texts)

    monkeypatch.setattr(passage_steps, "_source_pages", spy_source_pages)
    assert [row.n_removed_words for row in collect_report(spark, [text, text])] == [
        0,
        2_100,
    ]
    assert set(entry_counts) == {1}


def test_region_stores_one_bit_per_seed_and_masks_seeds_in_removed_spans():
    codes = np.arange(1_000, dtype="<u4")
    is_repeated = np.arange(997) >= 225
    [(start, words, bits)] = echo_regions.find_regions(
        codes, is_repeated, codes >= 900, 50
    )
    assert (start, len(bits)) == (200, 100)
    removed_spans = [(0, 150), (180, 260), (500, 560)]
    row = {"region": {"start": start}, "codes": words, "is_open": bits}
    row["cuts"] = [
        {"first_word": first, "end_word": end} for first, end in removed_spans
    ]
    [updated] = echo_regions._update_open_seeds([row])
    expected = [
        pos
        for pos in range(225, 900)
        if not any(a <= pos <= b - 4 for a, b in removed_spans)
    ]
    assert (
        start + np.flatnonzero(echo_regions._decode_region(updated)[1])
    ).tolist() == expected
    assert updated["seeds"].tolist() == sorted(
        chaining.window_hashes(codes, 4)[expected].tolist()
    )


def test_columnar_record_conversion_matches_arrow_to_pylist():
    item = {"id": -(2**63), "at": [2**31 - 1, None], "codes": b"\0", "identity": 0.5}
    nested = [
        [item, None, item | {"id": None, "at": None}],
        None,
        [],
        [item | {"at": []}],
    ]
    columns = {
        "id": [2**63 - 1, None, 0, 1],
        "nested": nested,
        "text": ["é", "", None, "a"],
    }
    batch = pa.record_batch({name: values * 40 for name, values in columns.items()})
    for batch_slice in (batch, batch[1:2], batch[2:3], batch[3:150], batch[:0]):
        assert repr(list(tasks._records([batch_slice]))) == repr(
            batch_slice.to_pylist()
        )


def test_sorts_hashes_that_differ_only_in_low_bits():
    rng = np.random.default_rng(0)
    for size in (0, 1, 2, 256, 5_000):
        high_bits, low_bits = rng.integers(0, 16, (2, size), np.uint64)
        hashes = high_bits << 60 | low_bits
        assert (
            seed_join._argsort_hashes(hashes).tolist()
            == hashes.argsort(kind="stable").tolist()
        )


def test_chaining_fast_path_for_close_anchors_matches_fenwick_tree(monkeypatch):
    steps = np.random.default_rng(0).integers([1, -2], 60, (2_000, 4, 2))
    cases = [list(map(tuple, anchors)) for anchors in steps.cumsum(axis=1).tolist()]
    actual = [list(chaining.chains(anchors)) for anchors in cases]
    monkeypatch.setattr(chaining, "_SURE_GAP", 0)
    assert actual == [list(chaining.chains(anchors)) for anchors in cases]


def test_removes_high_frequency_passage_without_broadcast_joins(spark, session_conf):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passage = random_text(51, "hot")
    texts = [
        f"{random_text(30, n)} u{n} {passage * (n % 3 == 0)} v{n} {random_text(9, -n)}"
        for n in range(900)
    ]
    removed = [row.n_removed_words for row in collect_report(spark, texts)]
    assert removed == [51 * (n > 0 and n % 3 == 0) for n in range(900)]


def test_job_removes_long_duplicate_passages_and_preserves_other_documents(
    spark, larger_dir
):
    before = {row["doc_id"]: row["text"] for row in sample(larger_dir, "documents")}
    result = jobs.deduplicated_passages(spark, larger_dir)
    assert result.columns == ["doc_id", "text", "n_removed_words", "passages"]
    after = {row.doc_id: row.text for row in result.collect()}
    assert after.keys() == before.keys()
    assert len(find_shared_windows(before, 50)) > 1_000 and not find_shared_windows(
        after, 50
    )
    ids_with_repeats = {
        n for ids in find_shared_windows(before, 8).values() for n in ids - {min(ids)}
    }
    assert {n for n in before if after[n] != before[n]} <= ids_with_repeats


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    long_text = EDGE_CASE_ROWS[11][1]
    null_id_text = EDGE_CASE_ROWS[8][1]
    rows = [
        *EDGE_CASE_ROWS,
        (8, long_text[-2_000:].partition(" ")[2]),
        *[(9, f"{null_id_text} né")] * 2,
        (10, null_id_text),
    ]
    docs = documents(spark, rows).withColumns({"n_chars": lit(-1), "row": lit("kept")})
    shortened = long_text.removesuffix(rows[-4][1])
    assert to_multiset(remove_repeated_passages(docs)) == to_multiset(
        [
            *((n, text, -1, "kept") for n, text in rows[:-3] if text != long_text),
            (2**63 - 1, shortened, len(shortened), "kept"),
            *[(9, "né", 2, "kept")] * 2,
        ]
    )
    assert to_multiset(remove_repeated_passages(odd_docs)) == to_multiset(odd_docs)
    assert passage_report(no_docs).collect() == []
