"""Tests that text statistics are exact and the label model learns the accuracy of each rule."""

import random
import re
from collections import Counter

import pytest

from fieldlore.llm import jobs
from fieldlore.llm.quality import (
    RULES,
    Rule,
    fit_label_model,
    score_quality,
    text_statistics,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    get_physical_plan,
    random_text,
    sample,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_counts(doc_id, text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + k
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)
    pattern_counts = Counter()
    for label in rng.choices([1, -1], [0.7, 0.3], k=40_000):
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.7) for vote in votes)] += 1
    model = fit_label_model(pattern_counts, 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)


def test_noisy_rule_does_not_reject_documents(spark):
    rows = [
        (n, random_text(100 + n, n).replace(" ", " | " if n % 5 == 0 else " "))
        for n in range(200)
    ]
    rules = [*RULES, Rule("noise", bad="word_chars % 2 = 0")]
    scored_rows = (
        score_quality(documents(spark, rows), rules).orderBy("doc_id").collect()
    )
    assert [row.kept for row in scored_rows] == [n % 5 != 0 for n in range(200)]
    assert sum(row.kept and row.objections == ["noise"] for row in scored_rows) > 50


def test_job_matches_reference_counts_and_sample_labels(spark, larger_dir):
    result = jobs.quality_verdicts(spark, larger_dir)
    assert result.columns == [*BASE_COLUMNS, "kept", "p_good", "objections"]
    rows = result.collect()
    labels = {r["doc_id"]: r["quality"] for r in sample(larger_dir, "labels")}
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        reference_counts(row["doc_id"], row["text"])
        for row in sample(larger_dir, "documents")
    )
    assert not any(row.kept and row.base_failed for row in rows)
    label_matches = [
        r.kept == labels[r.doc_id]
        for r in rows
        if r.doc_id in labels and not r.base_failed
    ]
    assert sum(label_matches) / len(label_matches) > 0.98


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    assert to_multiset(score_quality(odd_docs).select(BASE_COLUMNS)) == to_multiset(
        reference_counts(*row) for row in EDGE_CASE_ROWS
    )
    assert score_quality(no_docs).collect() == []
    half_repeated = f"{random_text(20, 1)} {random_text(40, 2)} {random_text(20, 1)}"
    rows = list(
        enumerate(
            [
                "a a a",
                "a a a a",
                "x\r\nx\nx\n \n \nx\xa0y <|>",
                "ab c d a bc d",
                half_repeated,
            ]
        )
    )
    docs = documents(spark, rows)
    assert to_multiset(score_quality(docs).select(BASE_COLUMNS)) == to_multiset(
        reference_counts(*row) for row in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(text_statistics(docs))
    )
