"""Tests for clause-weighted toxicity scoring and insult learning. All abusive text is synthetic."""

import random
import zlib

import pytest
from pyspark.sql.functions import col, when

from fieldlore.llm import clause_grammar as grammar
from fieldlore.llm import jobs
from fieldlore.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    sample,
)

LABELS_SCHEMA = "doc_id long, toxic int"
ABUSIVE = [
    "You are an idiot.",
    "I will hurt you",
    "Stupid, worthless scum!",
    "It is not raining, you moron.",
    "They said hello. You’re an IDIOT",
    random_text(30_000, "calm") + " You pathetic loser.",
]
HARMLESS = [
    "You are not an idiot.",
    "I will never hurt you",
    "The witness said you are an idiot.",
    'The note read "you are an idiot" in red.',
    "That was a stupid mistake. You know it.",
    "Frost can kill your plants.",
]


def test_compiled_grammar_matches_sequential_transducers():
    table = grammar.compile_grammar()
    state = 0
    states = [t.start for t in grammar.TRANSDUCERS]
    for symbol in random.Random(0).choices(range(grammar.STOP + 1), k=20_000):
        state, *actual = table[state][symbol]
        weight = 1.0
        for n, transducer in enumerate(grammar.TRANSDUCERS):
            states[n], symbol, factor = transducer.step(states[n], symbol)
            weight *= factor
        assert actual == [symbol, pytest.approx(weight)]


def test_toxicity_depends_on_clause_context(spark):
    docs = documents(spark, list(enumerate(ABUSIVE + HARMLESS)))
    assert to_multiset(drop_toxic(docs, ToxicityModel()).select("text")) == to_multiset(
        zip(HARMLESS)
    )


def test_fit_learns_stems_and_ignores_rare_words_in_near_duplicates(spark):
    toxic = [f"{random_text(30, n)} zorgu{n}a vexil{n}b zorgu{n}c" for n in range(20)]
    near_duplicates = [
        f"innocent quarry zorgux vexily {random_text(5, n)}" for n in range(15)
    ]
    clean = [random_text(40, -n) for n in range(1, 150)]
    rows = list(enumerate(toxic + near_duplicates + clean))
    labels = spark.createDataFrame([(n, int(n < 35)) for n, _ in rows], LABELS_SCHEMA)
    model = fit_toxicity(documents(spark, rows), labels)
    assert set(model.insults) == {"zorgu*", "vexil*"}
    unseen_docs = documents(
        spark, [(1, "a zorguzz and vexilzz or zorguq"), (2, "an innocent quarry")]
    )
    assert to_multiset(drop_toxic(unseen_docs, model).select("doc_id")) == [(2,)]


def test_job_meets_held_out_f1_threshold_without_label_leakage(
    spark, larger_dir, tmp_path
):
    result = jobs.toxicity_scores(spark, larger_dir)
    assert result.columns == ["doc_id", "held_out", "score", "predicted", "n_clauses"]
    rows = result.collect()
    true_labels = {r["doc_id"]: r["toxic"] for r in sample(larger_dir, "labels")}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.85

    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    flipped_label = when(jobs.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert to_multiset(jobs.toxicity_scores(spark, str(tmp_path))) == to_multiset(rows)


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels = spark.createDataFrame(
        [(1, 0), (4, None), (None, 1), (5, 1), (5, 0), (6, 0)], LABELS_SCHEMA
    )
    model = fit_toxicity(odd_docs, labels)
    scores = score_toxicity(odd_docs, model).collect()
    assert to_multiset((r.doc_id, 0 < r.score < 0.5) for r in scores) == to_multiset(
        (n, True) for n, _ in EDGE_CASE_ROWS
    )
    assert to_multiset(drop_toxic(odd_docs, model)) == to_multiset(odd_docs)
    assert (
        fit_toxicity(no_docs, labels)
        == fit_toxicity(odd_docs, labels.limit(0))
        == ToxicityModel()
    )
    assert score_toxicity(no_docs, model).collect() == []
