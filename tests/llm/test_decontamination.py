"""Tests for benchmark contamination detection, including changed slot values. Questions are synthetic."""

import re

import pytest

from fieldlore.llm import decontamination, jobs
from fieldlore.llm.decontamination import contamination_report, drop_contaminated
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    get_physical_plan,
    random_text,
    sample,
)

ITEMS_SCHEMA = "item_id long, text string"
RACE_QUESTION_TEMPLATE = "{0} runs {2} {4} before {1} starts, so {1} needs {3} hours until {0} is {2} {4} behind {5}?"
SHORT_ITEM = "Which river flows through Weißzelm?"
LONG_ITEM = random_text(60, "item")
CASES = {
    "verbatim": (
        RACE_QUESTION_TEMPLATE.format("Ann", "Bob", 3, 5, "miles", "Bob"),
        [1],
        False,
    ),
    "upper case": (
        RACE_QUESTION_TEMPLATE.format("Ann", "Bob", 3, 5, "miles", "Bob").upper(),
        [1],
        False,
    ),
    "other values": (
        RACE_QUESTION_TEMPLATE.format("Ravi", "Émile", "1,200.5", "two", "km", "Émile"),
        [1],
        True,
    ),
    "one name for two": (
        RACE_QUESTION_TEMPLATE.format("Ravi", "Ravi", 4, 6, "km", "Ravi"),
        [],
        False,
    ),
    "two names for one": (
        RACE_QUESTION_TEMPLATE.format("Ravi", "Kim", 4, 6, "km", "Lou"),
        [],
        False,
    ),
    "short item": (SHORT_ITEM.upper(), [2], False),
    "part of a long item": (" ".join(LONG_ITEM.split()[21:35]), [3], False),
    "edited and respaced": (
        "\n* ".join(LONG_ITEM.split()[:19] + LONG_ITEM.split()[21:]),
        [3],
        False,
    ),
    "one window only": (" ".join(LONG_ITEM.split()[21:29]), [], False),
    "the same numbers": ("1 2 3 4 5 6 7 8 9", [4], False),
    "any other numbers": ("11 12 13 14 15 16 17 18 19", [], False),
    "too short an item": ("yes or no", [], False),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    texts = [
        CASES["verbatim"][0],
        SHORT_ITEM,
        LONG_ITEM,
        "1, 2, 3, 4, 5, 6, 7, 8, 9",
        "yes or no",
    ]
    return spark.createDataFrame(list(enumerate(texts, 1)), ITEMS_SCHEMA)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_matches_templates_and_slots_with_and_without_broadcast(
    spark, benchmark, broadcast_bytes, monkeypatch, session_conf
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (n, f"{random_text(20, n)} so {case[0]} and on")
        for n, case in enumerate(CASES.values())
    ]
    result = contamination_report(documents(spark, rows), benchmark).orderBy("doc_id")
    actual = [(row.item_ids, row.reparameterised) for row in result.collect()]
    assert dict(zip(CASES, actual)) == {name: case[1:] for name, case in CASES.items()}
    assert ("BroadcastHashJoin" in get_physical_plan(result)) == bool(broadcast_bytes)


def test_job_detects_sample_leaks_without_python_udfs(spark, larger_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    items = {
        row["item_id"]: normalize(row["text"])
        for row in sample(larger_dir, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in sample(larger_dir, "documents")
    }
    leaks = {
        n: sorted(k for k, item in items.items() if item in text)
        for n, text in texts.items()
    }
    result = jobs.benchmark_leaks(spark, larger_dir)
    assert result.columns == [
        "doc_id",
        "contaminated",
        "item_ids",
        "coverage",
        "reparameterised",
    ]
    assert to_multiset(row[:3] for row in result.collect()) == to_multiset(
        (doc_id, bool(item_ids), item_ids) for doc_id, item_ids in leaks.items()
    )
    assert any(leaks.values()) and not re.search(
        "Python|Arrow|Pandas|Cartesian", get_physical_plan(result)
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    duplicate_text = EDGE_CASE_ROWS[4][1]
    suffix = EDGE_CASE_ROWS[11][1][-200:]
    items = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, duplicate_text),
        (None, suffix),
    ]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    result = contamination_report(odd_docs, benchmark).select(
        "doc_id", "contaminated", "item_ids"
    )
    leaks = {5: [3, 4], 2**63 - 1: []}
    assert to_multiset(result) == to_multiset(
        (n, n in leaks, leaks.get(n, [])) for n, _ in EDGE_CASE_ROWS
    )
    clean_rows = [row for row in odd_docs.collect() if row.doc_id not in leaks]
    assert to_multiset(drop_contaminated(odd_docs, benchmark)) == to_multiset(
        clean_rows
    )
    assert to_multiset(drop_contaminated(odd_docs, benchmark.limit(0))) == to_multiset(
        odd_docs
    )
    assert contamination_report(no_docs, benchmark).collect() == []
