"""Tests for jobs with approximate results: predictions, glossary matches, topics and sketches."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from fieldlore.operators import classifier, meaning
from fieldlore.operators.lookups import get_term_definitions, get_term_spellings
from fieldlore.plans import learning
from fieldlore.plans.quality import approx_dictionary_profile
from fieldlore.schemas import MASTER_TABLE
from fieldlore.sources.tables import read_table
from tests.support.compare import (
    assert_columns,
    collect_by_key,
    collect_tuples,
    read_json_export,
    collect_dicts,
)
from tests.support.plain import normalize_name
from tests.support.tables import make_master_row, lookup_lists, read_rows

PREDICTORS = {
    "type_flag": (learning.predict_type_flag, 0.80),
    "field_type": (learning.predict_field_type, 0.75),
    "department": (learning.predict_department, 0.45),
}


@pytest.mark.parametrize("subject", PREDICTORS)
def test_held_out_accuracy(spark, larger_dir, settings, store, subject):
    job, min_accuracy = PREDICTORS[subject]
    rows = collect_tuples(
        assert_columns(job(spark, larger_dir, settings), job.__name__)
    )
    is_correct = [label == predicted for _, label, predicted, _ in rows if label]
    accuracy = sum(is_correct) / len(is_correct)
    assert accuracy >= min_accuracy
    assert {row[2] for row in rows} <= {row[1] for row in rows} - {None}
    assert all(0 <= confidence <= 1 for *_, confidence in rows)
    (report,) = read_json_export(store, f"{subject}_accuracy")
    assert report["held_out_accuracy"] == pytest.approx(accuracy)


def test_no_label_leakage_within_dataset(spark, make_input):
    flags = {
        "permit id": "Unique",
        "permit kind": "Category",
        "": "category",
        None: None,
    }
    rows = [
        make_master_row(f"d{dataset}_{n}", field_name=name, field_type_flag=flag)
        for dataset in range(12)
        for n, (name, flag) in enumerate(flags.items())
    ]

    def predict_with_flag(held_out_flag):
        held_out_rows = [
            make_master_row(
                f"own_{n}", field_name="rare", field_type_flag=held_out_flag
            )
            for n in range(30)
        ]
        input_dir = make_input(
            master_dictionary=[*rows, *held_out_rows, {"columnid": "empty"}]
        )
        results = collect_tuples(learning.predict_type_flag(spark, input_dir))
        return {key: prediction for key, _, *prediction in results}

    unique_preds = predict_with_flag("Unique")
    category_preds = predict_with_flag("Category")
    assert unique_preds["own_0"] == category_preds["own_0"]
    assert (unique_preds["d0_0"][0], category_preds["d0_1"][0]) == (
        "Unique",
        "Category",
    )
    assert len(unique_preds) == len(rows) + 31 and None not in unique_preds["empty"]


@pytest.mark.parametrize("subject", PREDICTORS)
def test_predictions_are_null_without_labels(spark, make_input, subject):
    job, _ = PREDICTORS[subject]
    result_df = job(
        spark, make_input(master_dictionary=[make_master_row("a_b", department=None)])
    )
    assert [row[1:] for row in collect_tuples(result_df)] == [(None, None, None)]


def test_matches_glossary_terms_by_name_or_definition(spark, make_input):
    zip_definition = "The five digits that route mail."
    expected = {
        "postcode": (zip_definition, "Postal Code"),
        "zipCodeOfSite": (zip_definition, "Postal Code"),
        "zip of owner": (zip_definition, "Postal Code"),
        "": ("The postal code.", "Postal Code"),
        "mailing zip": ("The postal code of the mailing address.", "Postal Code"),
        "Council Ward": (None, "Council Ward"),
        "ward (2020)": ("The council ward.", "Council Ward"),
        "hospital ward": (None, None),
        "ward of the hospital": ("The ward of the hospital.", None),
        "ward notes": ("Notes about the council ward.", None),
        " ZIP": ("A spelling in another case.", None),
        "colour": ("The colour of the door.", None),
    }
    rows = [
        make_master_row(f"d_{name}", field_definition=text)
        for name, (text, _) in expected.items()
    ]
    glossary = lookup_lists(
        global_fields=[
            ("zip", "Postal Code"),
            ("ward", "Council Ward"),
            ("colour", "Undefined"),
        ],
        global_field_defs=[
            ("Postal Code", zip_definition),
            ("Council Ward", "A district."),
        ],
    )
    rows[0]["privateordeleted"] = True
    input_dir = make_input(
        master_dictionary=[*rows, {"columnid": "x"}], lookup_lists=glossary
    )
    matches_df = assert_columns(
        learning.match_glossary_by_meaning(spark, input_dir),
        "match_glossary_by_meaning",
    )
    assert dict(collect_tuples(matches_df, "columnid", "term")) == {
        f"d_{name}": term for name, (_, term) in expected.items() if term
    }


def test_recovers_held_out_spellings_from_definitions(spark, larger_dir):
    lookups_df, master_df = (
        read_table(spark, larger_dir, name) for name in ("lookup_lists", MASTER_TABLE)
    )
    terms = dict(
        collect_tuples(
            get_term_spellings(lookups_df, get_term_definitions(lookups_df)).where(
                "field_name != ''"
            )
        )
    )
    matches_df = meaning.match_glossary_terms(
        master_df, lookups_df.where("list_name != 'global_fields'"), 0.6
    )
    predicted = {
        key: term
        for key, name, term in collect_tuples(
            matches_df, "columnid", "field_name", "term"
        )
        if name in terms
    }
    held_out = [row for row in collect_dicts(master_df) if row["field_name"] in terms]
    correct = [
        row
        for row in held_out
        if predicted.get(row["columnid"]) == terms[row["field_name"]]
    ]

    def filter_well_defined(rows):
        return [row for row in rows if len((row["field_definition"] or "").split()) > 3]

    assert len(correct) / len(predicted) > 0.95
    assert len(filter_well_defined(correct)) / len(filter_well_defined(held_out)) > 0.8


def test_token_shared_by_all_terms_adds_no_candidate_pairs(
    spark, make_input, monkeypatch
):
    joins, real_join = [], meaning.tiled_join
    monkeypatch.setattr(
        meaning, "tiled_join", lambda *args: joins.append(real_join(*args)) or joins[-1]
    )
    names = [number_to_word(n) for n in range(300)]
    input_dir = make_input(
        master_dictionary=[
            make_master_row(f"d_x{name} code", field_definition=f"The {name} code.")
            for name in names
        ],
        lookup_lists=lookup_lists(
            global_field_defs=[(f"{name} code", f"The {name} code.") for name in names]
        ),
    )
    matches = collect_tuples(
        learning.match_glossary_by_meaning(spark, input_dir), "field_name", "term"
    )
    assert matches == sorted((f"x{name} code", f"{name} code") for name in names)
    assert joins[0].count() == 300


def number_to_word(number):
    """Encode a number as an alphabetic token, since the tokenizer drops digits."""
    return "q" + str(number).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.mark.parametrize(
    "sizes", [(10, 10, 10), (30, 30, 30), (300, 300, 300), (200, 100, 100)]
)
def test_clustering_recovers_synthetic_topics(spark, make_input, sizes):
    vocabularies = {
        "water": "basin leak valve drain ph pump".split(),
        "books": "patron shelf loan title author branch".split(),
        "votes": "ballot turnout precinct tally voter poll".split(),
    }
    rng = random.Random(1)
    rows = [
        make_master_row(f"{topic}{n}_{word}", dataset_name=None)
        for (topic, vocabulary), size in zip(vocabularies.items(), sizes)
        for n in range(size)
        for word in ["record", *rng.sample(vocabulary, 4)]
    ]
    edge_cases = [
        make_master_row(key, dataset_name=None)
        for key in ("plain0_record", "mute0_2020")
    ]
    input_dir = make_input(
        master_dictionary=[
            *rows,
            *edge_cases,
            make_master_row("bad_leak", datasetid="#N/A"),
        ]
    )
    topics_df = assert_columns(
        learning.dataset_topics(spark, input_dir, topic_count=3), "dataset_topics"
    )
    assignments = collect_by_key(topics_df, "datasetid")
    assert (
        assignments.pop("mute0")["topic_id"]
        == -1
        < assignments.pop("plain0")["topic_id"]
    )
    pair_counts = Counter(
        (key[:5], row["topic_id"]) for key, row in assignments.items()
    )
    assert (
        sorted(pair_counts.values()) == sorted(sizes)
        and len({topic for _, topic in pair_counts}) == 3
    )
    for key, row in assignments.items():
        assert set(row["topic_label"].split(", ")) <= set(vocabularies[key[:5]])


def test_assigns_topic_to_every_dataset_with_large_vocabulary(spark, make_input):
    texts = [
        " ".join(number_to_word(25 * n + k) for k in range(25)) for n in range(1_000)
    ]
    rows = [
        make_master_row(f"d{n}_", dataset_name=None, field_definition=text)
        for n, text in enumerate(texts)
    ]
    results = collect_dicts(
        learning.dataset_topics(spark, make_input(master_dictionary=rows))
    )
    assert len(results) == 1_000 and all(
        row["topic_id"] >= 0 and row["topic_label"] for row in results
    )


@pytest.mark.parametrize("input_dir", ["odd", "empty"], indirect=True)
def test_topics_and_glossary_matching_handle_small_or_empty_input(spark, input_dir):
    datasets = {row["datasetid"] for row in read_rows(input_dir, "master_dictionary")}
    topics = collect_by_key(learning.dataset_topics(spark, input_dir), "datasetid")
    assert set(topics) == datasets - {None, "#N/A"}
    assert collect_by_key(learning.match_glossary_by_meaning(spark, input_dir)) == {}


@pytest.mark.parametrize("input_dir", ["larger", "odd"], indirect=True)
def test_approx_profile_is_within_tolerance_of_exact_values(spark, input_dir):
    master_rows = read_rows(input_dir, "master_dictionary")
    profile = approx_dictionary_profile(spark, input_dir)
    profiles = collect_dicts(assert_columns(profile, "approx_dictionary_profile"))
    assert sum(profile["field_count"] for profile in profiles) == len(master_rows)
    for profile in profiles:
        rows = [
            row
            for row in master_rows
            if (row["department"] or "") == profile["department"]
        ]
        distinct_values = {
            "dataset_count": {row["datasetid"] or "" for row in rows} - {""},
            "name_count": {normalize_name(row["field_name"]) for row in rows} - {""},
        }
        for metric, values in distinct_values.items():
            assert profile[metric] == pytest.approx(len(values), rel=0.05, abs=2)
        lengths = sorted(
            len(row["field_definition"]) for row in rows if row["field_definition"]
        )
        for metric, quantile in (("median_length", 0.5), ("p95_length", 0.95)):
            if not lengths:
                assert profile[metric] is None
                continue
            min_rank = bisect_left(lengths, profile[metric]) + 1
            max_rank = bisect_right(lengths, profile[metric])
            tolerance = 0.01 * len(lengths) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(lengths)
                <= max_rank + tolerance
            )


def test_scoring_scales_partitions_with_token_count_without_changing_results(
    spark, monkeypatch
):
    examples_df = spark.range(300).selectExpr(
        "id",
        "string(id % 20) AS group",
        "if(id % 7 = 0, NULL, string(id % 3)) AS label",
        f"array({classifier.ANY}L, 10 + id % 3, 20 + id % 9, 100 + id) AS tokens",
    )
    expected = collect_tuples(classifier.predict_out_of_fold(examples_df))
    assert all(predicted == str(row_id % 3) for row_id, _, predicted, _ in expected)

    monkeypatch.setattr(classifier, "TOKENS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(classifier, "COMMON_TOKENS", 4, raising=False)
    result_df = classifier.predict_out_of_fold(examples_df)
    assert (
        result_df.rdd.getNumPartitions() == 12 and collect_tuples(result_df) == expected
    )
