"""Tests comparing the sequence, graph and similarity operators with brute-force results."""

import random
from fractions import Fraction
from itertools import combinations, groupby
from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from fieldlore.operators import sequences, similarity
from fieldlore.operators.graphs import connected_components, resolve_roots
from fieldlore.operators.similarity import find_similar_sets, match_within_two_edits
from tests.support.compare import collect_tuples
from tests.support.plain import edit_distance


@pytest.fixture
def chance():
    return random.Random(1)


@pytest.fixture
def tiny_blocks(monkeypatch, session_conf):
    """Simulate large groups by making small ones span many blocks and tasks."""
    monkeypatch.setattr(sequences, "BLOCK_ROWS", 4)
    session_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_ranks_and_medians_across_blocks(spark, tiny_blocks, chance):
    group_sizes = {"hot": 201, "even": 10, None: 3, "single": 1}
    values = {
        key: sorted(chance.sample(range(999), size))
        for key, size in group_sizes.items()
    }
    rows = [(key, value) for key in values for value in reversed(values[key])]
    ranked_df = sequences.rank_within(
        spark.createDataFrame(rows, "key STRING, n INT"), ["key"], ["n"]
    )
    assert set(collect_tuples(ranked_df)) == {
        (key, value, values[key].index(value) + 1, group_sizes[key])
        for key, value in rows
    }
    medians_df = ranked_df.groupBy("key").agg(sequences.ranked_median("n"))
    assert dict(collect_tuples(medians_df)) == {
        key: median(group) for key, group in values.items()
    }


def test_running_totals_across_blocks(spark, tiny_blocks):
    df = spark.range(200).repartition(5).selectExpr("id", "id % 7 AS amount")
    totals_df = sequences.with_running_total(df, ["id"], "amount", "before")
    assert collect_tuples(totals_df) == [
        (n, n % 7, sum(k % 7 for k in range(n))) for n in range(200)
    ]


def test_consecutive_runs_across_blocks(spark, tiny_blocks, chance):
    histories = {
        "hot": [
            value
            for _ in range(40)
            for value in [chance.choice("ab")] * chance.randint(1, 9)
        ],
        "constant": ["a"] * 30,
        "missing": [None, None, "a", None],
    }
    expected = []
    for key, history in histories.items():
        runs = [
            list(run) for _, run in groupby(enumerate(history), lambda step: step[1])
        ]
        starts = [run[0][0] for run in runs] + [None]
        expected += [
            (key, n + 1, len(run), starts[n], starts[n + 1])
            for n, run in enumerate(runs)
        ]

    rows = [
        (key, *step)
        for key, history in histories.items()
        for step in enumerate(history)
    ]
    df = spark.createDataFrame(rows, "key STRING, step INT, value STRING")
    result_df = sequences.find_consecutive_runs(df, "key", "step", "value").selectExpr(
        "key",
        "run_no",
        "row_count",
        "head.step AS start",
        "next_head.step AS next_start",
    )
    assert collect_tuples(result_df) == sorted(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    edges = [(n, n + 1) for n in range(600)] + [(1_000, n) for n in range(1_001, 1_200)]
    edges += [tuple(chance.choices(range(2_000, 2_300), k=2)) for _ in range(150)] + [
        (9_000,) * 2
    ]
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    result_df = connected_components(spark.createDataFrame(edges, "a INT, b INT"))
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert collect_tuples(result_df) == sorted(expected)


def test_resolve_roots_handles_chains_cycles_and_dangling_parents(spark, chance):
    parents = {0: None} | {n: n - 1 for n in range(1, 150)}
    parents |= {n: chance.randrange(140, 260) for n in range(150, 250)} | {
        300: 300,
        301: 300,
    }
    values = {node: f"v{node}" if chance.random() < 0.05 else None for node in parents}

    def walk_to_root(start):
        path = [start]
        while parents.get(path[-1]) is not None:
            if parents[path[-1]] in path:
                return start, "cycle", None, None, values[start]
            path.append(parents[path[-1]])
        outcome = "rooted" if path[-1] in parents else "dangling"
        first_value = next(filter(None, map(values.get, path)), None)
        return start, outcome, path[-1], len(path) - 1, first_value

    rows = [(node, parents[node], values[node]) for node in parents]
    result_df = resolve_roots(
        spark.createDataFrame(rows, "node INT, parent INT, value STRING")
    )
    assert collect_tuples(result_df) == [walk_to_root(node) for node in parents if node]


@pytest.mark.parametrize("few_names", [0, 1_000])
def test_matches_names_within_edit_distance_two(spark, chance, few_names):
    def add_typos(name):
        for _ in range(chance.randint(0, 3)):
            pos = chance.randrange(len(name) + 1)
            num_deleted = chance.randint(0, 1)
            name = (
                name[:pos] + chance.choice(["", "é", "b"]) + name[pos + num_deleted :]
            )
        return name

    lengths = (1, 2, 3, 8, 62, 64, 65, 66, 90)
    base_names = [
        "".join(chance.choices("ab\U0001f600", k=length)) for length in lengths
    ]
    left, right = (
        {add_typos(name) for name in base_names * 5} - {""} for _ in range(2)
    )
    input_dfs = [
        spark.createDataFrame(
            [("g", name) for name in names] + [unmatched_row], ["group", "name"]
        )
        for names, unmatched_row in ((left, ("h", "a")), (right, ("i", "a")))
    ]
    distances = [("g", a, b, edit_distance(a, b)) for a in left for b in right]
    result_df = match_within_two_edits(*input_dfs, few_names)
    assert collect_tuples(
        result_df, "group", "left_name", "right_name", "distance"
    ) == sorted(pair for pair in distances if pair[-1] <= 2)


def test_find_similar_sets_matches_brute_force_jaccard(spark, chance):
    base_sets = [
        set(chance.sample(range(150), size)) for size in (4, 5, 10, 20, 58, 64, 70, 100)
    ]
    variants = [
        base_set
        ^ set(chance.sample(range(150), chance.randint(0, len(base_set) // 6 + 1)))
        for base_set in base_sets * 7
    ]
    sets = dict(enumerate(variants + base_sets * 2))
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 5
        and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    members = [(item, token) for item, tokens in sets.items() for token in tokens]
    result_df = find_similar_sets(
        spark.createDataFrame(members, "item INT, token INT"), Fraction(4, 5), 5
    )
    assert collect_tuples(result_df, "item_a", "item_b", "shared") == expected


def test_long_common_prefix_does_not_skew_name_comparisons(
    spark, monkeypatch, session_conf
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joins, real_join = [], similarity.tiled_join
    monkeypatch.setattr(
        similarity,
        "tiled_join",
        lambda *args: joins.append(real_join(*args)) or joins[-1],
    )
    left_df, right_df = (
        spark.range(1_000).selectExpr(
            "0 AS group", f"repeat('x', 40) || md5(string(id)) || '{suffix}' name"
        )
        for suffix in "ab"
    )
    assert (
        collect_tuples(match_within_two_edits(left_df, right_df), "distance")
        == [(1,)] * 1_000
    )
    partition_sizes = [
        n for _, n in joins[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) >= 1_000_000 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )
