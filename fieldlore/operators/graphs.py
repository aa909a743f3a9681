"""Graph closure algorithms whose iteration count is logarithmic in the longest path length.

Each iteration is materialised to scratch storage, so query plans stay short and a lost executor
requires recomputing at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, struct, xxhash64

from fieldlore.operators.frames import union_all
from fieldlore.operators.joins import lookup_join
from fieldlore.scratch import materialize, write_snapshot


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Group nodes for contraction by mapping every ``node`` to a nearby ``leader``.

    Each node points to its neighbour with the lowest hash. Following the pointers quickly reaches
    a two-node cycle, whose smaller node becomes the leader. Any node in the same component is a
    valid leader, so stopping after four steps only affects convergence speed.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbour = min_by(
        "neighbour", struct(xxhash64("neighbour", lit(seed)), "neighbour")
    )
    pointers = directed_edges.groupBy("node").agg(min_neighbour.alias("next"))
    walk = pointers
    for _ in range(3):
        walk = lookup_join(
            walk.selectExpr("node", "next AS last"),
            pointers.toDF("last", "next"),
            "last",
        )
    return walk.selectExpr("node", "least(last, next) AS leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns ``node``, ``component`` (its smallest node) and ``size`` for each node that has an edge
    to another. Each iteration contracts the graph to a fraction of its previous size, and no step
    collects a whole component or all of a node's neighbours in one task.
    """
    graph = write_snapshot(_simplify_edges(edges.toDF("a", "b")))
    levels = []
    for seed in count():
        leaders = materialize(_contract_neighbours(graph.rows, seed))
        levels.append(leaders)
        leader_edges = lookup_join(
            lookup_join(graph.rows, leaders.toDF("a", "x"), "a"),
            leaders.toDF("b", "y"),
            "b",
        )
        graph = write_snapshot(
            _simplify_edges(leader_edges.selectExpr("x AS a", "y AS b"))
        )
        if not graph.count:
            break

    # A leader identifies a group only within its level, so the final label includes the level.
    labels = levels.pop().selectExpr(
        "node", f"struct({len(levels)} AS level, leader) AS label"
    )
    while levels:
        with_labels = lookup_join(
            levels.pop(), labels.toDF("leader", "label"), "leader"
        )
        labels = with_labels.selectExpr(
            "node", f"coalesce(label, struct({len(levels)} AS level, leader)) AS label"
        )
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "label").drop("label")


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Resolve the root of every ``node`` that has a ``parent``, at any depth.

    ``nodes`` has one row per node, with a nullable ``parent`` and ``value``. Returns ``node`` and:

    * ``outcome``: ``rooted``, ``dangling`` (an unknown parent was reached) or ``cycle``;
    * ``top`` and ``hops``: the last ancestor id reached and its distance, null in a cycle;
    * ``value``: the first non-null value along the path; in a cycle, the node's own value.
    """
    parents = nodes.selectExpr(
        "node AS parent", "parent IS NULL AS is_root", "value AS above"
    )
    paths = lookup_join(
        nodes.where("parent IS NOT NULL"), parents, "parent"
    ).selectExpr(
        "node",
        "value AS own",
        "CASE WHEN is_root IS NULL THEN 'dangling' WHEN is_root THEN 'rooted' END AS outcome",
        "parent AS top",
        "1L AS hops",
        "coalesce(value, above) AS value",
    )
    resolved = []
    while True:
        snapshot = write_snapshot(paths, settled=F.count("outcome"))
        resolved.append(snapshot.rows.where("outcome IS NOT NULL"))
        paths = snapshot.rows.where("outcome IS NULL")
        # Each iteration resolves at least the topmost unresolved node of every acyclic path.
        if snapshot.metrics["settled"] in (0, snapshot.count):
            break
        ancestors = union_all([*resolved[:-1], snapshot.rows]).selectExpr(
            "node AS top", "struct(outcome, top, hops, value) AS up"
        )
        for _ in range(3):
            paths = lookup_join(paths, ancestors, "top").selectExpr(
                "node",
                "own",
                "coalesce(outcome, up.outcome) AS outcome",
                "coalesce(up.top, top) AS top",
                "hops + coalesce(up.hops, 0) AS hops",
                "coalesce(value, up.value) AS value",
            )
    cycles = paths.selectExpr("node", "'cycle' AS outcome", "own AS value")
    return union_all([*resolved, cycles]).drop("own")
