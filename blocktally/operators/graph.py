"""Iterative graph algorithms on DataFrames.

Each iteration ends in a reliable checkpoint, which truncates the lineage and limits recomputation after an
executor failure to one step. Neighbours are only aggregated, never collected or self-joined, and every join
goes through ``Lookup``, so the algorithms tolerate heavy skew, such as one node with a third of all edges.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.operators.joins import Lookup
from blocktally.storage import checkpoint, checkpoint_with_metrics


def with_connected_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add ``component``, the representative node of each connected component of the two-column ``edges_df``.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Every node is merged into a nearby node with a low hash. Each iteration shrinks the graph by a
    constant factor, so even a long chain converges in a logarithmic number of iterations.
    """
    remaining_df, merges = edges_df.toDF("a", "b"), []
    while True:
        canonical_df = remaining_df.filter("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        remaining_df, metrics = checkpoint_with_metrics(
            canonical_df.distinct(), edges=F.count("*")
        )
        if not metrics.edges:
            return _apply_merges(
                merges, nodes_df.withColumn("component", F.col(node_col)), "component"
            )
        leaders = _choose_leaders(remaining_df, seed=len(merges))
        merges.append(leaders)
        remaining_df = _relabel_with_leaders(
            leaders, _relabel_with_leaders(leaders, remaining_df, "a"), "b"
        )


def _choose_leaders(edges_df: DataFrame, seed: int) -> Lookup:
    """Map each ``member`` to a ``leader``: its min-hash neighbour, or that node's min-hash neighbour if it hashes lower.

    Looking two hops ahead gives a hub and all its leaves the same leader in one iteration, whatever the hub's hash.
    """
    seeded_hash = partial(F.xxhash64, F.lit(str(seed)))
    adjacency_df = edges_df.selectExpr("stack(2, a, b, b, a) AS (member, neighbour)")
    one_hop = Lookup(
        adjacency_df.groupBy("member").agg(
            F.min_by("neighbour", seeded_hash("neighbour")).alias("leader")
        )
    )
    candidates_df = _relabel_with_leaders(
        one_hop, one_hop.rows.withColumn("beyond", F.col("leader")), "beyond"
    )
    leader = F.when(
        seeded_hash("beyond") < seeded_hash("leader"), F.col("beyond")
    ).otherwise(F.col("leader"))
    return Lookup(candidates_df.select("member", leader.alias("leader")))


def _apply_merges(merges: list[Lookup], df: DataFrame, label_col: str) -> DataFrame:
    """Relabel ``label_col`` with each mapping in ``merges``, in order.

    A mapping too large to broadcast is first composed with all later ones, so that ``df`` is shuffled at most once.
    """
    for next_index, leaders in enumerate(merges, start=1):
        if not leaders.is_small:
            return _relabel_with_leaders(
                Lookup(_apply_merges(merges[next_index:], leaders.rows, "leader")),
                df,
                label_col,
            )
        df = _relabel_with_leaders(leaders, df, label_col)
    return df


def _relabel_with_leaders(leaders: Lookup, df: DataFrame, label_col: str) -> DataFrame:
    joined_df = leaders.select(f"member AS {label_col}", "leader AS _next").join(
        df, [label_col], "left"
    )
    return joined_df.withColumn(label_col, F.coalesce("_next", label_col)).drop("_next")


def compute_hop_distances(
    memberships_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Run a breadth-first search in which two members are one hop apart if they share a group.

    ``memberships_df`` has the columns (member, group) and ``sources_df`` the single column (member). Returns every
    reachable ``member``, its distance in ``hops``, and ``via``: the smallest adjacent member one hop closer to a source.
    The search traverses the bipartite member-group graph, which avoids a self-join on group.
    """
    edges_df = checkpoint(memberships_df.toDF("member", "group"))
    frontiers = [
        Lookup(
            sources_df.toDF("member").selectExpr(
                "member", "nullif(member, member) AS via"
            )
        )
    ]
    while frontiers[-1].row_count:
        groups_df = (
            frontiers[-1]
            .select("member")
            .join(edges_df, ["member"])
            .groupBy("group")
            .agg(F.min("member").alias("via"))
        )
        # The graph is undirected, so any revisited member must be in one of the last two frontiers.
        visited_dfs = [
            frontier.rows.selectExpr("member", "NULL AS via")
            for frontier in frontiers[-2:]
        ]
        candidates_df = reduce(
            DataFrame.unionByName,
            visited_dfs,
            Lookup(groups_df).join(edges_df, ["group"]).drop("group"),
        )
        predecessors_df = candidates_df.groupBy("member").agg(
            F.expr("if(count(via) = count(*), min(via), NULL) AS via")
        )
        frontiers.append(Lookup(predecessors_df.filter("via IS NOT NULL")))
    return _balanced_union(
        [
            frontier.rows.selectExpr("member", f"{hops} AS hops", "via")
            for hops, frontier in enumerate(frontiers)
        ]
    )


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union ``dfs`` as a balanced tree, which keeps the query plan shallow for any number of inputs."""
    middle = len(dfs) // 2
    return (
        _balanced_union(dfs[:middle]).unionByName(_balanced_union(dfs[middle:]))
        if middle
        else dfs[0]
    )


def page_rank(edges_df: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run PageRank on (source, target, weight) edges and return ``node``, ``weight_out``, ``weight_in`` and ``score``.

    Dangling nodes distribute their score uniformly. That share and the teleport term are the same for every
    node, so they are tracked as one scalar and only the contributions along edges are shuffled.
    """
    edges_df = checkpoint(edges_df.toDF("node", "target", "weight"))
    nodes = Lookup(
        edges_df.selectExpr(
            "stack(2, node, weight, 0L, target, 0L, weight) AS (node, weight_out, weight_in)"
        )
        .groupBy("node")
        .agg(
            F.sum("weight_out").alias("weight_out"),
            F.sum("weight_in").alias("weight_in"),
        )
    )
    transitions_df = checkpoint(
        nodes.join(edges_df, ["node"]).selectExpr(
            "node", "target", "weight / weight_out AS share"
        )
    )

    def with_scores(df: DataFrame, inflows: Lookup) -> DataFrame:
        base_score = (1 - (inflows.figures.total or 0.0)) / max(nodes.row_count, 1)
        return inflows.join(df, ["node"], "left").selectExpr(
            "*", f"{base_score:.17e} + coalesce(inflow, 0) AS score"
        )

    inflows = Lookup(
        transitions_df.selectExpr("node", "0D AS inflow").limit(0),
        stored=True,
        total=F.sum("inflow"),
    )
    for _ in range(iterations):
        contributions_df = with_scores(transitions_df, inflows).selectExpr(
            "target AS node", f"{damping}D * share * score AS inflow"
        )
        inflows = Lookup(
            contributions_df.groupBy("node").agg(F.sum("inflow").alias("inflow")),
            total=F.sum("inflow"),
        )
    return with_scores(nodes.rows, inflows).drop("inflow")
