"""Graph algorithms built on joins and aggregations. Lineage is truncated using the shared checkpoint directory."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokehouse.sources.scratch import checkpoint_frame, materialize

NODE_LEVEL_PASSES = 2
STEPS_PER_PASS = 10
# The outgoing edges of a high-degree node are salted into buckets of about this size.
EDGES_PER_LANE = 100_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node id in it) and that component's ``size``.

    ``edges`` holds undirected edges as ``source`` and ``target``. Uses randomized contraction: each pass merges
    every node into its neighbour with the lowest hash, reseeding the hash per pass. Each pass is expected to remove
    a constant fraction of the nodes, so even a long chain takes a logarithmic number of passes (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). The first passes order by node id instead,
    which immediately collapses stars centred on their smallest node. Every join on a potentially skewed node gets
    its own shuffle on both sides, so adaptive query execution (AQE) can split skewed partitions.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    edges, metrics = materialize(symmetric_edges.filter("source != target"))
    mappings = []
    while metrics["rows"]:
        sort_key = (
            "0"
            if len(mappings) < NODE_LEVEL_PASSES
            else f"xxhash64({len(mappings)}, {{0}})"
        )
        src_rank, dst_rank = map(
            f"struct({sort_key}, {{0}} AS node)".format, ("source", "target")
        )
        mapping = checkpoint_frame(
            edges.groupBy("source").agg(
                expr(f"least({src_rank}, min({dst_rank})).node AS merged")
            )
        )
        mappings.append(mapping)
        edges = edges.join(mapping, "source").selectExpr(
            "target AS source", "merged AS target"
        )
        edges = edges.join(mapping, "source").selectExpr("merged AS source", "target")
        edges, metrics = materialize(edges.filter("source != target").distinct())

    # Compose the mappings in reverse, starting with the smallest, to keep most joins small.
    groups = nodes.selectExpr("node AS merged", "node AS group").limit(0)
    for mapping in [
        *reversed(mappings),
        nodes.selectExpr("node AS source", "node AS merged"),
    ]:
        groups = mapping.join(groups, "merged", "left").selectExpr(
            "source AS merged", "coalesce(group, merged) AS group"
        )
    groups = checkpoint_frame(groups.withColumnRenamed("merged", "node"))
    components = checkpoint_frame(
        groups.groupBy("group").agg(
            expr("min(node) AS component"), expr("count(*) AS size")
        )
    )
    return groups.join(components, "group").drop("group")


def compute_stationary_distribution(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the weighted PageRank of each ``node`` as ``share``, with a relative error of at most ``tolerance``.

    With probability ``damping`` the random walk follows an edge (``source``, ``target``) in proportion to its
    ``weight``; otherwise, and from a dangling node, it teleports. Teleportation is uniform, so the shares are
    proportional to the solution of ``x = 1 + damping * inflow(x)``. If one iteration changes no value by more
    than e, every value is within a factor of 1 ± e of the solution, which gives the convergence criterion.
    """
    # Zero-weight self-loops keep nodes without incoming edges in the result and carry earlier iterates forward.
    edges = edges.unionByName(
        nodes.selectExpr("node AS source", "node AS target", "0L AS weight")
    )
    source_aggs = [
        expr("sum(weight) AS outflow"),
        expr(f"count(*) DIV {EDGES_PER_LANE} + 1 AS lanes"),
    ]
    sources, _ = materialize(edges.groupBy("source").agg(*source_aggs))
    prob_sql = f"coalesce({damping}D * try_divide(weight, outflow), 0) AS chance"
    transitions = edges.join(sources, "source").selectExpr(
        "source", "pmod(hash(target), lanes) AS lane", "target", prob_sql
    )
    transitions, _ = materialize(transitions)

    ranks = sources.selectExpr("source", "lanes", f"{1 / (1 - damping)}D AS x0")
    while True:
        for step in range(STEPS_PER_PASS):
            ranks = _power_iteration_step(ranks, transitions, step)
        ranks, max_delta, total = _extrapolate(ranks)
        if max_delta <= tolerance / (2 + tolerance):
            return ranks.selectExpr("source AS node", f"x0 / {total!r}D AS share")


def _power_iteration_step(
    ranks: DataFrame, transitions: DataFrame, step: int
) -> DataFrame:
    """Run one power iteration, appending the next iterate to each node's columns ``x0`` through ``x<step>``."""
    passthrough_aggs = [
        expr(f"max(if(source = target, {name}, NULL)) AS {name}")
        for name in ranks.columns[1:]
    ]
    return (
        ranks.selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
        .join(transitions, ["source", "lane"])
        .groupBy(expr("target AS source"))
        .agg(*passthrough_aggs, expr(f"1 + sum(chance * x{step}) AS x{step + 1}"))
    )


def _extrapolate(ranks: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the best estimate from a pass as the new ``x0``, along with its largest last-step delta and its sum.

    Reduced rank extrapolation weights the iterates to minimize their combined delta, roughly halving the number
    of iterations. Falls back to the last iterate if extrapolation is no better, so every pass makes progress.
    """
    deltas = [f"(x{step + 1} - x{step})" for step in range(STEPS_PER_PASS)]
    iterates = [f"x{step + 1}" for step in range(STEPS_PER_PASS)]
    dot_products = ", ".join(
        f"coalesce(sum({left} * {right}), 0)" for left in deltas for right in deltas
    )
    ranks, metrics = materialize(ranks, overlaps=f"array({dot_products})")
    gram_matrix = np.reshape(metrics["overlaps"], (STEPS_PER_PASS, STEPS_PER_PASS))
    ridge = (1e-14 * np.trace(gram_matrix) or 1) * np.eye(STEPS_PER_PASS)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(STEPS_PER_PASS))

    def weighted_sum_sql(terms: Sequence[str]) -> str:
        coefficients = (weights / weights.sum()).tolist()
        return " + ".join(
            f"{coefficient!r}D * {term}"
            for coefficient, term in zip(coefficients, terms, strict=True)
        )

    candidates = {
        iterates[-1]: deltas[-1],
        weighted_sum_sql(iterates): weighted_sum_sql(deltas),
    }
    score_exprs = [
        f"struct(sum(abs({delta})), max(abs({delta})), sum({value}))"
        for value, delta in candidates.items()
    ]
    (_, max_delta, total), best_sql = min(
        zip(ranks.selectExpr(*score_exprs).first(), candidates, strict=True)
    )
    return (
        ranks.selectExpr("source", "lanes", f"{best_sql} AS x0"),
        max_delta or 0.0,
        total or 1.0,
    )
