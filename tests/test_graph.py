import random

import numpy as np
import pytest

from spokehouse.operators import graph
from spokehouse.queries.models import station_flow_share
from tests.builders import make_df, rental, station, values


def test_connected_components_match_brute_force(spark):
    rng = random.Random(0)
    names = [f"n{i}" for i in range(400)]
    rng.shuffle(names)
    chain_nodes = names[:200]
    star_nodes = names[200:300]
    sparse_nodes = names[300:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:], strict=False),
        *((star_nodes[0], name) for name in star_nodes),
    ]
    edges += [tuple(rng.choices(sparse_nodes, k=2)) for _ in range(40)]

    groups = {name: {name} for name in names}
    for source, target in edges:
        merged = groups[source] | groups[target]
        groups.update(dict.fromkeys(merged, merged))

    nodes = make_df(spark, "node string", [(name,) for name in names])
    components = graph.connected_components(
        nodes, make_df(spark, "source string, target string", edges)
    )
    assert values(components, "node", "component", "size") == sorted(
        (n, min(g), len(g)) for n, g in groups.items()
    )


def test_stationary_distribution_matches_transition_matrix_power(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_LANE", 5)
    rng, num_nodes = random.Random(0), 80
    # Cover a directed path into a cycle, a hub, random edges including self-loops, and isolated nodes.
    edges = [(node, node + 1, 1) for node in range(30)] + [(30, 25, 1)]
    edges += [(31, node, rng.randint(1, 99)) for node in range(70)]
    edges += [
        (rng.randrange(32, 60), rng.randrange(31, 70), rng.randint(1, 9))
        for _ in range(90)
    ] + [(40, 40, 7)]

    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        adjacency[source, target] += weight
    outflow = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outflow > 0,
        0.85 * adjacency / np.maximum(outflow, 1) + 0.15 / num_nodes,
        1 / num_nodes,
    )

    nodes = spark.range(num_nodes).toDF("node")
    edges = make_df(spark, "source bigint, target bigint, weight bigint", edges)
    shares = [
        share
        for _, share in values(
            graph.compute_stationary_distribution(nodes, edges, 0.85, 0.001),
            "node",
            "share",
        )
    ]
    assert shares == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 256)[0], rel=0.001
    )
    assert sum(shares) == pytest.approx(1)


def test_flow_shares_count_only_trips_between_known_stations(spark, extract_of):
    station_pairs = [
        ("S1", "S2"),
        ("S2", "S2"),
        ("S1", "s2"),
        ("S1", None),
        ("S9", "S1"),
    ]
    rentals = [
        rental(f"R{n}", start_station_id=start, end_station_id=end)
        for n, (start, end) in enumerate(station_pairs)
    ]
    shares = station_flow_share(
        spark,
        extract_of(raw_stations=[station("S1"), station("S2")], raw_rentals=rentals),
    )
    assert values(shares, "station_id", "trips_out", "trips_in", "round(share, 3)") == [
        ("S1", 1, 0, 0.075),
        ("S2", 1, 2, 0.925),
    ]
