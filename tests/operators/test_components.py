import random
from collections import defaultdict

from airside.operators.components import connected_components
from tests.builders import make_dataframe
from tests.compare import values


def reference_connected_components(edges):
    component_by_node = {}
    for graph, src, dst in edges:
        endpoints = {(graph, src), (graph, dst)}
        merged = frozenset(
            endpoints.union(*(component_by_node.get(node, ()) for node in endpoints))
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}


def test_finds_chain_cycle_and_star_components_per_graph(spark):
    rng = random.Random(3)
    edges = [
        *(("chain", str(n), str(n + 1)) for n in range(200)),
        *(("circle", str(n), str((n + 1) % 30)) for n in range(30)),
        *(("star", "0", str(n)) for n in range(150)),
        *(
            ("scattered", str(rng.randrange(150)), str(rng.randrange(150)))
            for _ in range(90)
        ),
        *[("loop", "0", "0"), ("pair", "0", "1"), ("pair", "1", "0")] * 2,
    ]
    edges_df = make_dataframe(spark, edges, "graph string, a string, b string")

    components_df = connected_components(edges_df, within=["graph"])

    nodes_by_component = defaultdict(list)
    for graph, node, component in values(components_df, "graph", "node", "component"):
        nodes_by_component[graph, component].append((graph, node))
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, reference_connected_components(edges))
    )
    assert all(
        component_id in nodes for component_id, nodes in nodes_by_component.items()
    )
