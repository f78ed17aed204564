import random
from collections import defaultdict

from docketry.operators.graph import connected_components, resolve_chains
from tests.support import frame, collect_rows


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1100))]
    edges += [
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (3000, 3000),
        (3001, None),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(
        connected_components(frame(spark, "a int, b int", edges))
    ):
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(300)),
        list(range(1000, 1100)),
        [2000, 2001, 2002],
    ]


def test_empty_edge_list_produces_no_components(spark):
    assert (
        collect_rows(connected_components(frame(spark, "a string, b string", []))) == []
    )


def test_resolves_chains_to_terminal_node_and_cycles_to_null(spark):
    chain_edges = [(i, i + 1) for i in range(70)]
    cyclic_edges = [(100, 101), (101, 102), (102, 103), (103, 101), (200, 200)]
    result = resolve_chains(
        frame(spark, "node int, next int", chain_edges + cyclic_edges)
    )
    expected = [(i, 70, 70 - i) for i in range(70)] + [
        (node, None, None) for node, _ in cyclic_edges
    ]
    assert sorted(collect_rows(result)) == expected
