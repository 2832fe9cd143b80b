"""Test graph algorithms on long chains, cycles and hubs against a breadth-first search reference."""

import random
import re
from collections import Counter, defaultdict

import pytest

from canteiro.operators.graph import connected_components, follow_links, shortest_paths
from canteiro.plans.ownership import (
    firms_sharing_people,
    group_portfolios,
    ownership_groups,
)
from canteiro.sources.tables import read_table
from canteiro.sql_text import expand_sql, read_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    run_sql,
    read_table_rows,
)


def shortest_distances(neighbours, start):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def find_connected_components(edges):
    neighbours = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node in neighbours:
        if node not in component_by_node:
            component = frozenset(shortest_distances(neighbours, node))
            component_by_node.update(dict.fromkeys(component, component))
    return set(component_by_node.values())


@pytest.mark.parametrize("edges_per_task", [60, 10**6])
def test_connected_components_match_bfs(spark, as_if_large, edges_per_task):
    names = [f"n{number}" for number in random.Random(1).sample(range(10**6), 1200)]
    chain = zip(names[:400], names[1:401])
    hub = [(names[500], name) for name in names[501:800]]
    edges = [
        *chain,
        *hub,
        *hub[:9],
        *zip(names[800::2], names[801::2]),
        (names[0], names[0]),
    ]
    components = defaultdict(set)
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edges, ["a", "b"]), edges_per_task)
    ):
        components[component].add(node)
    assert set(map(frozenset, components.values())) == find_connected_components(edges)
    assert all(component in nodes for component, nodes in components.items())


def test_follow_links_finds_roots_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1 if node else None) for node in range(150)]
    cycles = [
        (200, 201),
        (201, 200),
        (300, 301),
        (301, 302),
        (302, 300),
        *((node + 1, node) for node in range(302, 500)),
    ]
    roots_df = follow_links(spark.createDataFrame(chain + cycles, "node int, next int"))
    assert_rows(
        roots_df,
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles],
    )


def test_shortest_paths_handle_shortcuts_and_cycles(spark):
    edges = [(node, node + 1) for node in range(45)] + [
        (3, 11),
        (20, 14),
        (45, 45),
        (50, 0),
        (50, 30),
        (3, 11),
    ]
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    expected = [
        (a, b, depth)
        for a in list(neighbours)
        for b, depth in shortest_distances(neighbours, a).items()
        if depth
    ]
    assert_rows(
        shortest_paths(spark.createDataFrame(edges, ["source", "target"])), expected
    )


def expected_company_groups(data_dir, extra_companies=()):
    """Return each company's group ID and size, using a graph that also has a node for every firm and person."""
    edges = []
    companies = {
        *extra_companies,
        *(row["cnpj"] for row in read_table_rows(data_dir, "companies")),
    }
    for row in read_table_rows(data_dir, "partners"):
        key, name, tax_id = (
            row["cnpj"],
            row["nome_socio"],
            row["cnpj_cpf_do_socio"] or "",
        )
        companies.add(key)
        if re.fullmatch("[0-9]{14}", tax_id):
            companies.add(tax_id)
            edges.append((key, tax_id))
        elif name is not None and "*" in tax_id:
            edges.append((key, (name, tax_id)))
    groups = [
        component & companies
        for component in find_connected_components(
            edges + [(key, (key[:8],)) for key in companies]
        )
    ]
    return {key: (min(group), len(group)) for group in groups for key in group}


def test_ownership_groups(spark, data_dir):
    assert_rows(
        ownership_groups(spark, data_dir),
        [(key, *group) for key, group in expected_company_groups(data_dir).items()],
    )


def test_group_portfolios(spark, data_dir):
    owner_totals_sql = "SELECT cnpj, count(*), sum(amount) FROM {{annotated_base}} WHERE cnpj IS NOT NULL GROUP BY cnpj"
    _, owners = run_sql(data_dir, expand_sql(owner_totals_sql))
    group_by_key = expected_company_groups(data_dir, [key for key, _, _ in owners])
    member_counts = Counter()
    row_counts = Counter()
    areas = {}
    for key, base_rows, area in owners:
        member_counts[group_by_key[key]] += 1
        row_counts[group_by_key[key]] += base_rows
        if area is not None:
            areas[group_by_key[key]] = areas.get(group_by_key[key], 0) + area
    expected = [
        (*group, member_counts[group], row_counts[group], areas.get(group))
        for group in member_counts
    ]
    assert_rows(group_portfolios(spark, data_dir), expected)


def test_firm_pairs_do_not_depend_on_tiling(spark, awkward_dir):
    pairs_df = firms_sharing_people(
        read_table(spark, awkward_dir, "partners"), firms_per_tile=2
    )
    assert_matches_sql(pairs_df, awkward_dir, read_sql("firm_pairs"))
