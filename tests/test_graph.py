"""Co-inventor graph: hand-built teams and a brute-force union-find on real links."""

import os

from grantlens.operators import graph
from grantlens.operators.clean import CleanTables
from grantlens.plans import jobs


def _tables(spark, links):
    pl = spark.createDataFrame(links, "patent_id string, inventor_id string")
    inventors = spark.createDataFrame(
        sorted({(i, i.upper(), "US") for _, i in links}), "inventor_id string, full_name string, country string"
    )
    empty = spark.createDataFrame([], "patent_id string")
    return CleanTables(
        patents=empty, inventors=inventors, companies=empty, patent_inventors=pl, patent_companies=empty, g_abstract=empty
    )


TEAMS = [("p1", "a"), ("p1", "b"), ("p1", "c"), ("p2", "a"), ("p2", "b"), ("p3", "d")]


def test_edges_and_size(spark):
    t = _tables(spark, TEAMS)
    edges = sorted(tuple(r) for r in graph.coinventor_edges(t).collect())
    assert edges == [("a", "b", "US"), ("a", "b", "US"), ("a", "c", "US"), ("b", "c", "US")]
    size = graph.coinventor_graph_size(t).collect()[0]
    assert (size.nodes, size.edges) == (3, 3)


def _union_find(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_patent = {}
    for p, i in links:
        by_patent.setdefault(p, []).append(i)
        find(i)
    for members in by_patent.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            out[m] = (label, len(members))
    return out


def test_components_small(spark):
    t = _tables(spark, TEAMS + [("p4", "e"), ("p4", "d"), ("p5", "f")])
    got = {r.inventor_id: (r.component, r.size) for r in graph.coinventor_components(t).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2), "f": ("f", 1)}


def test_components_match_union_find(spark, data_dir):
    tables = jobs.clean_tables(spark, os.path.join(data_dir, "sf0.01"))
    links = [tuple(r) for r in tables.patent_inventors.collect()]
    got = {r.inventor_id: (r.component, r.size) for r in graph.coinventor_components(tables).collect()}
    assert got == _union_find(links)


def test_components_long_chain(spark):
    # A path graph needs many label-propagation steps; star contraction needs few.
    chain = [(f"p{i}", f"n{i:03d}") for i in range(40)] + [(f"p{i}", f"n{i + 1:03d}") for i in range(40)]
    got = {r.inventor_id: (r.component, r.size) for r in graph.coinventor_components(_tables(spark, chain)).collect()}
    assert set(got.values()) == {("n000", 41)}


def test_components_of_a_star_and_odd_edges(spark):
    star = [(0, i) for i in range(1, 200)] + [(300, 301), (301, 300), (5, 5), (7, 7), (400, None)]
    edges = spark.createDataFrame(star, "a long, b long")
    got = {r.node: r.component for r in graph.component_labels(edges).collect()}
    assert got == {i: 0 for i in range(200)} | {300: 300, 301: 300}


def test_components_without_edges(spark):
    assert graph.component_labels(spark.createDataFrame([], "a long, b long")).collect() == []
