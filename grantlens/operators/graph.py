"""The co-inventor graph: pair rows, graph size and connected components.

Components are found by repeated contraction: each node hooks onto one
neighbour, the edges move to the hooks, and what is left shrinks by a constant
factor per round. A round is one aggregation with map-side combining and two
joins of the edges with a table of one row per node. No neighbour list is ever
gathered into one row, and Spark can split the edges of a hub over many tasks.
The tables of a round are written to the session's checkpoint folder, so
lineage stays short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.operators.clean import CleanTables
from grantlens.session import stored


def coinventor_edges(tables: CleanTables) -> DataFrame:
    """One row per patent and pair of its distinct inventors (inv1 < inv2), with inv1's country.

    The output itself has n(n-1)/2 rows for a team of n, so it is produced
    by a self equi-join on the patent id; teams are bounded in size, and the
    hot inventor ids never form the join key.
    """
    a = tables.patent_inventors.select("patent_id", F.col("inventor_id").alias("inv1"))
    b = tables.patent_inventors.select("patent_id", F.col("inventor_id").alias("inv2"))
    pairs = a.join(b, "patent_id").where(F.col("inv1") < F.col("inv2"))
    countries = tables.inventors.select(F.col("inventor_id").alias("inv1"), "country")
    return pairs.join(countries, "inv1", "left").select("inv1", "inv2", "country")


def coinventor_graph_size(tables: CleanTables) -> DataFrame:
    """Inventors having at least one co-inventor, and distinct co-inventor pairs.

    One aggregate over the endpoints of the distinct pairs: each pair adds
    one row per end, only the first end counts towards the edges.
    """
    pairs = coinventor_edges(tables).select("inv1", "inv2").distinct()
    ends = pairs.select(F.col("inv1").alias("node"), F.lit(1).alias("edge")).unionByName(
        pairs.select(F.col("inv2").alias("node"), F.lit(0).alias("edge"))
    )
    return ends.agg(
        F.count_distinct("node").cast("long").alias("nodes"),
        F.coalesce(F.sum("edge"), F.lit(0)).cast("long").alias("edges"),
    )


def _hooks(edges: DataFrame, turn: int) -> DataFrame:
    """(node, parent): every node's lowest-ranked neighbour, or itself when it ranks lower.

    The rank is a hash that changes with ``turn``, so long chains shrink by a
    constant factor per round whatever the order of their ids.
    """

    def ranked(node: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), node.alias("id"))

    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    )
    lowest = ends.groupBy("node").agg(F.min(ranked(F.col("other"))).alias("low"))
    return lowest.select("node", F.least("low", ranked(F.col("node")))["id"].alias("parent"))


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another node.

    ``edges`` has columns ``a`` and ``b`` in any orientation; self loops,
    repeats and edges with a NULL end are ignored. ``component`` is the
    smallest node id of the component.
    """
    e = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(),
        "component-edges",
    )
    levels = []
    while not e.isEmpty():
        hooks = stored(_hooks(e, len(levels)), "component-hooks")
        levels.append(hooks)
        moved = (
            e.join(hooks.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(hooks.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
            .where(F.col("pa") != F.col("pb"))
        )
        e = stored(
            moved.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "component-edges",
        )
    if not levels:
        return e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = levels.pop().select("node", F.col("parent").alias("label"))
    while levels:
        upper = stored(labels, "component-labels").select(F.col("node").alias("parent"), "label")
        labels = levels.pop().join(upper, "parent", "left").select("node", F.coalesce("label", "parent").alias("label"))
    labels = stored(labels, "component-labels")
    smallest = stored(labels.groupBy("label").agg(F.min("node").alias("component")), "component-names")
    return labels.join(smallest, "label").select("node", "component")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component, and the component size.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b``.
    """
    labelled = nodes.join(component_labels(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")


def coinventor_components(tables: CleanTables) -> DataFrame:
    """Connected groups of inventors through shared patents, labelled by the smallest id.

    Each patent contributes a star from its smallest inventor id to the
    others, which links the same groups as all pairs with linear edges.
    """
    links = stored(tables.patent_inventors, "inventor-links")
    hub = links.groupBy("patent_id").agg(F.min("inventor_id").alias("b"))
    star = links.join(hub, "patent_id").select(F.col("inventor_id").alias("a"), "b")
    nodes = links.select(F.col("inventor_id").alias("node")).distinct()
    return connected_components(nodes, star).select(
        F.col("node").alias("inventor_id"), "component", "size"
    )


# Reference SQL (DuckDB), appended to the clean-table CTEs ----------------------

COINVENTOR_EDGES_SQL = """
SELECT a.inventor_id AS inv1, b.inventor_id AS inv2, i.country
FROM patent_inventors a JOIN patent_inventors b ON a.patent_id = b.patent_id AND a.inventor_id < b.inventor_id
LEFT JOIN inventors i ON i.inventor_id = a.inventor_id
"""

COINVENTOR_GRAPH_SIZE_SQL = f"""
, e AS (SELECT DISTINCT inv1, inv2 FROM ({COINVENTOR_EDGES_SQL}))
SELECT (SELECT count(*) FROM (SELECT inv1 FROM e UNION SELECT inv2 FROM e))::BIGINT AS nodes,
       (SELECT count(*) FROM e)::BIGINT AS edges
"""
