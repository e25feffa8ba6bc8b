"""Graph algorithms that handle paths of any length in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from crewmart.operators.joins import lookup, coalesce_if_small
from crewmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, which is the smallest node in it.

    ``edges`` has two columns of comparable ids. Roots and isolated nodes are omitted from the result.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star. The edge count never grows, and
    a high-degree node's neighbours are reduced to their minimum without being collected.
    """
    pairs = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    current_edges = _materialize_edges(pairs.distinct())
    while not _is_star_forest(current_edges):
        current_edges = _materialize_edges(
            _small_star(_materialize_edges(_large_star(current_edges)))
        )
    return current_edges


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` from each ``origin`` to every other reachable ``destination``.

    ``edges`` has two columns, source and destination. Each iteration doubles the maximum path length
    by extending the shortest paths of exactly that length with the paths already found.
    """
    direct_paths = (
        edges.toDF("origin", "destination").filter("origin <> destination").distinct()
    )
    paths = new_paths = materialize(direct_paths.withColumn("hops", lit(1)), "paths")
    max_hops = 1
    while not (frontier := new_paths.filter(col("hops") == max_hops)).isEmpty():
        candidates = (
            frontier.selectExpr("origin", "destination AS via")
            .join(paths.withColumnRenamed("origin", "via"), "via")
            .filter("origin <> destination")
            .groupBy("origin", "destination")
            .agg((F.min("hops") + max_hops).alias("hops"))
        )
        new_paths = materialize(
            candidates.join(paths, ["origin", "destination"], "anti"), "paths"
        )
        paths = paths.unionByName(new_paths)
        max_hops = 2 * max_hops
    return paths


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return coalesce_if_small(materialize(edges, "links"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return lookup(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_edges = lookup(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    flagged_nodes = endpoints.groupBy("id").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return flagged_nodes.filter("tangled").isEmpty()
