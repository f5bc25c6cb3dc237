"""Connected components using alternating large-star and small-star steps.

The algorithm converges in O(log^2 n) steps for a component of size n, and the edge count never
increases (Kiveris et al., "Connected components in MapReduce and beyond").
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, greatest, least

from candlemill.llm.frames import salted_join
from candlemill.llm.scratch import Store


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Return (node, root) for each non-root node in `input_edges` (a, b).

    The root is the smallest node in its component.
    """
    edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while True:
        edges = store(edges.filter("node != root").distinct())
        vertices = store(_vertex_stats(edges))
        if vertices.filter("n_lower > 0 AND degree > 1").isEmpty():
            return edges
        edges = _small_star(_large_star(edges, vertices))


def _vertex_stats(edges: DataFrame) -> DataFrame:
    """Compute each vertex's degree, count of smaller neighbours and neighbourhood minimum."""
    endpoints = edges.select(explode(array("node", "root")).alias("vertex"), "root")
    return endpoints.groupBy("vertex").agg(
        count("*").alias("degree"),
        count_if(col("root") < col("vertex")).alias("n_lower"),
        F.min("root").alias("lowest"),
    )


def _large_star(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    edges = edges.withColumnRenamed("root", "vertex")
    joined = salted_join(edges, vertices, "vertex", "degree", "node")
    return joined.select("node", col("lowest").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    endpoints = explode(array("node", "root")).alias("node")
    return edges.join(min_neighbours, "node").select(
        endpoints, col("lowest").alias("root")
    )
