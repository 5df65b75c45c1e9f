"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum, partially aggregated before the shuffle, and a join in which AQE
splits partitions skewed by high-degree nodes. The number of steps is logarithmic in component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tickloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `root`.

    The smallest node of a component has no row.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while True:
        parents = materialize(_parents(edges))
        if (
            parents.count() == edges.count()
            and edges.join(_rename_node_to_root(parents), "root", "semi").isEmpty()
        ):
            return edges
        edges = _small_star(materialize(_large_star(edges, parents)))


def _parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("parent"))


def _rename_node_to_root(parents: DataFrame) -> DataFrame:
    return parents.withColumnRenamed("node", "root")


def _large_star(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return edges.join(_rename_node_to_root(parents), "root", "left").select(
        "node", coalesce("parent", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
    new_edges = edges.join(materialize(_parents(edges)), "node").select(
        source_node.alias("node"), col("parent").alias("root")
    )
    return materialize(new_edges.distinct())
