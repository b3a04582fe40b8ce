"""Connected components of a graph of document ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from coldframe.llm.staging import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to its smallest reachable id (``component``), given edges ``a``, ``b``.

    The smallest node of each component is omitted. Each iteration sets a node's parent to its
    smallest neighbour, links nodes to their grandparents (pointer jumping) and moves edges to the
    parents of their endpoints. This halves path lengths until only star graphs remain. Parents are
    pre-aggregated before the shuffle and staged as a separate table, so Spark can split skewed
    joins on high-degree nodes.
    """
    while True:
        oriented_edges = edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
        oriented_edges = oriented_edges.where(col("high") != col("low"))
        parents = stage(
            oriented_edges.groupBy("high").agg(F.min("low").alias("above_high"))
        )
        edges_with_parents = stage(
            oriented_edges.distinct()
            .join(parents, "high")
            .join(parents.toDF("low", "above_low"), "low", "left")
        )
        is_parent = col("low") == col("above_high")
        if edges_with_parents.where(
            ~is_parent | col("above_low").isNotNull()
        ).isEmpty():
            return parents.toDF("node", "component")
        endpoints = when(is_parent, array("above_high", "high")).otherwise(
            array("above_high")
        )
        edges = edges_with_parents.select(
            explode(endpoints).alias("a"), coalesce("above_low", "low").alias("b")
        )
