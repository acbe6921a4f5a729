"""Compute connected components using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from jornada.operators.joins import null_safe_join
from jornada.session import materialize


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Return distinct edges from the first two columns, oriented so ``node`` > ``partner``, without self-loops."""
    endpoint_cols = pairs.columns[:2]
    edges = pairs.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("partner")
    )
    return edges.filter(col("node") != col("partner")).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``component``, the smallest reachable node. Root nodes have no output row.

    Each iteration reattaches a node's other partners to its parent (its smallest partner), and the node itself to
    its grandparent, if any. The edge count never grows and path lengths halve, until every component is a star.
    Each iteration is materialized.
    """
    edges = materialize(ordered_pairs(pairs))
    while True:
        parents = edges.groupBy("node").agg(F.min("partner").alias("parent"))
        with_parent_df = null_safe_join(edges, parents, ["node"])
        with_ancestors_df = null_safe_join(
            with_parent_df, parents.toDF("partner", "grandparent"), ["partner"], "left"
        )
        is_parent_edge = col("partner") == col("parent")
        rewired_edges = with_ancestors_df.select(
            when(is_parent_edge, col("node")).otherwise(col("partner")).alias("node"),
            coalesce(when(is_parent_edge, col("grandparent")), "parent").alias(
                "partner"
            ),
            (~is_parent_edge | col("grandparent").isNotNull()).alias("moved"),
        )
        next_edges = materialize(
            rewired_edges.groupBy("node", "partner").agg(
                bool_or("moved").alias("moved")
            )
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges.toDF("node", "component")


def with_component(
    df: DataFrame, components: DataFrame, key: str = "node", name: str = "component"
) -> DataFrame:
    """Add the component id of the node in column ``key``, defaulting to the node's own id if unmatched."""
    return null_safe_join(df, components.toDF(key, name), [key], "left").withColumn(
        name, coalesce(name, key)
    )
