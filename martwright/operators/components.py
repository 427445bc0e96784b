"""Connected components: groups of nodes linked by paths of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup, skew_join
from martwright.sources.scratch import materialize


def _find_min_parents(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(node_alias)).agg(
        F.min("parent").alias("smallest")
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    joined = lookup(edges, _find_min_parents(edges, "parent"), "parent")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that one."""
    joined = skew_join(edges, _find_min_parents(edges, "node"), ["node"])
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "end")
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("role") == "node").alias("is_child"),
    )
    return degrees.where(F.col("is_child") & (F.col("links") > 1)).isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges from a `node` to a smaller `parent`, map each node to its component's minimum node as `root`.

    Root nodes are excluded from the result. Uses the alternating algorithm of Kiveris et al. (2014),
    in which the number of iterations grows logarithmically with path length.
    """
    edges = materialize(edges.select("node", "parent"))
    while not _is_star_forest(edges):
        edges = materialize(_merge_parents(_compress_paths(edges)))
    return edges.withColumnRenamed("parent", "root")


def find_roots_by_shared_value(
    df: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Connect nodes that share a value, and map each node to its component's minimum node as `root`.

    Root nodes and isolated nodes are excluded. Nodes that share a value are linked to the smallest of them rather
    than pairwise, so there are never more edges than input rows.
    """
    node_values = df.select(F.col(node_col).alias("node"), value_col).distinct()
    min_nodes = node_values.groupBy(value_col).agg(
        F.min("node").alias("parent"), F.count("*").alias("holders")
    )
    shared_values = min_nodes.where(F.col("holders") > 1).drop("holders")
    edges = skew_join(
        node_values, shared_values, [value_col], where=F.col("node") != F.col("parent")
    )
    return find_component_roots(edges).withColumnRenamed("node", node_col)
