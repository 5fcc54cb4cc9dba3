"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.joins import find_hot_keys, salted_join
from threadmood.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its component's ``root``.

    ``edges`` has long columns ``one`` and ``other``. Two nodes share a root if and only if a path
    connects them. Each iteration merges every node into the lowest-hashing of itself and its
    neighbours, shrinking the graph by a constant factor regardless of topology, until no edges
    remain. Each iteration is materialized, and joins on high-degree nodes are salted to avoid skew.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        endpoints = edges.select(
            F.explode(F.array("one", "other")).alias("node"), "one", "other"
        )
        src_hash, dst_hash = (
            F.xxhash64(F.lit(len(contractions)), column) for column in ("one", "other")
        )
        min_hash_node = F.when(src_hash < dst_hash, F.col("one")).otherwise(
            F.col("other")
        )
        node_mapping = materialize(
            endpoints.groupBy("node").agg(
                F.min_by(min_hash_node, F.least(src_hash, dst_hash)).alias("root")
            )
        )
        hot_keys = find_hot_keys(endpoints, "node")
        contractions.append((node_mapping, hot_keys))
        edges = _relabel_nodes(edges, "one", "other", node_mapping, hot_keys)
        edges = _normalize_edges(
            _relabel_nodes(edges, "other", "one", node_mapping, hot_keys)
        )

    if not contractions:
        return edges.toDF("node", "root")
    roots, _ = contractions.pop()
    for node_mapping, _ in reversed(contractions):
        roots = _relabel_nodes(
            node_mapping, "root", "node", roots, find_hot_keys(node_mapping, "root")
        )
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return materialize(
        edges.filter(F.col("one") != F.col("other")).select(*endpoints).distinct()
    )


def _relabel_nodes(
    pairs: DataFrame,
    node_col: str,
    salt_col: str,
    roots: DataFrame,
    hot_keys: list[int],
) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    joined = salted_join(
        pairs, roots.toDF(node_col, "renamed"), node_col, salt_col, "left", hot_keys
    )
    return joined.withColumn(node_col, F.coalesce("renamed", node_col)).select(
        *pairs.columns
    )
