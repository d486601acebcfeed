"""Distributed connected components using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from flatwise.runtime.storage import delete_staged, stage


def follow(df: DataFrame, key: str, roots: DataFrame) -> DataFrame:
    """Replace each node in column `key` with its `root`, leaving unmatched nodes unchanged.

    Both inputs should be materialised so that adaptive query execution can split join partitions
    skewed by high-degree nodes.
    """
    lookup = roots.select(col("node").alias(key), col("root").alias("_root"))
    return (
        df.join(lookup, key, "left")
        .withColumn(key, coalesce("_root", key))
        .drop("_root")
    )


def _compress_paths(staged: DataFrame) -> DataFrame:
    """Point every node directly at its root. Each iteration divides the tree depth by three."""
    while True:
        trees = staged.select("node", "root")
        one_hop = follow(trees, "root", trees).withColumn("parent", col("root"))
        previous = staged
        staged = stage(follow(one_hop, "root", trees), "trees")
        delete_staged(previous)
        if staged.filter("root != parent").isEmpty():
            return staged


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, put the smaller endpoint in `left` and deduplicate the edges."""
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return stage(
        edges.filter(col("left") != col("right")).select(*endpoints).distinct(), "links"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted.

    `edges` has the columns `left` and `right`, of any orderable type. In each iteration every tree
    hooks onto its smallest neighbour, so the tree count at least halves every two iterations. All
    intermediate state is written to shared storage and deleted as soon as it is superseded.
    """
    edges = _canonicalize_edges(edges)
    previous_trees = []
    while True:
        parents = edges.groupBy(col("right").alias("node")).agg(
            F.min("left").alias("root")
        )
        for previous in previous_trees:
            parents = parents.union(previous.select("node", "root"))
        trees = _compress_paths(stage(parents, "trees"))
        remaining_edges = _canonicalize_edges(
            follow(follow(edges, "left", trees), "right", trees)
        )
        delete_staged(edges, *previous_trees)
        edges, previous_trees = remaining_edges, [trees]
        if edges.isEmpty():
            delete_staged(edges)
            return trees.select("node", "root")
