"""Iterative graph algorithms whose iteration count grows logarithmically with path length.

Nodes may be of any orderable type, including structs. Each iteration ends with a checkpoint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnull,
    least,
    lit,
    named_struct,
    posexplode,
    struct,
)

from epitally.operators.lookups import join_lookup, with_group_aggregates
from epitally.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``a``-``b`` edges with the smallest node in their component.

    Returns ``node`` and ``component``, excluding the smallest nodes themselves. This is the
    alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), with salted minima in place of neighbour lists, so that no task holds all the edges of
    a high-degree node.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("a").alias("node"), col("b").alias("component"))


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest; roots have a null ``parent``.

    Every parent must also be a node. Pointer jumping doubles the distance covered in each
    iteration, and only nodes that have not reached their root are joined.
    """
    is_root = isnull("parent")
    pointers = materialize(
        edges.select(
            "node",
            coalesce("parent", "node").alias("root"),
            (~is_root).cast("int").alias("depth"),
            is_root.alias("arrived"),
        )
    )
    remaining_iterations = pointers.count().bit_length() + 1
    while not (unresolved := pointers.filter(~col("arrived"))).isEmpty():
        if remaining_iterations == 0:
            raise ValueError("The links contain a cycle")
        remaining_iterations -= 1
        updated = _join_on_pointer(unresolved, pointers, "root").select(
            "node", "ahead.root", col("depth") + col("ahead.depth"), "ahead.arrived"
        )
        pointers = materialize(
            pointers.filter("arrived").union(updated).hint("rebalance")
        )
    return pointers.drop("arrived")


def find_cycle_minima(edges: DataFrame) -> DataFrame:
    """Return the smallest ``node`` of each cycle, given exactly one ``parent`` per node.

    Each iteration doubles the length of every node's walk. Once no walk finds a smaller node, all
    nodes on a cycle hold its minimum, and only that node is its own minimum. The iteration count
    therefore grows with the longest chain or cycle, not with the number of edges.
    """
    walks = materialize(edges.select("node", "parent", col("parent").alias("smallest")))
    min_node = least("smallest", "ahead.smallest").alias("smallest")
    has_improved = (col("ahead.smallest") < col("smallest")).alias("improved")
    while True:
        extended_walks = _join_on_pointer(walks, walks, "parent")
        walks = materialize(
            extended_walks.select("node", "ahead.parent", min_node, has_improved)
        )
        if walks.filter("improved").isEmpty():
            return walks.filter(col("node") == col("smallest")).select("node")


def _join_on_pointer(df: DataFrame, nodes: DataFrame, pointer: str) -> DataFrame:
    """Join the row of ``nodes`` referenced by the ``pointer`` column, as the struct ``ahead``."""
    targets = nodes.select(
        col("node").alias(pointer), struct(*nodes.columns).alias("ahead")
    )
    return join_lookup(df, targets, [pointer])


def _edge(a: Column | str, b: Column | str) -> Column:
    return named_struct(lit("a"), a, lit("b"), b)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node, dropping self-loops and duplicates."""
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["a"], ["b"], lowest=(F.min, least("a", "b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.select(inline(array(_edge("a", "b"), _edge("b", "a"))))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter(col("b") > col("a"))
    return larger_neighbours.select(col("b").alias("a"), col("lowest").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_edges = inline(array(_edge("a", "lowest"), _edge("b", "lowest")))
    return _canonicalize_edges(_with_min_neighbour(edges).select(new_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("a", "b")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()
