"""Iterative graph algorithms built on joins. Intermediate results go to shared storage."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    when,
)

from eventdock.operators.skew import MAX_BROADCAST_ROWS, with_group_totals
from eventdock.workspace import truncate_lineage, new_run_folder, written

_ITERATIONS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``, ``b`` to its component's minimum, ``root``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations is
    logarithmic in the length of the longest path. Self-loops are ignored.
    """
    folder = new_run_folder(edges.sparkSession, "components")
    oriented_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    for iteration in count():
        # A checkpoint would keep Spark's size estimate, which every self-join squares.
        oriented_edges = written(oriented_edges.distinct(), f"{folder}/{iteration}")
        if _is_star_forest(oriented_edges):
            break
        oriented_edges = _small_star(_large_star(oriented_edges))
    node = explode(array("high", "low"))
    return oriented_edges.select(
        node.alias("node"), col("low").alias("root")
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each numeric ``node``.

    Edges have a ``source``, ``target`` and ``weight``. Scores start uniform and sum to 1. The score
    of a dangling node (one without outgoing edges) is redistributed to all nodes.
    """
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.withColumn("score", lit(0.0))
    transitions = truncate_lineage(_build_transitions(nodes, edges, n_nodes))

    is_virtual_source = isnull("source")
    outgoing_score = damping * coalesce("score", lit(0.0)) + (
        1 - damping
    ) * is_virtual_source.cast("int")
    contribution = col("share") * outgoing_score
    join_condition = col("source").eqNullSafe(col("node"))

    scores = _sum_incoming_scores(transitions.filter(is_virtual_source), col("share"))
    for iteration in range(1, iterations + 1):
        if n_nodes <= MAX_BROADCAST_ROWS:
            scores = broadcast(scores)
        scores = _sum_incoming_scores(
            transitions.join(scores, join_condition, "left"), contribution
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = truncate_lineage(scores)
    return scores.filter(isnotnull("node"))


def _build_transitions(nodes: DataFrame, edges: DataFrame, n_nodes: int) -> DataFrame:
    """Compute the transition probability, ``share``, from each ``source`` to each ``target``.

    Null is a virtual node that receives a copy of every contribution to a dangling node and links
    uniformly to all nodes. An iteration is then one join and one sum, with no total to collect.
    """
    virtual_node = lit(None)
    weighted = with_group_totals(
        edges, ["source"], "target", out_weight=F.sum("weight")
    )
    probability = col("weight") / col("out_weight")
    transitions = weighted.select("source", "target", probability.alias("share")).union(
        nodes.select(virtual_node, "node", lit(1 / n_nodes))
    )
    non_dangling_nodes = edges.select(col("source").alias("target")).distinct()
    transitions_to_dangling = transitions.join(
        non_dangling_nodes, "target", "left_anti"
    )
    return transitions.unionByName(
        transitions_to_dangling.withColumn("target", virtual_node)
    )


def _sum_incoming_scores(transitions: DataFrame, contribution: Column) -> DataFrame:
    return transitions.groupBy("target").agg(F.sum(contribution)).toDF("node", "score")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    adjacency = with_group_totals(
        _symmetrize_edges(edges), ["node"], "neighbour", lowest=F.min("neighbour")
    )
    return adjacency.filter(col("neighbour") > col("node")).select(
        col("neighbour").alias("high"), least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    edges = with_group_totals(edges, ["high"], "low", lowest=F.min("low"))
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges.select(high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    is_inner = (F.count("*") > 1) & (F.min("neighbour") < col("node"))
    nodes = _symmetrize_edges(edges).groupBy("node").agg(is_inner.alias("is_inner"))
    return nodes.filter("is_inner").isEmpty()
