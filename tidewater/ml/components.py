"""Connected components of an undirected graph held as a DataFrame of edges.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn every component into a star
around its smallest node in O(log^2 n) rounds.  Each round is two grouped
minimums and two joins; the minimum combines map-side and adaptive execution
splits a hub node's skewed join partition, so a node adjacent to a third of
all edges is not processed by one task.  Every round's edge set is written to
a :class:`RoundStore`, which cuts the lineage and lets a stopped run resume;
a run that has not converged after ``max_rounds`` raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.rounds import RoundStore


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the minimum of u's closed neighbourhood."""
    sym = _both_ways(edges)
    low = sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (sym.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the minimum among them."""
    sym = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = sym.groupBy("u").agg(F.min("v").alias("m"))
    linked = sym.join(low, "u")
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .unionByName(low.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v")).distinct()


def _lowest(sym: DataFrame) -> DataFrame:
    """Per node: the smallest id of its closed neighbourhood."""
    return sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def is_settled(edges: DataFrame) -> bool:
    """True when every edge joins two nodes whose closed-neighbourhood minimum
    is the same node and one of the edge's ends.  Each such label class is
    closed under edges and every member is adjacent to the class minimum, so
    the labels are the components and further rounds change nothing."""
    sym = _both_ways(edges)
    low = _lowest(sym)
    other = low.withColumnsRenamed({"u": "v", "m": "mv"})
    bad = sym.join(low, "u").join(other, "v").where(
        (F.col("m") != F.col("mv")) | (F.col("m") != F.least("u", "v")))
    return bad.isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame, store: RoundStore,
                         max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` where component is the smallest node id connected to it.

    ``edges`` has long columns ``u`` and ``v``; ``nodes`` has a long column
    ``node`` and lists every node, including isolated ones.
    """
    spark = nodes.sparkSession
    done = store.last_complete("state", up_to=max_rounds)
    if done is None:
        attempt = store.new_attempt(0)
        current = store.write(attempt, "state", edges.select(
            F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())
        store.write(attempt, "converged",
                    spark.createDataFrame([(is_settled(current),)], "converged boolean"))
        done = 0
    current = store.read(done, "state")
    converged = store.read(done, "converged").first()[0]
    r = done
    while not converged:
        if r >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        r += 1
        attempt = store.new_attempt(r)
        current = store.write(attempt, "state", small_star(large_star(current)))
        converged = is_settled(current)
        store.write(attempt, "converged", spark.createDataFrame([(converged,)], "converged boolean"))
    # Settled: every node's label is the smallest id of its closed neighbourhood.
    labels = _lowest(_both_ways(current)).select(F.col("u").alias("node"), F.col("m").alias("component"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
