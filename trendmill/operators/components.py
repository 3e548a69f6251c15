"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.operators.joins import null_safe_join
from trendmill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected, non-null ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the id of a representative node in the component. Nodes
    with only self-loops are omitted.

    Each iteration merges every node into the one with the lowest random priority within two hops.
    A star takes one iteration, and even a long chain only a logarithmic number. Priorities are
    hashes, so they are deterministic across task retries, and every iteration is materialized.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        representatives = materialize(
            _assign_representatives(edges, step=len(contractions)), "component-leaders"
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            joined = edges.join(representatives, F.col(endpoint) == F.col("node"))
            edges = joined.withColumn(endpoint, F.col("component")).select("a", "b")
        edges = _deduplicate_edges(edges)

    labels = edges.toDF("node", "component").limit(0)
    for representatives in reversed(contractions):
        labels = representatives.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(
        ordered.filter(F.col("a") != F.col("b")).distinct(), "component-links"
    )


def _assign_representatives(edges: DataFrame, step: int) -> DataFrame:
    directed_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    priorities = (
        F.struct(
            F.xxhash64(F.lit(step), endpoint).alias("lot"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in directed_edges.columns
    )
    neighbourhood_min = directed_edges.groupBy("neighbour").agg(
        F.min(F.least(*priorities)).alias("lowest")
    )
    two_hop_candidates = null_safe_join(
        directed_edges, neighbourhood_min, ["neighbour"]
    )
    return two_hop_candidates.groupBy("node").agg(
        F.min("lowest")["name"].alias("component")
    )
