"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges (``left``, ``right``) with its component ``label``.

    The label is a representative node of the component. Each iteration relabels every node with
    the lowest-hashing node among itself and its neighbours. Reseeding the hash shrinks any graph,
    even a chain, by a constant fraction, so the number of iterations is logarithmic. Neighbours
    are only aggregated, never collected into adjacency lists.
    """
    edges = _deduplicate_edges(edges)
    labels = None
    for iteration in count():
        mapping = materialize(_find_min_neighbours(edges, iteration))
        labels = (
            mapping
            if labels is None
            else materialize(_relabel_nodes(labels, "label", mapping))
        )
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "left", mapping), "right", mapping)
        )
        if not edges.count():
            return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return materialize(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_node = F.when(hash_node("left") < hash_node("right"), F.col("left")).otherwise(
        F.col("right")
    )
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"), min_node.alias("label")
    )
    return candidates.groupBy("node").agg(
        F.min_by("label", hash_node("label")).alias("label")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label from ``mapping``, if it has one."""
    wrapped = df.select(F.col(column).alias("node"), F.struct("*").alias("row"))
    relabelled = F.col("row").withField(column, F.coalesce("label", "node"))
    return (
        lookup_join(wrapped, mapping, ["node"])
        .select(relabelled.alias("row"))
        .select("row.*")
    )
