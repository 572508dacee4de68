"""Connected components of one or more graphs, any of which may be too large for a single task.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020), which takes a logarithmic number of passes even for long chains. A component
contracted to one node has no edges left and is skipped in later passes. All join inputs are
materialised, so adaptive query execution can split a high-degree node's edges across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airside.sources.scratch import materialise

# Two consecutive passes with the same seed fully contract a star graph of any size.
_PASSES_PER_ROUND = 2


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an edge (``a``, ``b``).

    The ``within`` columns identify separate graphs and are included in the output. Edges with a
    null are ignored. Each component is identified by one of its nodes.
    """
    contractions = []
    remaining_edges = _simplify_edges(edges.dropna(subset=[*within, "a", "b"]), within)
    while not contractions or not remaining_edges.isEmpty():
        leaders = materialise(
            _select_leaders(
                remaining_edges, within, len(contractions) // _PASSES_PER_ROUND
            )
        )
        contracted = relabel(
            relabel(remaining_edges, "a", leaders, within), "b", leaders, within
        )
        remaining_edges = _simplify_edges(contracted, within)
        contractions.append(leaders)

    labels = contractions.pop()
    for leaders in reversed(contractions):
        labels = relabel(leaders, "component", labels, within)
    return labels


def relabel(
    df: DataFrame, column: str, labels: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    renamed = labels.select(*within, "node", "component").toDF(
        *within, column, "_label"
    )
    labelled = df.join(renamed, [*within, column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _simplify_edges(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return materialise(
        edges.filter(F.col("a") != F.col("b")).select(*within, *endpoints).distinct()
    )


def _select_leaders(edges: DataFrame, within: Sequence[str], seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    return (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy(*within, "node")
        .agg(F.min(F.least(*hashed_endpoints))["node"].alias("component"))
    )
