"""Connected components by alternating star contractions (Kiveris et al., "Connected components in
MapReduce and beyond", 2014). Converges in few iterations even on long chains, and never collects the
neighbours of a high-degree node in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesieve.operators.joins import lookup, row_size_bytes
from tablesieve.sources.scratch import Stage


def connected_components(edges: DataFrame, keep: Stage) -> DataFrame:
    """Return each non-isolated ``node`` with the minimum node of its component as ``root``.

    ``edges`` is a two-column edge list. ``keep`` materializes each iteration's DataFrames to truncate lineage.
    """
    high, low, node, root = map(F.col, ("high", "low", "node", "root"))
    edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    while True:
        edges = keep(edges.where(high != low).distinct())
        nodes = keep(
            edges.union(edges.select(low, high))
            .groupBy(high.alias("node"))
            .agg(F.min(F.least(high, low)).alias("root"), F.count("*").alias("degree"))
        )
        n_unconverged, size_bytes = nodes.agg(
            F.count_if((root != node) & (F.col("degree") > 1)),
            F.sum(row_size_bytes(nodes)),
        ).first()
        if not n_unconverged:
            return nodes.select(node, root)

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        # Small-star: then do the same for its smaller neighbours and the node itself.
        edges = lookup(
            edges, nodes.select(node.alias("low"), root), ["low"], "inner", size_bytes
        )
        edges = edges.select(high, root.alias("low"))
        edges = lookup(
            edges,
            edges.groupBy(high).agg(F.min(low).alias("root")),
            ["high"],
            "inner",
            size_bytes,
        )
        edges = edges.select(
            F.when(low == root, high).otherwise(low).alias("high"), root.alias("low")
        )
