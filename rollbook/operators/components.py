"""Connected components by randomised contraction.

Each iteration maps every node to the node with the smallest hash among itself and its neighbours,
then rewrites the edges in terms of those representatives. The graph shrinks by a constant factor
each time, so even a long chain needs only a logarithmic number of iterations, and later iterations
are cheap. High-degree nodes are handled by partial aggregation, so their edges are never collected
in one task. See Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from rollbook.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given edges with columns ``a`` and ``b``.

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    empty_labels_df = edges_df.selectExpr("a AS node", "a AS component").limit(0)
    contractions = []
    for seed in count():
        canonical_edges_df = edges_df.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        canonical_edges_df = materialize(canonical_edges_df.distinct(), "links")
        if canonical_edges_df.isEmpty():
            break
        neighbours_df = canonical_edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = expr(
            f"min_by(neighbour, xxhash64({seed}, neighbour)) AS component"
        )
        contraction_df = materialize(
            neighbours_df.groupBy("node").agg(representative), "contraction"
        )
        contractions.append(contraction_df)
        edges_df = relabel_nodes(
            relabel_nodes(canonical_edges_df, "a", contraction_df), "b", contraction_df
        )

    # Compose the contractions in reverse, smallest first, so that each is joined only once.
    labels_df = contractions.pop() if contractions else empty_labels_df
    for contraction_df in reversed(contractions):
        labels_df = relabel_nodes(contraction_df, "component", labels_df)
    return labels_df


def relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.selectExpr(f"node AS {column}", "component AS _label")
    joined_df = df.join(lookup_df, column, "left")
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")
