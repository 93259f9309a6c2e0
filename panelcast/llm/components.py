"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from panelcast.sources.scratch import ScratchFolder


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each ``node`` in ``edges`` (``node``, ``other``) to its ``component``, identified by one member's id.

    Each iteration contracts every node into the first node, in priority order, among itself and its neighbours. The
    first iteration orders by id, which collapses stars centred on their lowest node in one step. Later iterations each
    use a new hash, so even a long chain converges in a logarithmic number of iterations. The result is only valid until
    ``scratch`` is cleaned up.
    """
    mappings, edges = [], scratch.keep(edges)
    while not edges.isEmpty():
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        representative = F.min(
            least(
                *(
                    _node_priority(endpoint, len(mappings))
                    for endpoint in ("node", "other")
                )
            )
        )
        mappings.append(
            scratch.keep(
                symmetric_edges.groupBy("node").agg(
                    representative["id"].alias("component")
                )
            )
        )
        edges = scratch.keep(
            deduplicate_edges(
                relabel(relabel(edges, "node", mappings[-1]), "other", mappings[-1])
            )
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = relabel(mapping, "component", components)
    return scratch.keep(components)


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    canonical_edges = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return canonical_edges.filter("node != other").distinct()


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Map nodes in ``column`` to their components, keeping unmatched ones. AQE handles join skew from hub nodes."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("replacement")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("replacement", column))
        .drop("replacement")
    )


def _node_priority(node_column: str, iteration: int) -> Column:
    priority = xxhash64(node_column, lit(iteration)) if iteration else col(node_column)
    return struct(priority.alias("draw"), col(node_column).alias("id"))
