"""Connected components by randomised contraction.

The method is from Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each new random ordering removes a constant fraction of the nodes in expectation, whatever the
graph's shape, so even a long chain takes a logarithmic number of passes over a shrinking edge set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, least, lit, struct, xxhash64

from filmloom.operators.joins import HOT_KEY_ROWS, find_hot_keys, lookup
from filmloom.workspace import stage

# With a fixed ordering, any star graph contracts in two passes. A new ordering would only halve it.
PASSES_PER_ORDER = 3


def connected_components(
    edges: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the `component` of every `node` connected to another by an edge (`a`, `b`).

    A component's id is one of its node ids. Joins on high-degree nodes and large components are
    salted.
    """
    passes = []
    remaining = _stage_without_self_loops(edges)
    while n_edges := remaining.count():
        seed = len(passes) // PASSES_PER_ORDER
        contraction = stage(_choose_representatives(remaining, seed), "contraction")
        skew_threshold = hot_key_rows if n_edges > hot_key_rows else None
        passes.append((contraction, skew_threshold))
        contracted = rename_nodes(remaining, ["a", "b"], contraction, skew_threshold)
        remaining = _stage_without_self_loops(contracted)

    if not passes:
        return remaining.toDF("node", "component")
    labels, _ = passes.pop()
    for contraction, skew_threshold in reversed(passes):
        labels = rename_nodes(contraction, ["component"], labels, skew_threshold)
    return labels


def extend_components(
    components: DataFrame, edges: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Incrementally update a `connected_components` result with new `edges`.

    Both inputs should be materialised. Each existing component is treated as one node, so the cost
    of the passes depends only on the new edges.
    """
    component_edges = rename_nodes(edges, ["a", "b"], components, hot_key_rows)
    merged = stage(
        connected_components(component_edges, hot_key_rows), "merged-components"
    )
    new_nodes = merged.join(components, "node", "anti")
    return rename_nodes(components, ["component"], merged, hot_key_rows).union(
        new_nodes
    )


def rename_nodes(
    df: DataFrame, columns: Sequence[str], mapping: DataFrame, hub_rows: int | None
) -> DataFrame:
    """Replace the node ids in `columns` using `mapping`; unmapped nodes are unchanged.

    If `hub_rows` is set, nodes with more rows than that are salted. The salt uses the original ids,
    because a high-degree node's edges may all be identical once their other endpoints are renamed.
    """
    joined = df
    for column in columns:
        salting = (
            None
            if hub_rows is None
            else find_hot_keys(df, column, df.columns, hub_rows)
        )
        joined = lookup(
            joined, mapping.toDF(column, f"new_{column}"), [column], salting=salting
        )
    new_ids = {column: coalesce(f"new_{column}", column) for column in columns}
    return joined.withColumns(new_ids).select(df.columns)


def _stage_without_self_loops(edges: DataFrame) -> DataFrame:
    ordered = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(ordered.distinct(), "edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    endpoints = (
        struct(xxhash64(lit(seed), col), F.col(col).alias("node")) for col in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
