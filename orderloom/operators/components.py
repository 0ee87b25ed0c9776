"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration rehashes
the nodes and merges every node into a nearby one with a low hash. On average a constant fraction of the nodes
remains, so a chain of n nodes takes about log n iterations, each on a smaller graph than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import materialize_observed
from orderloom.operators.joins import Lookup, lookup_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of the undirected graph with edges (`a`, `b`), regardless of its diameter.

    Returns each `node` connected to at least one other node, with its `component` id (the smallest node in the
    component) and the component's `size`.
    """
    root_mappings: list[Lookup] = []
    graph_df, edge_count = _materialize_simple_graph(edges_df)
    while edge_count or not root_mappings:
        mapping = _choose_roots(graph_df, seed=len(root_mappings))
        root_mappings.append(mapping)
        graph_df, edge_count = _materialize_simple_graph(
            _replace_with_roots(
                _replace_with_roots(graph_df, "a", mapping), "b", mapping
            )
        )

    roots = root_mappings.pop()
    for previous_mapping in reversed(root_mappings):
        roots = Lookup.stored(_replace_with_roots(previous_mapping.rows, "root", roots))

    components_df = roots.rows.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots.rows, Lookup.stored(components_df), ["root"]).drop("root")


def _materialize_simple_graph(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Remove self-loops and duplicate edges, then return the materialized graph and its edge count."""
    non_loop_df = edges_df.where(F.col("a") != F.col("b"))
    canonical_df = non_loop_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    graph_df, metrics = materialize_observed(
        canonical_df.distinct(), edges=F.count("*")
    )
    return graph_df, metrics["edges"]


def _choose_roots(graph_df: DataFrame, seed: int) -> Lookup:
    """Map each `node` to the `root` it merges into.

    A node's partner is its neighbour with the lowest hash. Its root is either that partner or the partner's partner,
    whichever has the lower hash. All leaves of a hub therefore get the same root, regardless of the hub's degree.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    neighbours_df = graph_df.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "partner")
    )
    partners = Lookup.stored(
        neighbours_df.groupBy("node").agg(
            F.min_by("partner", hash_node("partner")).alias("partner")
        )
    )
    second_hop = partners.select(
        F.col("node").alias("partner"), F.col("partner").alias("second")
    )
    root = F.when(
        hash_node("partner") < hash_node("second"), F.col("partner")
    ).otherwise(F.col("second"))
    return Lookup.stored(
        lookup_join(partners.rows, second_hop, ["partner"]).select(
            "node", root.alias("root")
        )
    )


def _replace_with_roots(
    df: DataFrame, node_col: str, root_mapping: Lookup
) -> DataFrame:
    """Replace the nodes in `node_col` with their roots. Nodes missing from `root_mapping` are left unchanged."""
    root_lookup = root_mapping.select(
        F.col("node").alias(node_col), F.col("root").alias("_next")
    )
    return (
        lookup_join(df, root_lookup, [node_col])
        .withColumn(node_col, F.coalesce("_next", node_col))
        .drop("_next")
    )
