"""Shared similarity join steps: exact deduplication, tiled comparison, link counts and connected components.

Identical rows collapse into one *node*, so exact duplicates are compared only once. A node has the columns from
`collapse_exact_duplicates` plus the `content` to compare. A join assigns nodes to candidate groups as *members*:

    group          any value; the `left` members of a group are compared with its `right` members
    node           the node id
    left, right    which sides of the comparison the member is on; it can be on both
    weight         how much of a tile's capacity it uses

Bounded-size tiles are planned on these narrow rows, and the contents are joined last. Pairs are never materialized as
rows: for each member, a tile emits only its link count and one node that it is connected to.
"""

from collections.abc import Callable
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.tasks import map_groups
from orderloom.operators.components import connected_components
from orderloom.operators.frames import materialize, materialize_observed, union_all
from orderloom.operators.joins import Lookup, lookup_join, total_bytes, with_match_flag

# Returns a boolean mask over the pairs of a tile's left and right members.
MatchFunction = Callable[[pa.Table, pa.Table], np.ndarray]

_MEMBER_COLUMNS = ["group", "node", "left", "right", "weight"]


class Similarity(Protocol):
    """The similarity measure used by a join. Its distance must satisfy the triangle inequality."""

    def match(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return a mask of the linked pairs. Each pair is marked in only one group and direction."""

    def median(self, a: Column, b: Column, c: Column) -> Column:
        """Return the median of three content values."""

    def is_close(self, content: Column, centre: Column) -> Column:
        """Return whether `content` is within half the distance threshold of `centre`."""


def collapse_exact_duplicates(
    df: DataFrame, id_column: str, *passthrough_columns: str
) -> DataFrame:
    """Materialize one row per `digest` with a unique `node`, `first_id`, a `copies` count and the passthrough columns.

    Rows with a null digest are excluded.
    """
    node_aggs = F.min(id_column).alias("first_id"), F.count("*").alias("copies")
    passthrough_aggs = (F.first(name).alias(name) for name in passthrough_columns)
    deduplicated = (
        df.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(*node_aggs, *passthrough_aggs)
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def find_links(
    nodes: DataFrame, members: DataFrame, similarity: Similarity, capacity: int
) -> DataFrame:
    """Return rows of `node`, `first_id`, a partial count of `links` to other nodes' rows, and an `anchor`'s first id.

    A group that exceeds the tile capacity on both sides is a *hot group* and may consist of near-duplicates. By the
    triangle inequality, the members close to its centre (its *core*) all link to each other, so their links are
    counted directly and only the remaining pairs are compared.
    """
    grids, hot_group_count = _plan_tile_grids(members, capacity, capacity)
    link_dfs = []
    if hot_group_count:
        cores = _find_cores(nodes, members, grids.where(_is_hot_group()), similarity)
        link_dfs.append(_links_within_cores(cores))
        members = materialize(_split_groups_by_core(members, cores))
        grids, _ = _plan_tile_grids(members, capacity, capacity)
    tiles = _join_nodes(_assign_tiles(members, grids), nodes)
    schema = "node long, first_id long, links long, anchor long"
    link_dfs.append(
        map_groups(
            tiles, ["group", "tile"], partial(_link_tile, similarity.match), schema
        )
    )
    return materialize(union_all(link_dfs))


def prefilter_members(
    members: DataFrame,
    may_match: MatchFunction,
    left_capacity: int,
    right_capacity: int,
) -> DataFrame:
    """Materialize the members that `may_match` a member on the other side, using only the members' own columns.

    Intended for summaries much smaller than the contents. Hot groups pass through unfiltered, since `find_links`
    handles them more cheaply.
    """
    grids, _ = _plan_tile_grids(members, left_capacity, right_capacity)
    narrow_members = members.select(_MEMBER_COLUMNS)
    hot_members = lookup_join(
        narrow_members,
        grids.where(_is_hot_group()).select("group"),
        ["group"],
        "left_semi",
    )
    tiles = _assign_tiles(members, grids.where(~_is_hot_group()))
    filtered_members = map_groups(
        tiles,
        ["group", "tile"],
        partial(_prefilter_tile, may_match),
        narrow_members.schema.simpleString(),
    )
    member_aggs = (F.max(name).alias(name) for name in ("left", "right", "weight"))
    return materialize(
        filtered_members.unionByName(hot_members)
        .groupBy("group", "node")
        .agg(*member_aggs)
    )


def map_tiles(
    members: DataFrame,
    capacity: int,
    transform: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `transform` to tiles that cover every left-right pair within a group exactly once."""
    grids, _ = _plan_tile_grids(members, capacity, capacity)
    return map_groups(
        _assign_tiles(members, grids), ["group", "tile"], transform, schema
    )


def with_components(
    df: DataFrame, id_column: str, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add `n_links`, the number of other rows linked directly, and `component_id`, the component's smallest id."""
    components = connected_components(
        links.select(F.col("first_id").alias("a"), F.col("anchor").alias("b"))
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    labels = (
        nodes.join(degrees, "node", "left")
        .where(n_links > 0)
        .join(
            components.select(F.col("node").alias("first_id"), "component"),
            "first_id",
            "left",
        )
        .select(
            "digest",
            n_links.alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    labelled = lookup_join(df, Lookup.stored(labels), ["digest"])
    return labelled.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", id_column),
        }
    )


def _is_hot_group() -> Column:
    return (F.col("rows") > 1) & (F.col("columns") > 1)


def _plan_tile_grids(
    members: DataFrame, left_capacity: int, right_capacity: int
) -> tuple[Lookup, int]:
    """Return the tile grid (`rows` by `columns`) of each group with a pair to compare, and the hot group count."""

    def count_blocks(side: str, capacity: int) -> Column:
        # A member cannot be split, so even an oversized one needs only one block.
        return F.ceil(
            F.sum(F.when(F.col(side), F.least("weight", F.lit(capacity)))) / capacity
        )

    rows = count_blocks("left", left_capacity)
    columns = count_blocks("right", right_capacity)
    sample_bucket = F.when(
        F.col("left") & F.col("right"), F.pmod(F.xxhash64("node"), F.lit(3))
    )
    sampled_nodes = F.array_compact(
        F.array(
            *(
                F.min(F.when(sample_bucket == bucket, F.col("node")))
                for bucket in range(3)
            )
        )
    )
    grids = (
        members.groupBy("group")
        .agg(
            rows.alias("rows"),
            columns.alias("columns"),
            sampled_nodes.alias("drawn"),
            F.count("*").alias("members"),
        )
        .where((F.col("rows") * F.col("columns") > 0) & (F.col("members") > 1))
        .drop("members")
    )
    materialized, metrics = materialize_observed(
        grids, size=total_bytes(grids), crowds=F.count_if(_is_hot_group())
    )
    return Lookup(materialized, metrics["size"]), metrics["crowds"]


def _join_nodes(members: DataFrame, nodes: DataFrame) -> DataFrame:
    return lookup_join(nodes, Lookup.stored(members), ["node"], "inner")


def _find_cores(
    nodes: DataFrame, members: DataFrame, crowds: Lookup, similarity: Similarity
) -> Lookup:
    """Find the members that are on both sides and close to their hot group's centre, the median of three samples."""
    sampled_nodes = lookup_join(
        nodes,
        crowds.select("group", F.explode("drawn").alias("node")),
        ["node"],
        "inner",
    )
    samples = (F.get("contents", i % F.array_size("contents")) for i in range(3))
    centres = sampled_nodes.groupBy("group").agg(
        F.collect_list("content").alias("contents")
    )
    centres = Lookup.stored(
        centres.select("group", similarity.median(*samples).alias("centre"))
    )
    eligible = members.where(F.col("left") & F.col("right")).select("group", "node")
    hot_members = _join_nodes(
        lookup_join(eligible, crowds.select("group"), ["group"], "left_semi"), nodes
    )
    with_centres = lookup_join(
        hot_members, centres, ["group"], "inner", keys_from=eligible
    )
    core_members = with_centres.where(
        similarity.is_close(F.col("content"), F.col("centre"))
    )
    return Lookup.stored(core_members.select("group", "node", "first_id", "copies"))


def _links_within_cores(cores: Lookup) -> DataFrame:
    totals = cores.rows.groupBy("group").agg(
        F.sum("copies").alias("total"), F.min("first_id").alias("anchor")
    )
    with_totals = lookup_join(cores.rows, Lookup(totals, cores.size_bytes), ["group"])
    return with_totals.select(
        "node", "first_id", (F.col("total") - F.col("copies")).alias("links"), "anchor"
    )


def _split_groups_by_core(members: DataFrame, cores: Lookup) -> DataFrame:
    """Split each group in two: non-core members against all members, and core members against non-core members."""
    flagged = with_match_flag(members, cores.select("group", "node"), "in_core")
    in_core = F.col("in_core")
    left = F.col("left")
    right = F.col("right")
    is_second = F.col("second")
    subgroups = flagged.withColumn(
        "second", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "group": F.struct("group", is_second),
            "left": left & (in_core == is_second),
            "right": right & ~(in_core & is_second),
        }
    )
    return subgroups.where(left | right).drop("in_core", "second")


def _assign_tiles(members: DataFrame, grids: Lookup) -> DataFrame:
    """Replicate each left member across one row of its group's tile grid, and each right member across one column."""
    rows = F.col("rows")
    columns = F.col("columns")
    tile = F.col("tile")
    row = F.pmod(F.xxhash64("node"), rows)
    column = F.pmod(F.xxhash64("node"), columns)
    row_tiles = F.when(
        F.col("left"), F.sequence(row * columns, (row + 1) * columns - 1)
    ).otherwise(F.array())
    column_tiles = F.when(
        F.col("right"), F.sequence(column, rows * columns - 1, columns)
    ).otherwise(F.array())
    with_grids = lookup_join(
        members, grids.select("group", "rows", "columns"), ["group"], "inner"
    )
    with_tiles = with_grids.withColumn(
        "tile", F.explode(F.array_union(row_tiles, column_tiles))
    )
    in_row = F.floor(tile / columns) == row
    in_column = tile % columns == column
    side_flags = {"left": F.col("left") & in_row, "right": F.col("right") & in_column}
    return with_tiles.withColumns(side_flags).drop("rows", "columns")


def _match_tile(
    match: MatchFunction, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right members, and their pairwise match mask."""
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    if not len(left) or not len(right):
        return left, right, np.zeros((len(left), len(right)), bool)
    return left, right, match(tile.take(left), tile.take(right))


def _prefilter_tile(may_match: MatchFunction, tile: pa.Table) -> pa.Table:
    left, right, match_mask = _match_tile(may_match, tile)
    return tile.select(_MEMBER_COLUMNS).take(
        np.union1d(left[match_mask.any(1)], right[match_mask.any(0)])
    )


def _link_tile(match: MatchFunction, tile: pa.Table) -> pa.Table:
    left, right, match_mask = _match_tile(match, tile)
    rows, columns = np.nonzero(match_mask)
    a, b = left[rows], right[columns]
    nodes, first_ids, copies = (
        tile[name].to_numpy() for name in ("node", "first_id", "copies")
    )
    links = np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    anchors = first_ids[_find_component_roots(len(tile), a, b)]
    columns = {
        "node": nodes,
        "first_id": first_ids,
        "links": links.astype(np.int64),
        "anchor": anchors,
    }
    return pa.table({name: values[links > 0] for name, values in columns.items()})


def _find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest index in the connected component of each of `count` vertices, given the edges `a`-`b`."""
    roots = np.arange(count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots
