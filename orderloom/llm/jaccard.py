"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

See `segments` for the pigeonhole filter. The join applies it in four steps.

1. **Screen.** Index the segment subsets of every document. Most documents have enough unique subsets for a zero-cost
   allocation, so they cannot have a match and are pruned.
2. **Index.** Index the subsets and one-deletion neighbourhoods of each remaining distinct set.
3. **Allocate.** Allocate each set's units to the shortest posting lists, which avoids probing on boilerplate.
4. **Verify.** Group sets whose posting lists share the same head with all their candidates, so that a set is shuffled
   once for many lists. Compute intersection sizes within each group, in tiles of bounded size.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import RaggedArray, find_runs
from orderloom.llm.linking import collapse_exact_duplicates, find_links, with_components
from orderloom.llm.segments import WHOLE_BAND, SegmentPartitioner, allocate_units
from orderloom.llm.sieve import Entries, find_matching_entries
from orderloom.llm.tasks import (
    bucket_count,
    repartition_by_bucket,
    map_batches,
    slice_by_weight,
    split_text_batches,
    sanitize_text,
)
from orderloom.llm.words import shingle_sets
from orderloom.operators.frames import materialize, materialize_observed
from orderloom.operators.joins import Lookup, lookup_join, total_bytes
from orderloom.session import default_settings

SHINGLE_WIDTH = 5
MIN_SIMILARITY_PERCENT = 75
SETS_PER_TILE = 512

# Added to a set's size to get its tile weight, which bounds both the tile's bytes and its pairwise matrix.
_SET_WEIGHT = 2048
_SHINGLES_PER_BATCH = 1 << 18
_MAX_MATRIX_CELLS = 1 << 22
# Every step materializes its result, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold_percent: int = MIN_SIMILARITY_PERCENT,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold_percent`.

    Returns one row per input row with `doc_id`, `n_shingles` (its set size), `n_links` (the number of other rows
    linked to it) and `component_id` (the smallest id in its connected component). A tile compares about `tile_sets`
    small sets against as many others.

    A to Z are lowercased. A text with fewer than `width` words forms a single shingle, and long texts are never
    truncated. A null or blank text has an empty set and no links. A row with a null `doc_id` has no links and a null
    component. The threshold is inclusive. Duplicate rows link to each other, and rows that share only an id are each
    compared on their own text. Other columns are ignored. Empty input returns an empty result.
    """
    return _JaccardJoin(width, SegmentPartitioner(threshold_percent)).run(
        docs, tile_sets
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    threshold_percent: int = MIN_SIMILARITY_PERCENT,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` component, preserving the input columns.

    Blank texts and rows with a null id have no links and are kept. Rows that share an id are kept or dropped
    together, and are deduplicated if they also share their text. Links are not counted, which skips most comparisons
    within a large group of near-duplicates.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    by_id = (
        _ComponentsOnlyJoin(width, SegmentPartitioner(threshold_percent))
        .run(docs, tile_sets)
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(
        F.max(is_representative).alias("stays"), F.count("*").alias("n")
    )
    duplicate_ids = id_stats.where(~F.col("stays") | (F.col("n") > 1)).drop("n")
    materialized, metrics = materialize_observed(
        duplicate_ids, size=total_bytes(duplicate_ids), repeated=F.count_if("stays")
    )
    duplicate_ids = Lookup(materialized, metrics["size"])

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint"))
    result = lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti", null_safe=True)
    if metrics["repeated"]:
        shared_id_rows = lookup_join(
            rows,
            duplicate_ids.where(F.col("stays")),
            ["doc_id"],
            "left_semi",
            null_safe=True,
        )
        deduplicated = shared_id_rows.withColumn(
            "text", F.sha2("row.text", 256)
        ).dropDuplicates(["doc_id", "text"])
        result = result.unionByName(deduplicated.drop("text"))
    return result.select("row.*")


@dataclass(frozen=True)
class _JaccardJoin:
    """The steps of the Jaccard join and the batch functions they run on executors."""

    width: int
    partitioning: SegmentPartitioner

    def run(self, docs: DataFrame, tile_sets: int) -> DataFrame:
        if self.width < 1 or not 0 < self.partitioning.percent <= 100:
            raise ValueError("width must be at least 1, and percent between 1 and 100")
        texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
        with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            profiles, shingle_count = self.profile(texts)
            candidate_ids = self.screen(texts, profiles, shingle_count)
            nodes = collapse_exact_duplicates(profiles, "doc_id")
            sets, shingle_count = self.load_sets(
                texts, nodes.join(candidate_ids, "first_id", "left_semi")
            )
            postings = self.index(sets, shingle_count)
            groups = _build_candidate_groups(
                self.choose_probes(postings, sets, shingle_count), postings
            )
            weights = sets.select("node", (F.col("size") + _SET_WEIGHT).alias("weight"))
            members = materialize(lookup_join(weights, groups, ["node"], "inner"))
            links = find_links(
                sets.drop("size", "spare"), members, self, tile_sets * _SET_WEIGHT
            )
            labelled = with_components(profiles, "doc_id", nodes, links)
        return labelled.select("doc_id", "n_shingles", "component_id", "n_links")

    def profile(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Return the size, digest and margins of each document's set, and the total shingle count."""
        schema = "doc_id long, n_shingles long, digest binary, margins array<long>"
        profiles = map_batches(texts, self._profiles, schema)
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        profiles = profiles.withColumn("digest", F.when(is_eligible, F.col("digest")))
        materialized, metrics = materialize_observed(
            profiles, shingles=F.sum("n_shingles")
        )
        return materialized, metrics["shingles"] or 0

    def _profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = shingle_sets(batch["text"], self.width)
            columns = (
                batch["doc_id"],
                sets.lengths,
                _hash_sets(sets),
                self.partitioning.margins(sets).to_lists(),
            )
            yield pa.record_batch(
                list(columns), ["doc_id", "n_shingles", "digest", "margins"]
            )

    def screen(
        self, texts: DataFrame, profiles: DataFrame, shingle_count: int
    ) -> DataFrame:
        """Return the ids, as `first_id`, of documents whose shared segment count exceeds their margin in any band."""
        texts_with_id = texts.where(F.col("doc_id").isNotNull()).sortWithinPartitions(
            "doc_id", "text"
        )
        shared_segments = find_matching_entries(
            texts_with_id,
            self._subsets,
            "signature int, doc_id long, step byte",
            shingle_count,
        )
        margins = profiles.select(
            "doc_id", F.posexplode("margins").alias("step", "margin")
        )
        margin_deltas = margins.unionByName(
            shared_segments.select("doc_id", "step", F.lit(-1).alias("margin"))
        )
        over_margin = (
            margin_deltas.groupBy("doc_id", "step")
            .agg(F.sum("margin").alias("left"))
            .where(F.col("left") < 0)
        )
        return over_margin.select(F.col("doc_id").alias("first_id"))

    def _subsets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for batch in split_text_batches(batches):
            segments = self.partitioning.segment(
                shingle_sets(batch["text"], self.width)
            )
            doc_ids = batch["doc_id"].to_numpy()[segments.sets]
            placement_indices = segments.sizes.rows
            yield {
                "signature": segments.signatures,
                "doc_id": doc_ids[placement_indices],
                "step": segments.steps[placement_indices],
            }

    def load_sets(self, texts: DataFrame, nodes: DataFrame) -> tuple[DataFrame, int]:
        """Return the nodes with their shingles as `content` and their `spare` units, and the total shingle count."""
        node_lookup = Lookup.stored(nodes)
        representatives = lookup_join(
            texts.withColumnRenamed("doc_id", "first_id"),
            node_lookup,
            ["first_id"],
            "inner",
        )
        schema = "node long, first_id long, copies long, size long, spare long, content array<long>"
        sets = map_batches(representatives, self._sets, schema).dropDuplicates(["node"])
        materialized, metrics = materialize_observed(sets, shingles=F.sum("size"))
        return materialized, metrics["shingles"] or 0

    def _sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = shingle_sets(batch["text"], self.width)
            # Different texts can share an id, so match on the digest too.
            matching_rows = np.flatnonzero(pc.equal(_hash_sets(sets), batch["digest"]))
            sets = sets.take(matching_rows)
            set_columns = {
                "size": sets.lengths,
                "spare": self.partitioning.spare_units(sets),
                "content": RaggedArray(
                    sets.values.view(np.int64), sets.offsets
                ).to_lists(),
            }
            yield pa.record_batch(
                {
                    name: batch[name].take(matching_rows)
                    for name in ("node", "first_id", "copies")
                }
                | set_columns
            )

    def index(self, sets: DataFrame, shingle_count: int) -> DataFrame:
        """Build the inverted index, omitting posting lists that cannot produce a candidate."""
        schema = "signature long, node long, segment int, is_wide boolean, is_subset boolean, is_own boolean"
        contents = sets.select("node", "content")
        return materialize(
            find_matching_entries(
                contents,
                self._entries,
                schema,
                2 * shingle_count,
                ["is_subset", "is_own"],
            )
        )

    def _entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Entries]:
        for batch in batches:
            for row_slice in slice_by_weight(
                batch["content"].value_lengths().to_numpy(), _SHINGLES_PER_BATCH
            ):
                entries = self.partitioning.index_entries(
                    _to_shingle_array(batch[row_slice])
                )
                yield entries | {
                    "node": batch["node"][row_slice].to_numpy()[entries["set"]]
                }

    def choose_probes(
        self, postings: DataFrame, sets: DataFrame, shingle_count: int
    ) -> DataFrame:
        """Select the posting lists each `node` probes, by `signature` and `is_subset`, and its verification `group`."""
        length_aggs = F.count_if("is_subset").alias("subsets"), F.count_if(
            ~F.col("is_subset")
        ).alias("deletions")
        posting_stats = Lookup.stored(
            postings.groupBy("signature").agg(*length_aggs, F.min("node").alias("head"))
        )
        entry_costs = lookup_join(
            postings.where("is_own").drop("is_own"),
            posting_stats,
            ["signature"],
            "inner",
        )
        chunk_count = bucket_count(
            sets.sparkSession, shingle_count / _SHINGLES_PER_BATCH
        )
        chunk = F.pmod(F.xxhash64("node"), F.lit(chunk_count)).cast("int")
        entries, budgets = (
            repartition_by_bucket(df.withColumn("chunk", chunk), "chunk").groupBy(
                "chunk"
            )
            for df in (entry_costs, sets.select("node", "spare"))
        )
        schema = "node long, signature long, is_subset boolean, group long"
        return materialize(entries.cogroup(budgets).applyInArrow(_build_probes, schema))

    def match(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return a mask of the similar pairs whose left set is larger, breaking ties by the higher node id."""
        left_sets = _to_shingle_array(left)
        right_sets = _to_shingle_array(right)
        overlaps = _intersection_sizes(left_sets, right_sets)
        left_sizes = left_sets.lengths[:, None]
        right_sizes = right_sets.lengths
        has_higher_id = left["node"].to_numpy()[:, None] > right["node"].to_numpy()
        is_similar = 100 * overlaps >= self.partitioning.percent * (
            left_sizes + right_sizes - overlaps
        )
        return is_similar & (
            (left_sizes > right_sizes) | ((left_sizes == right_sizes) & has_higher_id)
        )

    def median(self, a: Column, b: Column, c: Column) -> Column:
        return F.array_union(
            F.array_intersect(a, b), F.array_intersect(F.array_union(a, b), c)
        )

    def is_close(self, content: Column, centre: Column) -> Column:
        return _is_similar(content, centre, 100 + self.partitioning.percent)


class _ComponentsOnlyJoin(_JaccardJoin):
    """A variant of the join that finds the same components but does not produce valid link counts.

    A hot group's centre is one of its own sets. All sets linked to it are connected, so they need not be compared.
    """

    def median(self, a: Column, b: Column, c: Column) -> Column:
        return a

    def is_close(self, content: Column, centre: Column) -> Column:
        return _is_similar(content, centre, 2 * self.partitioning.percent)


def _is_similar(a: Column, b: Column, threshold_half_percents: int) -> Column:
    overlap = F.array_size(F.array_intersect(a, b)).cast("bigint")
    return 200 * overlap >= threshold_half_percents * (
        F.array_size(a) - overlap + F.array_size(b)
    )


def _hash_sets(sets: RaggedArray) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))], pa.binary()
    )


def _to_shingle_array(sets: pa.Table | pa.RecordBatch) -> RaggedArray:
    signed = RaggedArray.of_lists(sets["content"])
    return RaggedArray(signed.values.view(np.uint64), signed.offsets)


def _build_probes(priced: pa.Table, budgets: pa.Table) -> pa.Table:
    """Allocate units to a chunk of sets and return their probes. Segments not in `priced` keep all units at no cost."""
    priced = priced.sort_by([("node", "ascending"), ("segment", "ascending")])
    node, segment, signature, is_wide, is_subset, subsets, deletions, head = (
        priced[name].to_numpy()
        for name in (
            "node",
            "segment",
            "signature",
            "is_wide",
            "is_subset",
            "subsets",
            "deletions",
            "head",
        )
    )
    starts, lengths = find_runs(node, segment)
    first_costs = np.add.reduceat(np.where(is_subset, subsets - 1.0, 0.0), starts)
    second_costs = np.add.reduceat(np.where(is_subset, deletions, subsets), starts)
    # The whole-band entry adds one extra unit; an infinite cost ensures that it is removed first.
    first_costs[segment[starts] == WHOLE_BAND] = np.inf
    spare_units = (
        budgets["spare"].take(pc.index_in(node[starts], budgets["node"])).to_numpy() + 1
    )
    units = allocate_units(
        node[starts], first_costs, second_costs, is_wide[starts], spare_units
    ).repeat(lengths)

    subset_probes = np.flatnonzero(
        np.where(is_subset, (units >= 1) & (subsets > 1), (units == 2) & (subsets > 0))
    )
    deletion_probes = np.flatnonzero(is_subset & (units == 2) & (deletions > 0))
    probe_rows = np.concatenate([subset_probes, deletion_probes])
    probe_nodes, node_indices = np.unique(node[probe_rows], return_inverse=True)
    groups = probe_nodes.copy()
    np.minimum.at(groups, node_indices, head[probe_rows])
    is_subset_probe = np.arange(len(probe_rows)) < len(subset_probes)
    columns = [
        node[probe_rows],
        signature[probe_rows],
        is_subset_probe,
        groups[node_indices],
    ]
    return pa.table(columns, ["node", "signature", "is_subset", "group"])


def _build_candidate_groups(probes: DataFrame, postings: DataFrame) -> Lookup:
    """Return the members of each `group`: probing nodes as `left`, and nodes in the probed posting lists as `right`."""
    probe_lookup = Lookup.stored(probes.drop("node").distinct())
    candidates = lookup_join(
        postings, probe_lookup, ["signature", "is_subset"], "inner"
    )
    members = probes.select("group", "node", F.lit(True).alias("probes")).unionByName(
        candidates.select("group", "node", F.lit(False).alias("probes"))
    )
    side_flags = F.max("probes").alias("left"), (~F.min("probes")).alias("right")
    return Lookup.stored(members.groupBy("group", "node").agg(*side_flags))


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes as a blockwise product of incidence matrices over the shared shingles."""
    _, shingle_ids = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_ids, right_ids = np.split(shingle_ids, [len(left.values)])
    is_shared = (np.bincount(left_ids, minlength=len(shingle_ids)) > 0) & (
        np.bincount(right_ids, minlength=len(shingle_ids)) > 0
    )
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    shared_count = int(is_shared.sum())

    def build_incidence_matrix(
        sets: RaggedArray, ids: np.ndarray, start: int, end: int
    ) -> np.ndarray:
        in_block = (columns[ids] >= start) & (columns[ids] < end)
        matrix = np.zeros((len(sets), end - start), np.float32)
        matrix[sets.rows[in_block], columns[ids[in_block]] - start] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    block_size = max(1, _MAX_MATRIX_CELLS // max(len(left), len(right), 1))
    for start in range(0, shared_count, block_size):
        end = min(start + block_size, shared_count)
        sizes += (
            build_incidence_matrix(left, left_ids, start, end)
            @ build_incidence_matrix(right, right_ids, start, end).T
        ).astype(np.int64)
    return sizes
