"""Pigeonhole filter for the Jaccard join: segment partitioning, signature generation and probe selection.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (VLDB 2015).
Two similar sets differ in at most `d` shingles. Partition the shingle universe into segments, and allocate `d + 1`
*units* across the larger set's segments, at most two each. At least one segment then has fewer differing shingles
than units: either the two sets match exactly on that segment, or it has two units and they match after one deletion.

Here a segment never gets more units than it has shingles, so the empty subset, which most sets share, is never indexed.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from orderloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    positions_in_runs,
    find_runs,
    splitmix64,
)

# Sentinel ID for a fallback segment that matches every set in a band. A set probes it only if its own segments
# lack capacity for enough units, which happens only when nearly all of its shingles hash to a few segments.
WHOLE_BAND = -1


class Segments(NamedTuple):
    """The non-empty segments of a batch of sets. A set has one *placement* per band in which it could have a match."""

    # Per placement: the set index, the band, and that band's offset above the set's own band.
    sets: np.ndarray
    bands: np.ndarray
    steps: np.ndarray
    # Segment sizes per placement, with the segments' signatures and shingles in the same order.
    sizes: RaggedArray
    signatures: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class SegmentPartitioner:
    """A set partitioner for a similarity threshold of `percent`. Band `b` holds sets whose size has bit length `b`.

    Each pair is matched in the band of its larger set.
    """

    percent: int

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def segment(self, sets: RaggedArray) -> Segments:
        """Partition sets of 64-bit hashes, sorted in ascending order, into segments by their leading bits."""
        own_bands = _band_for_size(sets.lengths)
        max_bands = _band_for_size(self._largest_partner(sets.lengths))
        n_bands = np.where(sets.lengths > 0, max_bands - own_bands + 1, 0)
        band_offsets, set_ids = np.nonzero(
            np.arange(n_bands.max(initial=0))[:, None] < n_bands
        )
        bands = own_bands[set_ids] + band_offsets
        shingles = sets.take(set_ids)

        # Use 25% more segments than the band's largest sets need, so that high-frequency segments can be skipped.
        n_segments = (
            self.max_distance(_max_size_in_band(bands), _max_size_in_band(bands))
            * 5
            // 4
            + 8
        )
        segment_ids = (
            (shingles.values >> 32)
            * np.repeat(n_segments.astype(np.uint64), shingles.lengths)
        ) >> 32
        starts, lengths = find_runs(shingles.rows, segment_ids)
        sizes = RaggedArray(lengths, np.searchsorted(starts, shingles.offsets))
        # Signatures are additive, so a shingle can be deleted by subtracting its hash.
        signatures = np.add.reduceat(shingles.values, starts) + np.repeat(
            splitmix64(bands), sizes.lengths
        )
        return Segments(
            set_ids, bands, band_offsets, sizes, signatures, shingles.values
        )

    def margins(self, sets: RaggedArray) -> RaggedArray:
        """Return, per set and band offset, how many segments can be shared while the rest still rule out any match."""
        segments = self.segment(sets)
        size = sets.lengths[segments.sets]
        required_units = (
            self.max_distance(
                size,
                np.minimum(
                    self._largest_partner(size), _max_size_in_band(segments.bands)
                ),
            )
            + 1
        )
        margins = (segments.sizes.lengths - required_units)[
            np.argsort(segments.sets, kind="stable")
        ]
        return RaggedArray(
            margins, lengths_to_offsets(np.bincount(segments.sets, minlength=len(sets)))
        )

    def spare_units(self, sets: RaggedArray) -> np.ndarray:
        """Return each set's unit capacity in its own band minus the units it requires. Sets must be non-empty."""
        sizes = self.segment(sets).sizes
        capacity = (sizes.lengths + sizes.count(sizes.values > 1))[: len(sets)]
        return capacity - self.max_distance(sets.lengths, sets.lengths) - 1

    def index_entries(self, sets: RaggedArray) -> dict[str, np.ndarray]:
        """Build signature entries for each segment's subset and one-deletion neighbourhood, and for `WHOLE_BAND`."""
        segments = self.segment(sets)
        sizes = segments.sizes
        all_placement_ids = np.arange(len(segments.sets))
        placement_ids = sizes.rows
        segment_ids = positions_in_runs(sizes.lengths)
        is_wide = sizes.values > 1
        shingle_to_segment = np.repeat(np.arange(len(sizes.values)), sizes.values)
        deleted_shingles = segments.shingles[is_wide[shingle_to_segment]]
        parents = shingle_to_segment[is_wide[shingle_to_segment]]

        subsets = segments.signatures, placement_ids, segment_ids, is_wide, True
        neighbours = (
            segments.signatures[parents] - deleted_shingles,
            placement_ids[parents],
            segment_ids[parents],
            True,
            False,
        )
        whole_bands = (
            splitmix64(segments.bands),
            all_placement_ids,
            WHOLE_BAND,
            False,
            True,
        )
        entry_groups = (
            np.broadcast_arrays(*group) for group in (subsets, neighbours, whole_bands)
        )
        signatures, placement_ids, segment_ids, is_wide, is_subset = map(
            np.concatenate, zip(*entry_groups)
        )
        return {
            "signature": signatures,
            "set": segments.sets[placement_ids],
            "segment": segment_ids,
            "is_wide": is_wide,
            "is_subset": is_subset,
            "is_own": segments.steps[placement_ids] == 0,
        }

    def _largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent


def _band_for_size(size: np.ndarray) -> np.ndarray:
    return np.frexp(size)[1].astype(np.int64)


def _max_size_in_band(band: np.ndarray) -> np.ndarray:
    return (1 << band) - 1


def allocate_units(
    set_ids: np.ndarray,
    first_costs: np.ndarray,
    second_costs: np.ndarray,
    is_wide: np.ndarray,
    spare_units: np.ndarray,
) -> np.ndarray:
    """Return the units per segment after dropping each set's `spare_units` costliest. Only wide segments can have two.

    A second unit requires the first, so when the second is cheaper both are assigned their mean cost.
    """
    mean_costs = np.where(is_wide, (first_costs + second_costs) / 2, first_costs)
    # List second units first so that they are dropped first on ties.
    segments = np.concatenate([np.flatnonzero(is_wide), np.arange(len(set_ids))])
    unit_costs = np.concatenate(
        [
            np.maximum(second_costs, mean_costs)[is_wide],
            np.minimum(first_costs, mean_costs),
        ]
    )
    sorted_segments = segments[np.lexsort((segments, -unit_costs, set_ids[segments]))]
    is_allocated = (
        positions_in_runs(find_runs(set_ids[sorted_segments])[1])
        >= spare_units[sorted_segments]
    )
    return np.bincount(sorted_segments[is_allocated], minlength=len(set_ids))
