"""Near duplicates among embeddings, through an inverted index with product-quantized residuals.

Every vector is filed in its nearest inverted list and gets a short code of its residual there. Only this code
travels to the other lists that it probes, where lookup tables give its distance to each vector filed. A pair stays
a candidate unless that distance, less the code's own error, is too large, so only the choice of lists can lose a
link. The few vectors with a candidate are then fetched whole and decided by their exact cosine. The number of lists
grows with the largest label, and that of the probes is calibrated to a recall.

A large crowd of near copies gets a list of its own, so that no boundary cuts it and its links can be counted at
once. Every vector that could link with one in that list probes it.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import RaggedArray, lengths_to_offsets, positions_in_runs
from orderloom.llm.linking import (
    collapse_exact_duplicates,
    find_links,
    with_components,
    map_tiles,
    prefilter_members,
)
from orderloom.llm.quantizers import (
    CoarseQuantizer,
    ProductQuantizer,
    asymmetric_distances,
    find_dense_centroids,
    squared_distances,
)
from orderloom.llm.tasks import bounded_sample, map_batches
from orderloom.operators.frames import materialize

log = logging.getLogger(__name__)

MIN_COSINE = 0.93

_MIN_LISTS = 8
_VECTORS_PER_BATCH = 1024
# A tile takes so many times more codes than whole vectors.
_CODES_PER_VECTOR = 64
# Covers the rounding of the single-precision tables.
_DISTANCE_TABLE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """How the index is built.

    It is fitted on at most `sample_size` different vectors. The largest label has about `list_size` vectors per
    list. A pair at exactly the threshold is found with the chance `recall`, and a closer one more surely. A task
    compares about `tile_size` vectors with as many others at a time.
    """

    sample_size: int = 8192
    list_size: int = 256
    recall: float = 0.995
    tile_size: int = 512
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link the rows with the same `label` whose `embedding`s have a cosine of at least `min_cosine`.

    Returns for each row its `vec_id`, `n_links`, the number of other rows found to link with it, `component_id`,
    the smallest id that can be reached by links, and `kept`, which is true for that id. Cosines are computed in
    double precision, no pair below the threshold links, and one exactly on it does.

    A row links with nothing if its id or label is null, or if its vector is null, empty or zero or has a null or
    non-finite component; it is kept. Vectors of different lengths never link. Repeated rows and equal vectors always
    link with each other. Other columns are ignored. An empty table gives an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    digest = F.struct(
        F.xxhash64("label", "content").alias("low"),
        F.xxhash64("content", "label").alias("high"),
    )
    rows = _select_vector_columns(vectors).withColumn(
        "digest", F.when(_is_valid_vector(), digest)
    )
    classes = collapse_exact_duplicates(rows, "vec_id", "label", "content")
    index = _IvfPqIndex.fit(classes, min_cosine, settings)

    scoped = classes.select(
        "node", "first_id", "copies", _blocking_key().alias("scope"), "content"
    )
    schema = f"{scoped.schema.toDDL()}, lists array<long>, cell long, code binary, error float"
    filed = materialize(map_batches(scoped, index.file, schema))
    is_own = F.col("probe") == 0
    probes = filed.select("*", F.posexplode("lists").alias("probe", "list")).select(
        F.struct("scope", "list").alias("group"),
        *("node", "cell", "code", "error"),
        F.lit(True).alias("left"),
        is_own.alias("right"),
        F.lit(1).alias("weight"),
        F.when(is_own, F.col("content")).alias("content"),
    )
    candidates = prefilter_members(
        probes,
        index.candidates,
        _CODES_PER_VECTOR * settings.tile_size,
        settings.tile_size,
    )
    links = find_links(filed.drop("scope"), candidates, index, settings.tile_size)

    labelled = with_components(
        rows.select("vec_id", "digest"), "vec_id", classes, links
    )
    kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return labelled.select("vec_id", "n_links", "component_id", kept.alias("kept"))


def measure_recall(
    vectors: DataFrame,
    found: DataFrame,
    min_cosine: float = MIN_COSINE,
    every: int = 100,
) -> DataFrame:
    """Compare a result of `near_duplicate_vectors` with brute force, for the ids that are divisible by `every`.

    These queries meet all rows of their label, in tiles. Returns one row of `true_links`, `found_links` and `recall`.
    """
    is_query = F.col("vec_id") % every == 0
    roles = {
        "group": _blocking_key(),
        "node": F.col("vec_id"),
        "left": is_query,
        "right": F.lit(True),
        "weight": F.lit(1),
    }
    members = (
        _select_vector_columns(vectors)
        .where(_is_valid_vector())
        .withColumns(roles)
        .drop("label")
    )
    true = map_tiles(
        members,
        IndexSettings.tile_size,
        partial(_count_exact_links, min_cosine),
        "true_links long",
    )
    both = true.unionByName(
        found.where(is_query).select(F.col("n_links").alias("found_links")), True
    )
    totals = both.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in both.columns)
    )
    return totals.withColumn(
        "recall", F.coalesce(F.try_divide("found_links", "true_links"), F.lit(1.0))
    )


def _select_vector_columns(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("vec_id").cast("bigint"), "label", F.col("embedding").alias("content")
    )


def _is_valid_vector() -> Column:
    # NaN sorts above infinity.
    lowest = F.array_min("content")
    highest = F.array_max("content")
    complete = F.array_size(F.array_compact("content")) == F.array_size("content")
    usable = (
        complete
        & (lowest > -math.inf)
        & (highest < math.inf)
        & ((lowest != 0) | (highest != 0))
    )
    return usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()


def _blocking_key() -> Column:
    """What two vectors must share to be compared."""
    return F.concat_ws(":", F.array_size("content"), F.col("label").cast("string"))


@dataclass(frozen=True)
class _IvfPqIndex:
    """The fitted quantizers, with the functions that tasks run on them."""

    coarse: CoarseQuantizer
    product: ProductQuantizer
    crowds: np.ndarray
    dimensions: int
    probes: int
    min_cosine: float

    @classmethod
    def fit(
        cls, classes: DataFrame, min_cosine: float, settings: IndexSettings
    ) -> Self:
        total, largest = (
            classes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
        )
        if total:
            # Drawing for twice the size leaves the limit to cut the sample, which is then never empty.
            drawn = (
                bounded_sample(classes, "digest", settings.sample_size, total // 2)
                .select("content")
                .toArrow()
            )
            vectors = RaggedArray.of_lists(drawn["content"])
            sample = _to_unit_vectors(vectors, int(np.median(vectors.lengths))).astype(
                np.float32
            )
        else:
            sample = np.ones((1, 1), np.float32)

        random = np.random.default_rng(settings.seed)
        coarse = CoarseQuantizer.fit(
            sample, max(_MIN_LISTS, (largest or 0) // settings.list_size), random
        )
        probes = coarse.sufficient_probes(sample, min_cosine, settings.recall, random)
        log.info("The embedding index probes %d of %d lists", probes, coarse.list_count)
        product = ProductQuantizer.fit(coarse.nearest(sample, 1)[1], random)
        return cls(
            coarse,
            product,
            find_dense_centroids(sample, min_cosine),
            sample.shape[1],
            probes,
            min_cosine,
        )

    def file(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the `lists` that each vector probes, its own first, and its `cell` and `code` with their `error`."""
        for batch in batches:
            for some in _iter_batches(batch):
                points = self._points(some)
                cells, residuals = self.coarse.nearest(points, self.probes)
                codes = self.product.encode(residuals)
                added = {
                    "lists": self._lists(points, cells).to_lists(),
                    "cell": cells[:, 0],
                    "code": pa.array(map(bytes, codes), pa.binary()),
                    "error": np.linalg.norm(
                        residuals - self.product.decode(codes), axis=1
                    ),
                }
                yield pa.record_batch(
                    dict(zip(some.column_names, some.columns)) | added
                )

    def candidates(self, probing: pa.Table, filed: pa.Table) -> np.ndarray:
        """Which of the codes that probe a list may link with which of the vectors filed in it."""
        points, near = self._points(filed), []
        for some in _iter_batches(probing):
            codes = np.frombuffer(b"".join(some["code"].to_numpy()), np.uint8).reshape(
                len(some), -1
            )
            distances = asymmetric_distances(
                self.coarse, self.product, some["cell"].to_numpy(), codes, points
            )
            reach = (
                math.sqrt(2 - 2 * self.min_cosine) + some["error"].to_numpy()[:, None]
            )
            is_other = some["node"].to_numpy()[:, None] != filed["node"].to_numpy()
            near.append(is_other & (distances <= reach**2 + _DISTANCE_TABLE_TOLERANCE))
        return np.vstack(near)

    def match(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """The `candidates` whose exact cosine is high enough."""
        linked = self.candidates(left, right)
        # Two vectors that probe each other's lists meet twice, and only the lower node counts.
        left_lists = RaggedArray.of_lists(left["lists"])
        right_lists = RaggedArray.of_lists(right["lists"])
        own_lists, of_left = np.unique(
            left_lists.values[left_lists.offsets[:-1]], return_inverse=True
        )
        meet_twice = np.array(
            [right_lists.count(right_lists.values == own) > 0 for own in own_lists]
        )[of_left]
        linked &= ~meet_twice | (
            left["node"].to_numpy()[:, None] < right["node"].to_numpy()
        )

        rows = np.flatnonzero(linked.any(1))
        columns = np.flatnonzero(linked.any(0))
        linked[np.ix_(rows, columns)] &= (
            _cosine_similarities(left.take(rows), right.take(columns))
            >= self.min_cosine
        )
        return linked

    def median(self, a: Column, b: Column, c: Column) -> Column:
        a, b, c = map(_l2_normalize, (a, b, c))
        lower = F.zip_with(a, b, lambda x, y: F.least(x, y))
        upper = F.zip_with(a, b, lambda x, y: F.greatest(x, y))
        return F.zip_with(
            lower,
            F.zip_with(upper, c, lambda x, y: F.least(x, y)),
            lambda x, y: F.greatest(x, y),
        )

    def is_close(self, content: Column, centre: Column) -> Column:
        """Whether the two lie within half the linking angle, with room for rounding."""
        cosine = _dot(_l2_normalize(content), _l2_normalize(centre))
        return cosine.between(math.sqrt((1 + self.min_cosine) / 2) + 1e-9, 1 + 1e-9)

    def _lists(self, points: np.ndarray, cells: np.ndarray) -> RaggedArray:
        """A point in a crowd has the crowds within reach, nearest first. Any other has its cells before those.

        Crowds have negative numbers.
        """
        radius = math.sqrt(2 - 2 * self.min_cosine) / 2
        distances = squared_distances(points, self.crowds)
        nearest_first = np.argsort(distances, 1)
        within_reach = (
            np.sort(distances, 1) <= (3 * radius) ** 2 + _DISTANCE_TABLE_TOLERANCE
        )
        outside = (distances > radius**2).all(1, keepdims=True)
        probed = np.hstack([np.broadcast_to(outside, cells.shape), within_reach])
        return RaggedArray(
            np.hstack([cells, ~nearest_first])[probed],
            lengths_to_offsets(probed.sum(1)),
        )

    def _points(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return _to_unit_vectors(
            RaggedArray.of_lists(rows["content"]), self.dimensions
        ).astype(np.float32)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda total, x: total + x,
    )


def _l2_normalize(vector: Column) -> Column:
    length = F.aggregate(vector, F.lit(0.0), lambda so_far, x: F.hypot(so_far, x))
    return F.zip_with(
        vector,
        F.array_repeat(length, F.array_size(vector)),
        lambda x, norm: F.try_divide(x, norm),
    )


def _iter_batches(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    return (
        rows.slice(start, _VECTORS_PER_BATCH)
        for start in range(0, len(rows), _VECTORS_PER_BATCH)
    )


def _rescale_vectors(vectors: RaggedArray) -> np.ndarray:
    """The components in double precision, each vector scaled by a power of two so that no square overflows."""
    values = vectors.values.astype(np.float64)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), vectors.offsets[:-1]))[1]
    return np.ldexp(values, -exponents.repeat(vectors.lengths))


def _to_unit_vectors(vectors: RaggedArray, dimensions: int) -> np.ndarray:
    """The vectors at length 1, then padded or cut to `dimensions`, which moves no two of them further apart."""
    values = _rescale_vectors(vectors)
    values /= np.sqrt(np.add.reduceat(values**2, vectors.offsets[:-1])).repeat(
        vectors.lengths
    )
    places = positions_in_runs(vectors.lengths)
    inside = places < dimensions
    points = np.zeros((len(vectors), dimensions))
    points[vectors.rows[inside], places[inside]] = values[inside]
    return points


def _cosine_similarities(left: pa.Table, right: pa.Table) -> np.ndarray:
    """The exact cosines between two tables of equally long vectors."""
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)))
    a, b = (
        _rescale_vectors(RaggedArray.of_lists(side["content"])).reshape(len(side), -1)
        for side in (left, right)
    )
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def _count_exact_links(min_cosine: float, tile: pa.Table) -> pa.Table:
    queries = tile.filter(tile["left"])
    others = tile.filter(tile["right"])
    different = queries["node"].to_numpy()[:, None] != others["node"].to_numpy()
    return pa.table(
        {
            "true_links": [
                int(
                    (
                        different
                        & (_cosine_similarities(queries, others) >= min_cosine)
                    ).sum()
                )
            ]
        }
    )
