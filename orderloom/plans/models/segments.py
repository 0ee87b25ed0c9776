"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import NotConvergedError
from orderloom.operators.frames import materialize_observed
from orderloom.plans.value.rfm import rfm_report_columns

FEATURE_COLUMNS = ["recency_days", "frequency", "monetary_usd"]

_MAX_FIT_ATTEMPTS = 8
_MAX_PASSES = 1000

Point = list[float]


def segment(buyers: DataFrame, num_segments: int) -> DataFrame:
    """Assign a `segment` to each row from `compute_rfm_metrics`, numbered by ascending monetary value.

    The three RFM metrics are log-transformed and standardized. Every segment is non-empty, provided
    there are enough distinct points.
    """
    log_features = {name: F.log1p(name) for name in FEATURE_COLUMNS}
    buyers, feature_stats = materialize_observed(
        buyers.select(*rfm_report_columns()),
        **{f"{name}_mean": F.avg(feature) for name, feature in log_features.items()},
        **{
            f"{name}_deviation": F.stddev_pop(feature)
            for name, feature in log_features.items()
        },
    )
    scaled_features = [
        (
            (feature - (feature_stats[f"{name}_mean"] or 0.0))
            / (feature_stats[f"{name}_deviation"] or 1.0)
        ).alias(name)
        for name, feature in log_features.items()
    ]
    points, metrics = materialize_observed(
        buyers.groupBy(*scaled_features).count(), different=F.count("*")
    )
    if metrics["different"] <= num_segments:
        centroids = [list(row) for row in points.select(*FEATURE_COLUMNS).collect()]
    else:
        centroids = _fit_centroids(points, num_segments)
    centroids.sort(key=lambda centroid: centroid[::-1])
    return buyers.withColumn("segment", _nearest_centroid(scaled_features, centroids))


def _fit_centroids(points: DataFrame, num_segments: int) -> list[Point]:
    """Fit k-means on count-weighted points, retrying with a new initialization in the rare case of an empty cluster."""
    vectors = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(points)
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            seed=attempt,
            initSteps=2 + attempt,
            tol=0.005,
        )
        model = kmeans.setMaxIter(_MAX_PASSES).fit(vectors)
        if model.summary.numIter >= _MAX_PASSES:
            raise NotConvergedError(
                f"k-means had not settled after {_MAX_PASSES} passes"
            )
        if len(model.clusterCenters()) == num_segments and all(
            model.summary.clusterSizes
        ):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise NotConvergedError(
        f"k-means found no {num_segments} separate segments in {_MAX_FIT_ATTEMPTS} attempts"
    )


def _nearest_centroid(features: list[Column], centroids: list[Point]) -> Column:
    """Return the zero-based index of the centroid nearest to the feature vector."""
    distances = F.array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid, strict=True))
            for centroid in centroids
        )
    )
    distances = distances.cast("array<double>")
    return F.array_position(distances, F.array_min(distances)) - 1
