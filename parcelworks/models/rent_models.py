"""Rent models: hedonic regression, rent-band classification and market segmentation."""

import datetime as dt
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions import (
    positive_finite_or_null,
    is_finite,
    is_positive_finite,
    parse_date,
    tidy,
)
from parcelworks.operators.regression import fit_within_groups
from parcelworks.rentals.cleaning import prepare_market_listings
from parcelworks.workspace import materialize, new_scratch_path, stored

RENT_BANDS = ("Low", "Medium", "High")
# Target encoding smoothing: the listing count at which a location's mean is shrunk by half.
LOCATION_PRIOR = 1.0
# Columns that the classifier treats as categorical.
_CATEGORICAL_FEATURES = ("beds", "baths", "type", "furnishing", "city")

RENT_BAND_CUTOFF = dt.date(2025, 1, 1)


# Deterministic k-means.
#
# Spark's built-in k-means uses a single initialisation that depends on the input partitioning.
# This implementation performs multiple runs at once, sharing each pass over the data. Their
# k-means++ seeds are sampled using hashes of the points, so they are independent of partitioning.


def nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return the zero-based index of the centroid nearest to each row."""
    candidates = []
    for index, centroid in enumerate(centroids.tolist()):
        sq_dist = sum(
            F.pow(F.col(name) - coord, 2) for name, coord in zip(feature_cols, centroid)
        )
        candidates.append(F.struct(sq_dist.alias("gap"), F.lit(index).alias("centre")))
    return F.array_min(F.array(*candidates))["centre"]


def _evaluate_centroids(
    points: DataFrame, active_runs: dict[int, tuple], random_draws: Column
) -> list[Row]:
    """Compute cluster statistics for each run. Uninitialised centroids are at infinite distance.

    ``sums`` holds the cost, the weight reassigned since the previous centroids, and each centroid's
    weighted coordinate sums and total weight. ``drawn`` holds the sampling key followed by the
    coordinates of a point sampled with probability proportional to its weighted squared distance.
    """

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            coords, draws = (
                batch[c].flatten().to_numpy().reshape(len(batch), -1)
                for c in ("at", "lots")
            )
            weights = batch["weight"].to_numpy()
            weighted_coords = weights[:, None] * np.column_stack(
                [coords, np.ones(len(coords))]
            )
            for run_id, state in active_runs.items():
                sq_dists, prev_sq_dists = (
                    ((coords[:, None] - centroids) ** 2).sum(axis=2)
                    for centroids in state
                )
                labels = sq_dists.argmin(axis=1)
                costs = weights * np.nan_to_num(sq_dists.min(axis=1), posinf=1)
                totals = (
                    labels == np.arange(sq_dists.shape[1])[:, None]
                ) @ weighted_coords
                sums = np.append(
                    [costs.sum(), weights @ (labels != prev_sq_dists.argmin(axis=1))],
                    totals,
                )
                keys = np.divide(
                    draws[:, run_id],
                    costs,
                    out=np.full(len(coords), np.inf),
                    where=costs > 0,
                )
                sample = np.append(keys.min(), coords[keys.argmin()])
                yield pa.record_batch(
                    {"start": [run_id], "sums": [sums], "drawn": [sample]}
                )

    k, num_features = next(iter(active_runs.values()))[0].shape
    sum_exprs = [F.sum(F.col("sums")[i]) for i in range(2 + k * (num_features + 1))]
    return (
        points.withColumn("lots", random_draws)
        .mapInArrow(
            compute_batch_stats, "start long, sums array<double>, drawn array<double>"
        )
        .groupBy("start")
        .agg(F.array(*sum_exprs), F.min("drawn"))
        .collect()
    )


def _exponential_draws(num_runs: int, iteration: int, seed: int) -> Column:
    """Hash each point to one exponentially distributed value per run, varying by iteration."""

    def draw_exponential(run_id: Column) -> Column:
        hashed = F.xxhash64("at", run_id, F.lit(iteration), F.lit(seed))
        return -F.ln((F.shiftrightunsigned(hashed, 12) + 0.5) / 2**52)

    return F.transform(F.sequence(F.lit(1), F.lit(num_runs)), draw_exponential)


def k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    k: int,
    *,
    num_runs: int = 12,
    tolerance: float = 0.005,
    max_passes: int = 1_000,
    seed: int = 42,
) -> np.ndarray:
    """Fit ``k`` centroids to distinct weighted points, or one per point if there are fewer.

    Empty clusters are reseeded, so every centroid has at least one point. A run converges once a
    centroid update reassigns at most a ``tolerance`` fraction of the total weight. Returns the
    centroids of the lowest-cost run, or raises ``RuntimeError`` if any run has not converged after
    ``max_passes``. ``points`` is scanned on every pass.
    """
    coords = F.array(*feature_cols).cast("array<double>").alias("at")
    points = points.select(coords, F.col(weight_col).cast("double").alias("weight"))
    if points.isEmpty():
        return np.zeros((1, len(feature_cols)))
    uninitialised = np.full((k, len(feature_cols)), np.inf)
    active_runs = dict.fromkeys(range(num_runs), (uninitialised, uninitialised))
    converged_runs = []
    for iteration in range(max_passes):
        draws = _exponential_draws(num_runs, iteration, seed)
        for run_id, (cost, reassigned, *totals), (key, *sample) in _evaluate_centroids(
            points, active_runs, draws
        ):
            (centroids, previous), totals = active_runs.pop(run_id), np.reshape(
                totals, (k, -1)
            )
            has_points = np.isfinite(centroids[:, 0]) & (totals[:, -1] > 0)
            # Round to nine decimals to remove floating-point noise from Spark's summation order.
            mean_cost = round(cost / totals[:, -1].sum(), 9)
            if key == np.inf:
                converged_runs.append((mean_cost, run_id, centroids[has_points]))
            elif not has_points.all():
                seed_mask = (np.arange(k) == has_points.argmin())[:, None]
                active_runs[run_id] = (
                    np.where(seed_mask, sample, centroids),
                    uninitialised,
                )
            elif (
                previous is not uninitialised
                and reassigned <= tolerance * totals[:, -1].sum()
            ):
                converged_runs.append((mean_cost, run_id, centroids))
            else:
                active_runs[run_id] = (totals[:, :-1] / totals[:, -1:]).round(
                    9
                ), centroids
        if not active_runs:
            return min(converged_runs)[2]
    raise RuntimeError(f"k-means has not settled after {max_passes} passes")


# Hedonic regression, rent-band classification and market segmentation.


def fit_hedonic_rent_regression(listings: DataFrame) -> DataFrame:
    """Regress the log rent of cleaned listings on size, rooms and furnishing within locations."""
    terms = {
        "log_sqft": F.log("area_in_sqft"),
        "beds": F.col("beds"),
        "baths": F.col("baths"),
        "furnished": F.col("furnishing").eqNullSafe("Furnished"),
    }
    feature_array = F.array(*(term.cast("double") for term in terms.values()))
    train_df = materialize(
        listings.filter(is_finite("rent") & is_positive_finite("area_in_sqft"))
        .dropna(subset=["beds", "baths", "location"])
        .select("location", "rent", feature_array.alias("values"))
    )
    feature_map = F.map_from_arrays(F.lit(list(range(len(terms)))), "values")
    fit = fit_within_groups(
        train_df, "location", feature_map, len(terms), F.log("rent")
    )
    coefficients = F.map_from_arrays(
        F.lit(list(terms)), F.lit(fit.coefficients.tolist())
    )
    return listings.sparkSession.range(1, numPartitions=1).select(
        F.explode(coefficients).alias("term", "coefficient"),
        F.lit(int(fit.weight)).cast("long").alias("listings"),
    )


def _prepare_labelled_listings(listings: DataFrame, cutoff: dt.date) -> DataFrame:
    """Extract labels and features, excluding rent; ``is_example`` flags the training rows."""
    category = tidy("rent_category")
    labelled_df = listings.select(
        "row_id",
        F.when(category.isin(*RENT_BANDS), category).alias("label"),
        parse_date("posted_date").alias("posted"),
        F.log(positive_finite_or_null("area_in_sqft")).alias("log_size"),
        *(
            tidy(F.col(name).cast("string")).alias(name)
            for name in ("location", *_CATEGORICAL_FEATURES)
        ),
    )
    is_train = F.col("label").isNotNull() & (F.col("posted") < cutoff).eqNullSafe(True)
    band_index = F.array_position(F.lit(list(RENT_BANDS)), F.col("label")) - 1.0
    return labelled_df.withColumns({"is_example": is_train, "band": band_index})


def _with_size_and_location_features(labelled_df: DataFrame) -> DataFrame:
    """Add the centred log ``size`` and a size-adjusted location target encoding, ``standing``."""
    train_df = labelled_df.filter(F.col("is_example"))
    slope_expr = F.try_divide(F.covar_pop("band", "log_size"), F.var_pop("log_size"))
    mean_band, mean_log_size, slope = train_df.agg(
        F.avg("band"), F.avg("log_size"), slope_expr
    ).first()
    centred_size = F.coalesce(F.col("log_size") - mean_log_size, F.lit(0.0))
    residual_sum = F.sum(F.col("band") - mean_band - (slope or 0) * centred_size)
    encoding = F.round(residual_sum / (F.count("*") + LOCATION_PRIOR), 6).alias(
        "standing"
    )
    encodings_df = train_df.groupBy("location").agg(encoding)
    return labelled_df.withColumn("size", centred_size).join(
        stored(encodings_df), "location", "left"
    )


def fit_band_model(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of ``band`` on features ``x``; the L2 penalty ensures convergence."""
    regression = LogisticRegression(
        featuresCol="x",
        labelCol="band",
        family="multinomial",
        regParam=1e-3,
        maxIter=2**31 - 1,
    )
    return regression.fit(train_df)


def classify_rent_bands(listings: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on the portal's bands for raw listings posted before ``cutoff``; predict all others.

    The model is a multinomial logistic regression on property attributes only, excluding rent.
    Location is too high-cardinality to one-hot encode, so it is target-encoded as ``standing``.
    """
    labelled_df = materialize(_prepare_labelled_listings(listings, cutoff))
    if labelled_df.filter(F.col("is_example")).isEmpty():
        return labelled_df.limit(0).select(
            "row_id", "label", F.col("label").alias("predicted_category")
        )
    hasher = FeatureHasher(
        inputCols=["size", "standing", *_CATEGORICAL_FEATURES],
        outputCol="x",
        numFeatures=1024,
    )
    features_df = hasher.transform(_with_size_and_location_features(labelled_df))
    # Reload to drop the training summary, which would serialise the SparkSession into every task.
    model_path = new_scratch_path(listings.sparkSession, "rent-band-model")
    fit_band_model(features_df.filter(F.col("is_example"))).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(features_df.filter(~F.col("is_example")))
    predicted_band = F.get(F.lit(list(RENT_BANDS)), F.col("prediction").cast("int"))
    return predictions.select(
        "row_id", "label", predicted_band.alias("predicted_category")
    )


def cluster_market_segments(listings: DataFrame, num_segments: int = 6) -> DataFrame:
    """Cluster cleaned listings by standardised log rent, log size and bedrooms, cheapest first."""
    input_cols = ["rent", "area_in_sqft", "beds"]
    is_valid = (
        is_finite("rent")
        & is_positive_finite("area_in_sqft")
        & F.col("beds").isNotNull()
    )
    valid_df = materialize(listings.filter(is_valid).select("row_id", *input_cols))
    features = {
        "z_rent": F.log("rent"),
        "z_size": F.log("area_in_sqft"),
        "z_beds": F.col("beds"),
    }
    moments = valid_df.agg(
        *(
            F.array(F.round(F.avg(x), 9), F.round(F.stddev_pop(x), 9))
            for x in features.values()
        )
    ).first()
    scaled_features = {
        name: (x - mean) / stddev if stddev else F.lit(0.0)
        for (name, x), (mean, stddev) in zip(features.items(), moments)
    }
    points = materialize(
        valid_df.groupBy(*input_cols).count().withColumns(scaled_features)
    )
    cluster = nearest_centroid(
        list(features), k_means(points, list(features), "count", num_segments)
    )
    mean_rents = points.groupBy(cluster).agg(
        F.sum(F.col("rent") * F.col("count")) / F.sum("count")
    )
    clusters_by_rent = [
        index for index, _ in sorted(mean_rents.collect(), key=lambda r: r[::-1])
    ]
    segment = F.array_position(
        F.lit(clusters_by_rent).cast("array<int>"), cluster
    ).cast("int")
    return valid_df.withColumns(scaled_features).select(
        "row_id", segment.alias("segment")
    )


# Job entry points that read their input tables from a data directory.


def run_hedonic_rent_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of size, room counts and furnishing on rent, controlling for location."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return fit_hedonic_rent_regression(prepare_market_listings(listings))


def run_rent_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rent band of unlabelled listings and of those posted from 2025 onwards."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return classify_rent_bands(listings, RENT_BAND_CUTOFF)


def run_rental_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cleaned listings into six market segments by rent, size and bedrooms."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return cluster_market_segments(prepare_market_listings(listings))
