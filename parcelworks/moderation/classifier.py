"""Classify listings as bait or mistyped, using moderator reviews as training labels.

A listing's label is its latest valid review verdict. Two logistic regressions are trained on the
labelled listings: one predicts whether a listing is mistyped, the other whether it is bait given
that it is not mistyped. Features are linear ramps over the metrics from ``evidence``, so each
metric gets its own piecewise-linear response.
"""

import datetime as dt
import logging
import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.moderation.evidence import (
    with_shuffle_hash_hint,
    build_listing_evidence,
)
from parcelworks.moderation.reviews import (
    GENUINE,
    OFFENCES,
    VERDICTS,
    get_latest_verdicts,
)
from parcelworks.operators.frames import create_small_dataframe
from parcelworks.operators.ordering import with_group_positions
from parcelworks.sources.outputs import replace_csv, replace_table
from parcelworks.workspace import run_concurrently, new_scratch_path, stored

logger = logging.getLogger(__name__)

REVIEW_CUTOFF = dt.datetime(2025, 1, 1)
RATINGS_TABLE = "listing_ratings"
QUALITY_REPORT = "rating_quality"

_DISCOUNT_STEPS = (-0.2, -0.05, 0.0, 0.05, 0.1, 0.15, 0.25, 0.5)
_QUALITY = "kind string, auc double, listings bigint, genuine_listings bigint"


def _linear_ramp(value: Column, low: float, high: float) -> Column:
    """Scale linearly from 0 at ``low`` to 1 at ``high``, clipped to [0, 1]. Null maps to 0."""
    return F.least(
        F.greatest((value.cast("double") - low) / (high - low), F.lit(0.0)), F.lit(1.0)
    )


def _feature_columns() -> dict[str, Column]:
    discounts = {
        f"discount from {low}": _linear_ramp(F.col("discount"), low, high)
        for low, high in pairwise(_DISCOUNT_STEPS)
    }
    flags = [
        "impossible_rent",
        "impossible_size",
        "off_map",
        *(f"{v}_twins" for v in VERDICTS),
    ]
    return {
        "base": F.lit(1.0),
        **discounts,
        "no fair rent": _linear_ramp(F.isnull("discount"), 0, 1),
        "posted again": _linear_ramp(F.col("advert_postings"), 1, 2),
        "posted often": _linear_ramp(F.col("advert_postings"), 2, 5),
        "home posted often": _linear_ramp(F.col("home_postings"), 1, 10),
        "odd rent": _linear_ramp(F.abs("rent_gap"), math.log(2), math.log(4)),
        "odd size": _linear_ramp(F.abs("size_gap"), math.log(2), math.log(4)),
        "stated rate differs": _linear_ramp(F.abs("stated_rate_gap"), 0.005, 0.02),
        "stated rate far off": _linear_ramp(F.abs("stated_rate_gap"), 0.02, 1),
        "no bath": _linear_ramp(F.col("baths"), 1, 0),
        "odd baths": _linear_ramp(F.abs("bath_gap"), 1, 4),
        "far away": _linear_ramp(F.col("distance_m"), 5_000, 20_000),
        **{name.replace("_", " "): _linear_ramp(F.col(name), 0, 1) for name in flags},
    }


def with_known_verdicts(evidence: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each listing's ``verdict`` and per-verdict counts over its advert's other postings."""
    verdicts = get_latest_verdicts(reviews).select("row_id", "verdict")
    joined = stored(evidence.join(with_shuffle_hash_hint(verdicts), "row_id", "left"))
    matches = {name: F.col("verdict").eqNullSafe(name) for name in VERDICTS}
    by_advert = joined.dropna(subset="verdict").groupBy("advert")
    totals = by_advert.agg(
        *(F.count_if(matches[name]).alias(f"{name}_twins") for name in VERDICTS)
    )
    leave_one_out = {
        f"{name}_twins": F.col(f"{name}_twins") - matches[name].cast("int")
        for name in VERDICTS
    }
    return joined.join(
        with_shuffle_hash_hint(stored(totals)), "advert", "left"
    ).withColumns(leave_one_out)


def _fit_logistic_regression(examples: DataFrame, verdict: str) -> dict[str, float]:
    """Fit the log odds of a verdict by Newton's method, with one pass over the data per iteration.

    Each feature gets a one-hot pseudo-observation with label 0.5 (Greenland and Mansournia, 2015).
    This prior keeps coefficients finite for rare features and for verdicts that never occur.
    """
    features = _feature_columns()
    indices = F.sequence(F.lit(0), F.lit(len(features) - 1))
    one_hot = F.transform(indices, lambda index: (index == F.col("id")).cast("double"))
    pseudo_rows = examples.sparkSession.range(len(features), numPartitions=1).select(
        one_hot, F.lit(0.5)
    )
    observed_rows = examples.select(
        F.array(*features.values()), (F.col("verdict") == verdict).cast("double")
    )
    training_rows = stored(observed_rows.union(pseudo_rows).toDF("terms", "label"))
    regression = GeneralizedLinearRegression(
        family="binomial", fitIntercept=False, tol=1e-7, maxIter=100
    )
    model = regression.fit(
        training_rows.withColumn("features", array_to_vector("terms"))
    )
    if model.summary.numIterations >= regression.getMaxIter():
        raise RuntimeError(f"the model of the verdict {verdict} has not converged")
    # Round to remove floating-point noise from Spark's nondeterministic summation order.
    return dict(zip(features, model.coefficients.toArray().round(4).tolist()))


@dataclass(frozen=True)
class OffenceModel:
    """Log-odds coefficients by feature for ``mistyped``, and for ``bait`` given not mistyped."""

    mistyped: dict[str, float]
    bait: dict[str, float]

    def rate(self, evidence: DataFrame) -> DataFrame:
        """Return ``row_id`` and both predicted probabilities for ``with_known_verdicts`` rows."""
        features = _feature_columns()
        mistyped, bait = (
            1
            / (
                1
                + F.exp(
                    -sum(weight * features[name] for name, weight in weights.items())
                )
            )
            for weights in (self.mistyped, self.bait)
        )
        return evidence.withColumn("mistyped_probability", mistyped).select(
            "row_id",
            (bait * (1 - F.col("mistyped_probability"))).alias("bait_probability"),
            "mistyped_probability",
        )


def fit_offence_model(evidence: DataFrame) -> OffenceModel:
    """Train on all ``with_known_verdicts`` rows that have a verdict."""
    examples = evidence.dropna(subset="verdict")
    not_mistyped = examples.filter(F.col("verdict") != "mistyped")
    return OffenceModel(
        *run_concurrently(
            partial(_fit_logistic_regression, examples, "mistyped"),
            partial(_fit_logistic_regression, not_mistyped, "bait"),
        )
    )


def rate_listings(
    listings: DataFrame, reviews: DataFrame, cutoff: dt.datetime
) -> DataFrame:
    """Learn from the reviews before ``cutoff``, and rate every listing that they leave unlabelled.

    Gives ``row_id, label, bait_probability, mistyped_probability``. Only the label, null without
    one, draws on later reviews. The probabilities are never null and add up to at most 1. With
    nothing to learn from, there are no rows.
    """
    training_reviews = reviews.filter(
        F.col("reviewed_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    )
    evidence = with_known_verdicts(build_listing_evidence(listings), training_reviews)
    examples = stored(evidence.dropna(subset="verdict"))
    unlabelled = evidence.filter(F.isnull("verdict"))
    if examples.isEmpty():
        unlabelled = unlabelled.limit(0)
    labels = get_latest_verdicts(reviews).select(
        "row_id", F.col("verdict").alias("label")
    )
    ratings = fit_offence_model(examples).rate(unlabelled)
    return with_shuffle_hash_hint(labels).join(ratings, "row_id", "right")


def rating_quality(ratings: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC for each offence over the labelled ``ratings``.

    Returns ``kind, auc, listings, genuine_listings``. The AUC is the probability that a listing
    with that label scores above a genuine one, with ties counted as half. It is null if either
    class is empty.
    """
    score_cols = [F.col(f"{kind}_probability").alias(kind) for kind in OFFENCES]
    scores = ratings.dropna(subset="label").unpivot(
        "label", score_cols, "kind", "score"
    )
    score_counts = scores.groupBy("kind", "score").agg(
        F.count_if(F.col("label") == F.col("kind")).alias("offending"),
        F.count_if(F.col("label") == GENUINE).alias("genuine"),
    )
    ranked = with_group_positions(
        stored(score_counts), ["kind"], ["score"], weight="genuine"
    )
    genuine_share_below = F.try_divide(
        F.col("position") - F.col("genuine") / 2, "group_size"
    )
    auc = F.try_divide(
        F.sum(F.col("offending") * genuine_share_below), F.sum("offending")
    )
    metrics = (
        ranked.groupBy("kind").agg(auc, F.sum("offending"), F.sum("genuine")).collect()
    )
    rows = {kind: (kind, None, 0, 0) for kind in OFFENCES} | {
        row.kind: row for row in metrics
    }
    return create_small_dataframe(ratings.sparkSession, _QUALITY, rows.values())


class Ratings(NamedTuple):
    """The saved results of ``rate_listings`` and ``rating_quality``."""

    listings: DataFrame
    quality: DataFrame


def publish_ratings(
    listings: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    cutoff: dt.datetime = REVIEW_CUTOFF,
) -> Ratings:
    """Replace table ``listing_ratings``, and report how well it foretold the later reviews."""
    ratings = replace_table(
        rate_listings(listings, reviews, cutoff), RATINGS_TABLE, output_dir
    )
    quality = rating_quality(ratings)
    replace_csv(quality, f"{output_dir}/reports", QUALITY_REPORT)
    for row in quality.collect():
        logger.info(
            "held-out AUC for %s is %s, on %d such and %d genuine listings", *row
        )
    return Ratings(ratings, quality)


# Job entry points that read their input tables from a data directory.


def _build_ratings(spark: SparkSession, data_dir: str) -> Ratings:
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    reviews = spark.read.parquet(f"{data_dir}/listing_reviews.parquet")
    return publish_ratings(listings, reviews, new_scratch_path(spark, "moderation"))


def run_bait_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bait and mistyped probabilities for all listings without a verdict before 2025."""
    return _build_ratings(spark, data_dir).listings


def run_bait_classifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's AUC on listings first labelled from 2025 onwards."""
    return _build_ratings(spark, data_dir).quality
