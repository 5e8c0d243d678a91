"""Regression-based price indices."""

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions import constant_array
from parcelworks.operators.regression import fit_within_groups, connected_to_first_term
from parcelworks.sales.cleaning import prepare_dated_sales, with_unit_price
from parcelworks.sales.trends import run_repeat_sale_pairs
from parcelworks.workspace import materialize

_MAX_ITERATIONS = 200


def fit_area_year_effects(sales: DataFrame) -> DataFrame:
    """Fit multiplicative area and year fixed effects to prices per square foot.

    The factors minimise the squared log error, with the first year normalised to 1. Areas and years
    not connected to the first year through sales are not comparable with it and are excluded.
    """
    count = F.col("sales")
    log_price = F.col("log_price")
    area_years = materialize(
        with_unit_price(sales)
        .groupBy("area_name_en", "year")
        .agg(
            F.count("*").alias("sales"),
            F.avg(F.log("actual_worth") - F.log("actual_area")).alias("log_price"),
        )
    )
    years = sorted(area_years.agg(F.collect_set("year")).first()[0])
    year_idx = (F.array_position(constant_array(years), F.col("year")) - 1).cast("int")
    fit = fit_within_groups(
        area_years,
        "area_name_en",
        F.create_map(year_idx, F.lit(1.0)),
        len(years),
        log_price,
        count,
    )
    year_effect = F.get(
        constant_array(fit.coefficients - fit.coefficients[:1]), year_idx
    )
    connected_years = [
        year
        for year, connected in zip(years, connected_to_first_term(fit.cross_products))
        if connected
    ]
    connected_df = area_years.where(F.col("year").isin(connected_years))

    def aggregate_effects(effect: str, group_col: str, log_factor: Column) -> DataFrame:
        labelled = connected_df.withColumns(
            {"effect": F.lit(effect), "name": F.col(group_col).cast("string")}
        )
        grouped = labelled.groupBy("effect", "name")
        return grouped.agg(
            F.sum(count).alias("sales"), F.exp(log_factor).alias("factor")
        )

    area_effects = aggregate_effects(
        "area", "area_name_en", F.sum(count * (log_price - year_effect)) / F.sum(count)
    )
    return area_effects.union(aggregate_effects("year", "year", F.max(year_effect)))


def _aggregate_huber_terms(
    pairs: DataFrame, levels: np.ndarray, threshold: float
) -> np.ndarray:
    """Aggregate the Huber loss and its derivatives to one row per quarter pair in a single pass."""
    level_array = constant_array(levels)
    abs_residual = F.abs("residual")
    clipped = F.least(abs_residual, F.lit(threshold))
    stats = (
        pairs.withColumn(
            "residual",
            F.col("gain") - F.get(level_array, "sold") + F.get(level_array, "bought"),
        )
        .groupBy("bought", "sold")
        .agg(
            F.count("*").alias("pairs"),
            F.sum(clipped * (abs_residual - clipped / 2)).alias("loss"),
            F.sum(F.signum("residual") * clipped).alias("pull"),
            F.count_if(abs_residual <= threshold).alias("near"),
            F.sum(
                F.when(abs_residual > threshold, threshold / abs_residual).otherwise(0)
            ).alias("far"),
        )
    )
    return stats.toArrow().to_pandas().to_records(index=False)


def _to_quarter_matrix(
    stats: np.ndarray, values: np.ndarray, num_quarters: int
) -> np.ndarray:
    matrix = np.zeros((num_quarters, num_quarters))
    matrix[stats["bought"], stats["sold"]] = values
    return matrix


def _fit_huber_levels(
    pairs: DataFrame, num_quarters: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the Huber loss; return the log price levels and the pair counts between quarters.

    With ``damping`` at 1, the update is an iteratively reweighted least squares (IRLS) step, which
    always lowers the loss. Near 0, it is a Newton step, which converges once the outliers are known.
    """
    levels, damping = np.zeros(num_quarters), 1.0
    stats = _aggregate_huber_terms(pairs, levels, threshold)
    counts = _to_quarter_matrix(stats, stats["pairs"], num_quarters)
    counts = counts + counts.T
    for _ in range(_MAX_ITERATIONS):
        clipped_residuals = _to_quarter_matrix(stats, stats["pull"], num_quarters)
        neg_gradient = clipped_residuals.sum(axis=0) - clipped_residuals.sum(axis=1)
        if (np.abs(neg_gradient) <= 1e-11 * counts.sum(axis=0)).all():
            return levels, counts
        weights = _to_quarter_matrix(
            stats, stats["near"] + damping * stats["far"], num_quarters
        )
        weights = weights + weights.T
        trial_levels = (
            levels
            + np.linalg.lstsq(np.diag(weights.sum(axis=0)) - weights, neg_gradient)[0]
        )
        trial_stats = _aggregate_huber_terms(pairs, trial_levels, threshold)
        if damping == 1 or trial_stats["loss"].sum() <= stats["loss"].sum() * (
            1 + 1e-13
        ):
            levels = trial_levels
            stats = trial_stats
            damping = max(damping / 20, 1e-8)
        else:
            damping = min(damping * 5, 1.0)
    raise RuntimeError(f"the index did not settle in {_MAX_ITERATIONS} passes")


def fit_repeat_sales_index(pairs: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Fit a quarterly index (first quarter = 100) to ``sales.trends.build_repeat_sale_pairs`` rows.

    Residuals beyond ``threshold`` are penalised linearly (Huber loss), so a mistyped price cannot
    skew a quarter. Quarters not connected to the first through sale pairs are excluded.
    """

    def to_quarter_ordinal(date_col: str) -> Column:
        return F.year(date_col) * 4 + F.quarter(date_col) - 1

    log_returns = materialize(
        pairs.select(
            to_quarter_ordinal("previous_date").alias("bought"),
            to_quarter_ordinal("sale_date").alias("sold"),
            F.log("price_ratio").alias("gain"),
        ).where(F.col("bought") != F.col("sold"))
    )
    distinct_quarters = F.array_union(F.collect_set("bought"), F.collect_set("sold"))
    quarters = sorted(log_returns.agg(distinct_quarters).first()[0])
    quarter_indices = {
        name: (F.array_position(constant_array(quarters), F.col(name)) - 1).cast("int")
        for name in ("bought", "sold")
    }
    levels, counts = _fit_huber_levels(
        log_returns.withColumns(quarter_indices), len(quarters), threshold
    )
    price_index = 100 * np.exp(levels - levels[:1])
    rows = [
        (
            dt.date(ordinal // 4, ordinal % 4 * 3 + 1, 1),
            int(counts[i].sum()),
            float(price_index[i]),
        )
        for i, (ordinal, connected) in enumerate(
            zip(quarters, connected_to_first_term(counts))
        )
        if connected
    ]
    schema = "quarter_start date, pairs bigint, price_index double"
    return pairs.sparkSession.createDataFrame(rows, schema)


# Job entry points that read their input tables from a data directory.


def run_repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust quarterly index from repeated valuations of the same properties."""
    return fit_repeat_sales_index(run_repeat_sale_pairs(spark, data_dir))


def run_area_year_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose prices into area effects and market-wide year effects."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return fit_area_year_effects(prepare_dated_sales(valuations))
