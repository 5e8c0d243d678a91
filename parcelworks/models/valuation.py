"""Automated valuation model (AVM) and the area price forecasts built on it.

Log price per square foot is modelled as the sum of a piecewise-linear market trend with one growth
rate per year, a subtype premium, a size discount, a per-area level and drift, and a property
premium. ``age`` is measured in years before the last training sale, so future dates are negative.
"""

import datetime as dt
import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions import constant_array
from parcelworks.operators.ordering import exact_median
from parcelworks.operators.regression import fit_within_groups
from parcelworks.sales.cleaning import prepare_dated_sales, with_unit_price
from parcelworks.workspace import materialize, new_scratch_path, stored

# Future market growth is extrapolated from the average of the last three years.
OUTLOOK_YEARS = 3
# A price closer in log space to 10x or 0.1x its area's median than to the median itself is
# treated as a data entry error.
LOG_OUTLIER_THRESHOLD = math.log(10) / 2
# Shrinkage priors: the amount of data at which an estimate is shrunk by half. Measured as the sum
# of squared age deviations for drift, and as the number of sales for property premiums.
DRIFT_PRIOR = 250.0
PROPERTY_PRIOR = 0.5

# Each model trains on sales before its cutoff; later sales are held out for evaluation.
VALUATION_CUTOFF = dt.date(2024, 1, 1)
FORECAST_CUTOFF = dt.date(2024, 6, 1)


def _log_price() -> Column:
    return F.log("actual_worth") - F.log("actual_area")


def _exp_to_amount(log_amount: Column) -> Column:
    """Exponentiate to a positive, finite amount, rounding first to remove summation-order noise."""
    return F.exp(F.round(F.greatest(F.least(log_amount, F.lit(700)), F.lit(-700)), 6))


@dataclass(frozen=True)
class MarketModel:
    """Coefficients shared by all areas. ``growth[k]`` is the rate between ages k + 1 and k.

    ``growth`` extends back to the oldest training sale. ``outlook`` is the rate after the anchor.
    """

    anchor: dt.date
    growth: list[float]
    outlook: float
    subtypes: list[str]
    premiums: list[float]
    size_slope: float

    def age(self, date_col: str = "sale_date") -> Column:
        """Return the number of years from ``date_col`` to the anchor date."""
        return _age_in_years(self.anchor, date_col)

    def level(self, age: Column) -> Column:
        """Return the market's log price level at ``age``, relative to the anchor date."""
        year = F.least(F.floor(age), F.lit(len(self.growth))).cast("int")
        cumulative_growth = F.get(constant_array(np.cumsum([0, *self.growth])), year)
        partial_growth = F.get(constant_array([*self.growth, 0]), year) * (age - year)
        return -F.when(age < 0, self.outlook * age).otherwise(
            cumulative_growth + partial_growth
        )

    def log_price(self) -> Column:
        """Return the location-independent component of a sale's log price."""
        index = F.array_position(F.lit(self.subtypes), F.col("property_sub_type_en"))
        premium = F.get(
            constant_array([np.mean(self.premiums), *self.premiums]), index.cast("int")
        )
        return self.level(self.age()) + premium + self.size_slope * F.log("actual_area")


def _age_in_years(anchor: dt.date, date_col: str) -> Column:
    return F.datediff(F.lit(anchor), date_col) / 365.25


def _fit_market(sales: DataFrame, max_outlook: float | None) -> MarketModel:
    anchor, subtypes = sales.agg(
        F.max("sale_date"), F.sort_array(F.collect_set("property_sub_type_en"))
    ).first()
    sale_age = _age_in_years(anchor, "sale_date")
    log_size = F.log("actual_area")
    # Every feature is linear within a half year, so sales can be pre-aggregated to bucket means.
    buckets = sales.groupBy(
        "area_name_en",
        "property_sub_type_en",
        F.floor(2 * sale_age),
        F.floor(2 * log_size),
    ).agg(
        F.count("*").alias("sales"),
        F.avg(sale_age).alias("age"),
        F.avg(log_size).alias("log_size"),
        F.avg(_log_price()).alias("log_price"),
    )
    buckets, age = materialize(buckets), F.col("age")
    # Fit one growth rate per year with sales; years without sales share the next later year's rate.
    knots = sorted(buckets.agg(F.collect_set(F.floor(age))).first()[0])
    spans = np.diff(knots, append=knots[-1] + 1)
    active_knots = F.filter(constant_array(knots), lambda knot: knot <= age)
    lengths = constant_array(spans)
    basis = F.transform(
        active_knots, lambda knot, i: F.struct(i, -F.least(age - knot, lengths[i]))
    )
    subtype_index = F.array_position(
        F.lit(subtypes), F.col("property_sub_type_en")
    ).cast("int")
    features = F.map_concat(
        F.map_from_entries(basis),
        F.create_map(
            F.lit(len(knots)), "log_size", len(knots) + subtype_index, F.lit(1.0)
        ),
    )
    num_features = len(knots) + 1 + len(subtypes)
    fit = fit_within_groups(
        buckets,
        "area_name_en",
        features,
        num_features,
        F.col("log_price"),
        F.col("sales"),
    )
    rates, other_coefficients = np.split(fit.coefficients.round(6), [len(knots)])
    growth, (size_slope, *premiums) = (
        np.repeat(rates, spans),
        other_coefficients.tolist(),
    )
    lookback_years = min(buckets.agg(F.max(age)).first()[0], OUTLOOK_YEARS)
    outlook = (
        float(growth @ np.clip(lookback_years - np.arange(len(growth)), 0, 1))
        / OUTLOOK_YEARS
    )
    if max_outlook is not None:
        outlook = max(-max_outlook, min(outlook, max_outlook))
    return MarketModel(anchor, growth.tolist(), outlook, subtypes, premiums, size_slope)


def _drop_price_outliers(sales: DataFrame) -> DataFrame:
    """Drop likely data entry errors. Each area keeps a sale, as its median is one of its prices."""
    medians = sales.groupBy("area_name_en").agg(
        F.percentile_approx(F.rint(10 * _log_price()) / 10, 0.5).alias("typical")
    )
    is_plausible = F.abs(_log_price() - F.col("typical")) < LOG_OUTLIER_THRESHOLD
    with_medians = sales.join(stored(medians), "area_name_en")
    return materialize(with_medians.filter(is_plausible).drop("typical"))


def _fit_areas(sales: DataFrame, market: MarketModel) -> DataFrame:
    residuals = sales.withColumns(
        {"age": market.age(), "rest": _log_price() - market.log_price()}
    )
    count = F.count("*")
    drift = (
        count * F.covar_pop("age", "rest") / (count * F.var_pop("age") + DRIFT_PRIOR)
    )
    return residuals.groupBy("area_name_en").agg(
        count.alias("sales"),
        (F.avg("rest") - drift * F.avg("age")).alias("area_level"),
        drift.alias("area_drift"),
    )


def _training_rows(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    columns = [
        "area_name_en",
        "property_sub_type_en",
        "property_id",
        "actual_area",
        "actual_worth",
    ]
    history = with_unit_price(sales).filter(F.col("sale_date") < cutoff)
    return materialize(history.select("sale_date", *columns))


@dataclass(frozen=True)
class ValuationModel:
    """Market coefficients, a fallback level for unseen areas, and area and property effects."""

    market: MarketModel
    usual_level: float
    areas: DataFrame
    properties: DataFrame

    @classmethod
    def fit(
        cls, sales: DataFrame, cutoff: dt.date, *, max_outlook: float | None = None
    ) -> "ValuationModel | None":
        """Fit on ``prepare_dated_sales`` rows before ``cutoff``; return None if there are none.

        ``max_outlook``, if given, caps the absolute projected annual change in log price.
        """
        history = _training_rows(sales, cutoff)
        if history.isEmpty():
            return None
        history = _drop_price_outliers(history)
        market = _fit_market(history, max_outlook)
        areas = stored(_fit_areas(history, market))
        usual_level = areas.agg(
            F.sum(F.col("sales") * F.col("area_level")) / F.sum("sales")
        ).first()[0]
        expected = (
            market.log_price()
            + F.col("area_level")
            + F.col("area_drift") * market.age()
        )
        premium = F.sum(_log_price() - expected) / (F.count("*") + PROPERTY_PRIOR)
        sales_with_id = history.filter(F.col("property_id").isNotNull()).join(
            areas, "area_name_en"
        )
        return cls(
            market,
            usual_level,
            areas,
            sales_with_id.groupBy("property_id").agg(premium.alias("premium")),
        )

    def save(self, path: str) -> None:
        """Write the model as three Parquet tables in a new directory."""
        params = {**asdict(self.market), "usual_level": self.usual_level}
        row = self.areas.sparkSession.range(1, numPartitions=1)
        row.select(
            *(F.lit(value).alias(name) for name, value in params.items())
        ).write.parquet(f"{path}/market")
        self.areas.write.parquet(f"{path}/areas")
        self.properties.write.parquet(f"{path}/properties")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ValuationModel":
        """Load a saved model."""
        params = spark.read.parquet(f"{path}/market").first().asDict()
        usual_level = params.pop("usual_level")
        tables = (
            spark.read.parquet(f"{path}/{name}") for name in ("areas", "properties")
        )
        return cls(MarketModel(**params), usual_level, *tables)

    def appraise(self, properties: DataFrame) -> DataFrame:
        """Add ``predicted_worth`` in USD to rows with a date, area, subtype, size and id."""
        area_effect = F.col("area_level") + F.col("area_drift") * self.market.age()
        log_worth = (
            self.market.log_price()
            + F.coalesce(area_effect, F.lit(self.usual_level))
            + F.coalesce("premium", F.lit(0))
            + F.log("actual_area")
        )
        return (
            properties.join(self.areas, "area_name_en", "left")
            .join(self.properties, "property_id", "left")
            .select(
                *properties.columns, _exp_to_amount(log_worth).alias("predicted_worth")
            )
        )


def appraise_later_sales(
    sales: DataFrame, cutoff: dt.date, model_path: str
) -> DataFrame:
    """Train on sales before ``cutoff``, save the model, and predict values for the holdout set."""
    holdout = with_unit_price(sales).filter(F.col("sale_date") >= cutoff)
    model = ValuationModel.fit(sales, cutoff)
    if model is None:
        predictions = holdout.limit(0).withColumn(
            "predicted_worth", F.lit(None).cast("double")
        )
    else:
        model.save(model_path)
        predictions = ValuationModel.load(sales.sparkSession, model_path).appraise(
            holdout
        )
    return predictions.select("row_id", "actual_worth", "predicted_worth")


def forecast_area_prices(
    sales: DataFrame,
    first_month: dt.date,
    *,
    months: int = 12,
    min_history_months: int = 24,
    max_outlook: float | None = None,
) -> DataFrame:
    """Forecast each area's monthly median price per square foot from sales before ``first_month``.

    Historical prices are adjusted to the anchor date using the market trend and the area's drift.
    Their median, which reflects the area's typical sales mix, is then projected along that trend.
    ``max_outlook``, if given, caps the market's absolute projected annual change in log price.
    """
    history = _training_rows(sales, first_month)
    if history.isEmpty():
        schema = "area_name_en string, month_start date, forecast_worth_per_sqft double"
        return sales.sparkSession.createDataFrame([], schema)
    inliers = _drop_price_outliers(history)
    market = _fit_market(inliers, max_outlook)
    eligible_areas = (
        history.groupBy("area_name_en")
        .agg(F.size(F.collect_set(F.trunc("sale_date", "month"))).alias("months"))
        .filter(F.col("months") >= min_history_months)
    )
    areas = stored(_fit_areas(inliers, market).join(eligible_areas, "area_name_en"))

    def trend(date_col: str) -> Column:
        return market.level(market.age(date_col)) + F.col("area_drift") * market.age(
            date_col
        )

    baseline = exact_median(
        history.join(areas, "area_name_en"),
        ["area_name_en", "area_drift"],
        _log_price() - trend("sale_date"),
        "present",
    )
    horizon = baseline.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    )
    return horizon.withColumn(
        "month_start", F.add_months(F.lit(first_month), "step")
    ).select(
        "area_name_en",
        "month_start",
        _exp_to_amount(F.col("present") + trend("month_start")).alias(
            "forecast_worth_per_sqft"
        ),
    )


# Job entry points that read their input tables from a data directory.


def run_automated_valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict values for sales from 2024 onwards using a saved model trained on earlier sales."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return appraise_later_sales(
        prepare_dated_sales(valuations),
        VALUATION_CUTOFF,
        new_scratch_path(spark, "valuation-model"),
    )


def run_area_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast price per square foot for 12 months from June 2024 in areas with enough history."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return forecast_area_prices(prepare_dated_sales(valuations), FORECAST_CUTOFF)
