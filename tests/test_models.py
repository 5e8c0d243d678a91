"""Check model fits against optimality conditions and evaluate predictions on held-out data."""

import datetime as dt
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from parcelworks.models import price_indices, rent_models, valuation
from parcelworks.moderation.scores import run_suspicious_listing_scores
from parcelworks.rentals.sql import CLEAN_RENTALS
from parcelworks.sales.cleaning import prepare_dated_sales
from parcelworks.sales.sql import PRICED_SALES, REPEAT_SALE_PAIRS
from parcelworks.sales.trends import build_repeat_sale_pairs
from parcelworks.sql_snippets import is_positive_finite
from tests.comparison import duckdb_frame
from tests.helpers import collect_sorted_by_id, listings, rows, valuations


def absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual))


def test_repeat_sales_index_has_zero_huber_gradient_for_each_quarter(spark, any_market):
    index = price_indices.run_repeat_sales_index(spark, any_market).toPandas()
    index = index.set_index("quarter_start")
    pairs = duckdb_frame(
        f"""SELECT date_trunc('quarter', previous_date)::DATE AS bought,
            date_trunc('quarter', sale_date)::DATE AS sold, ln(price_ratio) AS gain
        FROM ({REPEAT_SALE_PAIRS}) WHERE bought <> sold""",
        any_market,
    )
    assert set(index.index) == {*pairs.bought, *pairs.sold}
    log_index = np.log(index.price_index.astype(float) / 100)
    residuals = (
        pairs.gain - pairs.sold.map(log_index) + pairs.bought.map(log_index)
    ).clip(-0.2, 0.2)
    for quarter, count in index.pairs.items():
        sold_mask = pairs.sold == quarter
        bought_mask = pairs.bought == quarter
        assert count == (sold_mask | bought_mask).sum()
        assert residuals[sold_mask].sum() == pytest.approx(
            residuals[bought_mask].sum(), abs=1e-6
        )


def test_excludes_periods_disconnected_from_base_period(spark):
    fields = ("property_id", "area_name_en", "instance_date", "actual_worth")
    history = [
        (1, "A", "2020-01-05", 367_000.0),
        (1, "A", "2021-01-05", 550_500.0),
        (2, "B", "2022-01-05", 7.0),
        (2, "B", "2023-01-05", 9.0),
    ]
    sales = prepare_dated_sales(
        valuations(spark, *(dict(zip(fields, sale)) for sale in history))
    )
    effects = dict(rows(price_indices.fit_area_year_effects(sales), "name", "factor"))
    assert effects == pytest.approx({"A": 100, "2020": 1, "2021": 1.5})
    index = price_indices.fit_repeat_sales_index(build_repeat_sale_pairs(sales))
    assert rows(index, "price_index", by=["quarter_start"]) == pytest.approx([100, 150])


def test_fixed_effect_residuals_sum_to_zero_per_area_and_year(spark, any_market):
    sales = duckdb_frame(PRICED_SALES, any_market)
    effects = price_indices.run_area_year_price_effects(spark, any_market).toPandas()
    effects = effects.set_index("name")
    keys = {"area": sales.area_name_en, "year": sales.year.astype(str)}
    tables = {effect: effects[effects.effect == effect] for effect in keys}
    fitted = keys["area"].map(tables["area"].factor) * keys["year"].map(
        tables["year"].factor
    )
    residuals = np.log(sales.worth_per_sqft / fitted.astype(float))
    for effect, table in tables.items():
        assert table.sales.to_dict() == keys[effect].value_counts().to_dict()
        assert np.allclose(residuals.groupby(keys[effect]).sum(), 0, atol=1e-7)


def test_hedonic_coefficients_match_ordinary_least_squares(spark, any_market):
    rentals = duckdb_frame(
        f"""SELECT location, ln(rent) AS y, ln(area_in_sqft) AS log_sqft, beds, baths,
            (furnishing IS NOT DISTINCT FROM 'Furnished')::INT AS furnished
        FROM ({CLEAN_RENTALS}) WHERE isfinite(rent) AND {is_positive_finite("area_in_sqft")}""",
        any_market,
    ).dropna()
    demeaned = rentals.drop(columns="location") - rentals.groupby("location").transform(
        "mean"
    )
    features = demeaned.drop(columns="y")
    expected = dict(
        zip(features.columns, np.linalg.lstsq(features.to_numpy(float), demeaned.y)[0])
    )
    actual = rows(rent_models.run_hedonic_rent_regression(spark, any_market))
    assert {term: value for term, value, _ in actual} == pytest.approx(
        expected, abs=1e-8
    )
    assert {count for _, _, count in actual} == {len(rentals)}


def test_valuations_beat_median_price_per_sqft_baseline(spark, sample_market):
    sales = duckdb_frame(PRICED_SALES, sample_market).set_index("row_id")
    train = sales[sales.year < 2024]
    held_out = sales[sales.year >= 2024]
    predictions = valuation.run_automated_valuation_model(
        spark, sample_market
    ).toPandas()
    predictions = predictions.set_index("row_id")
    assert sorted(predictions.index) == sorted(held_out.index)
    baseline_error = absolute_log_error(
        train.worth_per_sqft.median(), held_out.worth_per_sqft
    ).median()
    assert (
        absolute_log_error(predictions.predicted_worth, held_out.actual_worth).median()
        <= 0.5 * baseline_error
    )


def test_valuations_ignore_held_out_prices_and_handle_unseen_areas(
    spark, awkward_market, tmp_path
):
    cutoff = dt.date(2024, 1, 1)
    is_held_out = F.col("sale_date") >= cutoff
    renamed = F.when(is_held_out & (F.col("row_id") % 2 == 0), "New").otherwise(
        F.col("area_name_en")
    )
    valuations = spark.read.parquet(f"{awkward_market}/valuations.parquet")
    sales = prepare_dated_sales(valuations).withColumn("area_name_en", renamed)
    doubled = sales.withColumn(
        "actual_worth", F.col("actual_worth") * (1 + is_held_out.cast("int"))
    )
    first, second = (
        collect_sorted_by_id(
            valuation.appraise_later_sales(df, cutoff, str(tmp_path / name)),
            "predicted_worth",
        )
        for name, df in {"first": sales, "second": doubled}.items()
    )
    assert first and first == second and all(0 < price < inf for price in first)


def test_forecasts_beat_historical_area_median_baseline(spark, sample_market):
    sales = duckdb_frame(PRICED_SALES, sample_market)
    sales["month_start"] = sales.parsed_date.map(lambda day: day.replace(day=1))
    history = sales[sales.month_start < valuation.FORECAST_CUTOFF].groupby(
        "area_name_en"
    )
    forecasts = valuation.run_area_price_forecast(spark, sample_market).toPandas()
    month_counts = history.month_start.nunique()
    eligible_areas = month_counts.index[month_counts >= 24]
    assert forecasts.area_name_en.value_counts().to_dict() == dict.fromkeys(
        eligible_areas, 12
    )
    actual = (
        sales.groupby(["area_name_en", "month_start"])
        .worth_per_sqft.median()
        .reset_index()
    )
    eval_df = forecasts.merge(actual)
    baseline = eval_df.area_name_en.map(history.worth_per_sqft.median())
    error = absolute_log_error(
        eval_df.forecast_worth_per_sqft, eval_df.worth_per_sqft
    ).mean()
    assert error <= 0.8 * absolute_log_error(baseline, eval_df.worth_per_sqft).mean()


def test_rent_band_classifier_beats_majority_class_baseline(spark, sample_market):
    predictions = rent_models.run_rent_category_classifier(
        spark, sample_market
    ).toPandas()
    predictions = predictions.dropna(subset="label")
    baseline_accuracy = predictions.label.value_counts(normalize=True).max()
    assert (
        predictions.label == predictions.predicted_category
    ).mean() >= baseline_accuracy + 0.2


def test_rent_band_classifier_ignores_rents_and_held_out_labels(spark, awkward_market):
    raw = spark.read.parquet(f"{awkward_market}/rental_listings.parquet")
    relabelled = F.when(F.col("posted_date") >= "2025", "High").otherwise(
        F.col("rent_category")
    )
    masked = raw.drop("rent", "rent_per_sqft").withColumn("rent_category", relabelled)
    first, second = (
        collect_sorted_by_id(
            rent_models.classify_rent_bands(df, rent_models.RENT_BAND_CUTOFF),
            "predicted_category",
        )
        for df in (raw, masked)
    )
    assert first and first == second and set(first) <= set(rent_models.RENT_BANDS)


def test_rent_band_classifier_handles_single_training_example(spark):
    missing_fields = {
        "posted_date": None,
        "area_in_sqft": nan,
        "beds": None,
        "location": None,
        "type": None,
    }
    raw = listings(spark, {"rent_category": "Low"}, missing_fields)
    predictions = rent_models.classify_rent_bands(raw, rent_models.RENT_BAND_CUTOFF)
    assert rows(predictions) == [(2, "Medium", "Low")]


@pytest.mark.parametrize(
    "query",
    [
        valuation.run_automated_valuation_model,
        valuation.run_area_price_forecast,
        rent_models.run_rent_category_classifier,
        rent_models.run_rental_market_segments,
        run_suspicious_listing_scores,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_market, query):
    assert query(spark, empty_market).isEmpty()


def test_segments_are_compact_deterministic_and_ordered_by_rent(spark, sample_market):
    actual = collect_sorted_by_id(
        rent_models.run_rental_market_segments(spark, sample_market)
    )
    segments = pd.DataFrame(actual, columns=["row_id", "segment"])
    rentals = duckdb_frame(CLEAN_RENTALS, sample_market).merge(segments)
    points = np.column_stack(
        [np.log(rentals.rent), np.log(rentals.area_in_sqft), rentals.beds]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[rentals.segment == n].mean(axis=0) for n in range(1, 7)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) + 1 == rentals.segment).mean() >= 0.98
    assert (
        sq_distances[np.arange(len(rentals)), rentals.segment - 1].sum()
        <= 0.2 * (points**2).sum()
    )
    assert rentals.groupby("segment").rent.mean().is_monotonic_increasing
    assert (
        collect_sorted_by_id(
            rent_models.run_rental_market_segments(spark, sample_market)
        )
        == actual
    )


def test_band_model_converges_to_zero_gradient(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 12)).cumsum(axis=1)
    band = np.digitize(x[:, 5] - x[:, 4] + rng.normal(0, 0.2, 600), [-0.5, 0.5])
    train_df = spark.createDataFrame(pd.DataFrame({"x": x.tolist(), "band": band}))
    model = rent_models.fit_band_model(train_df.withColumn("x", array_to_vector("x")))
    weights = model.coefficientMatrix.toArray()
    exp_logits = np.exp(x @ weights.T + model.interceptVector.toArray())
    errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(3)[band]
    gradient = errors.T @ x / 600 + model.getRegParam() * weights * x.var(
        axis=0, ddof=1
    )
    assert model.summary.totalIterations > 20 and abs(gradient).max() < 1e-4


def test_market_trend_fits_thirty_years_and_outlook_cap_is_optional(spark):
    history = [
        {
            "instance_date": f"{1994 + n // 4}-{3 * (n % 4) + 1:02}-01",
            "actual_worth": np.exp(n / 10),
        }
        for n in range(120)
    ]
    area_sales = [
        {**sale, "area_name_en": str((n + shift) // 8)}
        for shift in (0, 4)
        for n, sale in enumerate(history)
    ]
    sales = prepare_dated_sales(valuations(spark, *area_sales))
    cutoff = dt.date(2024, 1, 1)
    market = valuation.ValuationModel.fit(sales, cutoff).market
    assert [*market.growth, market.outlook] == pytest.approx([0.4] * 31, abs=0.01)
    assert (
        valuation.ValuationModel.fit(sales, cutoff, max_outlook=0.25).market.outlook
        == 0.25
    )
