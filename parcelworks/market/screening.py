"""Buy-to-let screening for every flat and villa with a valuation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.functions import is_positive_finite, tidy
from parcelworks.market.returns import TYPE_SEGMENTS, map_to_segment, segment_sales
from parcelworks.operators.frames import last_per_key
from parcelworks.operators.ordering import with_group_positions
from parcelworks.rentals.cleaning import DEFAULT_RULES, RentalRules, city_rentals
from parcelworks.sales.cleaning import prepare_dated_sales, with_unit_price
from parcelworks.sales.trends import compute_mix_adjusted_index
from parcelworks.workspace import stored

# Tie-break order at equal coordinates: range start, then point, then range end.
_OPENS, _POINT, _CLOSES = range(3)

_MARKET_KEYS = ["area_name_en", "segment"]


# Range sums using a segment tree, which avoids a range join between points and ranges.
#
# Each group's distinct points are ranked and pre-aggregated into aligned blocks of 1, 2, 4, ...
# points. A range is covered by at most two blocks of each size, so its cost is logarithmic in the
# number of points it contains. Unlike a difference of prefix sums, this never subtracts, so an
# extreme value only affects the precision of the ranges that contain it.


def sum_over_ranges(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    coord_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return ``keys, low, high`` and the sums of ``value_cols`` per distinct non-empty range.

    ``ranges`` must have ``keys``, ``low`` and ``high``. A point matches if it has the same keys and
    ``coord_col`` is within the inclusive bounds. Null keys, coordinates and bounds never match.
    """
    range_keys = [*keys, "low", "high"]
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    ranked = _assign_positions(
        points.groupBy(*keys, F.col(coord_col).alias("_at"))
        .agg(*sum_exprs)
        .dropna(subset=[*keys, "_at"]),
        ranges.select(*range_keys).dropna().distinct(),
        keys,
    )
    side, position = F.col("_side"), F.col("position")
    block_sums = (
        ranked.filter(side == _POINT)
        .withColumn("_level", _explode_levels(F.col("group_size")))
        .groupBy(*keys, "_level", _block_index(position - 1).alias("_block"))
        .agg(*sum_exprs)
    )
    bounds = (
        ranked.filter(side != _POINT)
        .groupBy(*range_keys)
        .agg(
            F.max(F.when(side == _OPENS, position)).alias("_start"),
            F.max(F.when(side == _CLOSES, position)).alias("_stop"),
        )
    )
    range_blocks = _decompose_ranges(stored(bounds)).join(
        stored(block_sums), [*keys, "_level", "_block"]
    )
    return range_blocks.groupBy(*range_keys).agg(*sum_exprs)


def _assign_positions(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rank points and range endpoints together, with only points incrementing ``position``."""
    endpoints = ranges.withColumn(
        "_side", F.explode(F.lit([_OPENS, _CLOSES]))
    ).withColumn(
        "_at", F.when(F.col("_side") == _OPENS, F.col("low")).otherwise(F.col("high"))
    )
    events = points.withColumn("_side", F.lit(_POINT)).unionByName(
        endpoints, allowMissingColumns=True
    )
    events = stored(
        events.withColumn("_points", (F.col("_side") == _POINT).cast("long"))
    )
    return stored(
        with_group_positions(
            events, keys, ["_at", "_side", "low", "high"], weight="_points"
        )
    )


def _explode_levels(point_count: Column) -> Column:
    """Explode to one row per level whose block size, 2 ** level, is at most ``point_count``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(point_count)) - 1))


def _block_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("_level"))


def _decompose_ranges(ranges: DataFrame) -> DataFrame:
    """Decompose positions ``_start`` to ``_stop - 1`` into maximal aligned blocks, one per row."""
    start, stop = F.col("_start"), F.col("_stop")
    first = _block_index(start - 1) + 1
    last = _block_index(stop) - 1
    boundary_blocks = F.array(
        F.when(first % 2 == 1, first), F.when(last % 2 == 0, last)
    )
    return (
        ranges.filter(start < stop)
        .withColumn("_level", _explode_levels(stop - start))
        .filter(first <= last)
        .withColumn("_block", F.explode(boundary_blocks))
        .filter(F.col("_block").isNotNull())
    )


# Buy-to-let screening.


def estimate_current_values(sales: DataFrame) -> DataFrame:
    """Estimate each property's value from its latest priced sale and the mix-adjusted index.

    ``current_worth`` is rebased to the latest quarter with sales. Same-day ties are broken by the
    highest ``row_id``. The index has one row per quarter, so it is broadcast.
    """
    latest_level = F.max_by("price_index", "quarter_start").over(Window.partitionBy())
    price_index = compute_mix_adjusted_index(sales).select(
        "quarter_start", "price_index", latest_level.alias("latest_index")
    )
    sales_with_id = with_unit_price(sales).filter(F.col("property_id").isNotNull())
    current_worth = F.try_divide(
        F.col("actual_worth") * F.col("latest_index"), "price_index"
    )
    return (
        last_per_key(sales_with_id, ["property_id"], ["sale_date", "row_id"])
        .join(
            F.broadcast(price_index),
            F.trunc("sale_date", "quarter") == F.col("quarter_start"),
        )
        .select(*sales.columns, current_worth.alias("current_worth"))
    )


def buy_to_let_screen(
    sales: DataFrame,
    rentals: DataFrame,
    rules: RentalRules = DEFAULT_RULES,
    size_band: tuple[float, float] = (0.8, 1.2),
) -> DataFrame:
    """Return the current value, mean comparable rent and gross yield of each flat and villa.

    ``sales`` comes from ``prepare_dated_sales`` and ``rentals`` from ``city_rentals``. Comparables
    are listings in the same area and segment with a positive, finite rent and a size within
    ``size_band`` times the property's size, inclusive. Reposted listings are not deduplicated.
    ``comparables_above_floor`` counts those at or above the rent floor. A property without
    comparables has counts of 0 and a null rent and yield.
    """
    size = F.col("actual_area")
    projected_sales = sales.select(
        "property_id",
        "row_id",
        "sale_date",
        "area_name_en",
        "property_sub_type_en",
        "actual_worth",
        size,
        "worth_per_sqft",
    )
    properties = stored(
        segment_sales(estimate_current_values(projected_sales)).select(
            "property_id",
            "row_id",
            "current_worth",
            *_MARKET_KEYS,
            (size_band[0] * size).alias("low"),
            (size_band[1] * size).alias("high"),
        )
    )
    listings = rentals.filter(is_positive_finite("rent")).select(
        tidy("location").alias("area_name_en"),
        map_to_segment(tidy("type"), TYPE_SEGMENTS),
        F.col("area_in_sqft").cast("double").alias("size"),
        F.lit(1).alias("listings"),
        rules.reaches_floor().cast("int").alias("above_floor"),
        "rent",
    )
    comparable_sums = sum_over_ranges(
        listings, properties, _MARKET_KEYS, "size", ["listings", "above_floor", "rent"]
    )
    expected_rent = F.col("rent") / F.col("listings")
    return properties.join(
        stored(comparable_sums), [*_MARKET_KEYS, "low", "high"], "left"
    ).select(
        "property_id",
        "row_id",
        "current_worth",
        F.zeroifnull("listings").alias("comparables"),
        F.zeroifnull("above_floor").alias("comparables_above_floor"),
        expected_rent.alias("expected_rent"),
        F.try_divide(expected_rent, "current_worth").alias("gross_yield"),
    )


# Job entry points that read their input tables from a data directory.


def run_buy_to_let_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current value, rent and gross yield of every flat and villa with a valuation."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return buy_to_let_screen(prepare_dated_sales(valuations), city_rentals(listings))
