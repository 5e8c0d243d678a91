"""Geospatial listing analysis: heat maps, hotspots, nearest neighbours and coordinate imputation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.functions import (
    AXES,
    chord_distance_m,
    to_ecef,
    great_circle_distance_m,
    is_valid_coordinate,
    normalize_key,
)
from parcelworks.operators.components import (
    connected_components,
    map_nodes_to_components,
)
from parcelworks.operators.frames import null_nans
from parcelworks.operators.ordering import exact_median, with_slices
from parcelworks.rentals.cleaning import has_coordinates, prepare_market_listings
from parcelworks.workspace import materialize, stored

# Small enough that the distance between any two points in a microcell rounds to 0 metres.
MICROCELL_SIZE_M = 0.25
_MICROCELL_DIAGONAL_M = 0.44
_GRID_STEP = 4
_Z_ORDER_BITS = 20

# (north, east) offsets for four of a cell's eight neighbours; symmetry covers the other four.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


# Exact k-nearest-neighbour search on the sphere, adapted to local point density.
#
# A fixed grid would degenerate into a cross join in dense areas. Instead:
#
# 1. Among points with identical coordinates, keep only the k + 1 lowest ids as candidates.
# 2. Use adjacent points along a space-filling curve to put an upper bound on the search radius.
# 3. For each microcell (a cube of side ``MICROCELL_SIZE_M``), find candidates in a grid whose cell
#    size matches that radius.
# 4. For each point, rank the candidates found for its microcell.


def _microcell_key(point: Column) -> dict[str, Column]:
    """Return a point's microcell key: a coarse ``block`` and the Z-order index ``curve`` in it."""
    cells_per_axis = 2**_Z_ORDER_BITS
    block, z_order = F.lit(0), F.lit(0)
    for axis in AXES:
        cell_index = F.floor(point[axis] / MICROCELL_SIZE_M)
        # Parsing binary digits as octal spaces out the bits to interleave the other two axes.
        spread_bits = F.conv(F.bin(F.pmod(cell_index, cells_per_axis)), 8, 10).cast(
            "long"
        )
        block = block * cells_per_axis + F.shiftright(cell_index, _Z_ORDER_BITS)
        z_order = z_order * 2 + spread_bits
    return {"block": block, "curve": z_order}


def _compute_search_bounds(
    candidates_df: DataFrame, keys: Sequence[str], k: int, radius_m: int
) -> DataFrame:
    """Compute each microcell's search ``centre``, radius (``reach``) and, if dense, maximum id.

    In a microcell with more than ``k`` points, all nearest neighbours are 0 metres away and rank by
    id alone, so ids above the microcell's ``k + 1``-th lowest, ``last_id``, can be pruned.
    """
    sort_columns = ["block", "curve", "id"]
    z_order_window = Window.partitionBy(*keys, "slice").orderBy(*sort_columns)
    nearby_points = F.collect_list("point").over(z_order_window.rowsBetween(-k, k))
    kth_next_row = F.lead(F.struct(*sort_columns), k).over(z_order_window)
    is_same_microcell = (kth_next_row["block"] == F.col("block")) & (
        kth_next_row["curve"] == F.col("curve")
    )
    windowed_df = with_slices(
        candidates_df, [*keys, *sort_columns], "slice"
    ).withColumns(
        {
            "nearby": nearby_points,
            "last_id": F.when(is_same_microcell, kth_next_row["id"]),
        }
    )
    distances = F.transform(
        "nearby", lambda other: great_circle_distance_m(F.col("point"), other)
    )
    # Upper bound on the rounded k-th neighbour distance for any point in the microcell.
    upper_bound_m = F.least(
        F.round(F.min("kth") + _MICROCELL_DIAGONAL_M), F.lit(radius_m)
    )
    max_distance_m = F.when(F.min("last_id").isNull(), upper_bound_m).otherwise(0)
    return (
        windowed_df.withColumn("kth", F.get(F.sort_array(distances), k))
        .groupBy(*keys, "block", "curve")
        .agg(
            F.struct(*(F.min(f"point.{axis}").alias(axis) for axis in AXES)).alias(
                "centre"
            ),
            (max_distance_m + 0.5 + _MICROCELL_DIAGONAL_M).alias("reach"),
            F.min("last_id").alias("last_id"),
        )
    )


def _join_nearby_candidates(
    bounds_df: DataFrame, candidates_df: DataFrame, keys: Sequence[str], radius_m: int
) -> DataFrame:
    """Join each microcell to candidates in its search radius, probing at most eight grid cells."""
    cell_sizes = [2.0]
    while cell_sizes[-1] < 2 * (radius_m + 1):
        cell_sizes.append(cell_sizes[-1] * _GRID_STEP)
    search_radius = F.col("reach")
    cell_size = F.col("edge")
    probes_df = bounds_df.withColumn(
        "edge",
        F.coalesce(*(F.when(2 * search_radius <= size, size) for size in cell_sizes)),
    )
    indexed_df = candidates_df.drop("block", "curve").withColumn(
        "edge", F.explode(F.lit(cell_sizes))
    )
    for axis in AXES:
        min_cell, max_cell = (
            F.floor((F.col("centre")[axis] + sign * search_radius) / cell_size)
            for sign in (-1, 1)
        )
        probes_df = probes_df.withColumn(
            axis, F.explode(F.sequence(min_cell, max_cell))
        )
        indexed_df = indexed_df.withColumn(
            axis, F.floor(F.col("point")[axis] / cell_size)
        )
    return (
        probes_df.join(indexed_df.hint("merge"), [*AXES, "edge", *keys])
        .filter(F.col("last_id").isNull() | (F.col("id") <= F.col("last_id")))
        .filter(chord_distance_m(F.col("centre"), F.col("point")) <= search_radius)
        .select(
            *keys, "block", "curve", F.struct("id", "point", "value").alias("other")
        )
    )


def nearest_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    value_column: str,
    *,
    k: int,
    radius_m: int,
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours with equal, non-null ``keys`` within ``radius_m``.

    Rows need a valid ``latitude`` and ``longitude``. Distances are rounded to whole metres, and
    ties go to the lower id. Returns ``id, place, neighbour_id, distance_m, neighbour_value``,
    where ``place`` is the neighbour's rank.
    """
    ecef_df = df.select(
        *keys,
        F.col(id_column).alias("id"),
        F.col(value_column).alias("value"),
        to_ecef("latitude", "longitude").alias("point"),
    )
    points_df = materialize(ecef_df.withColumns(_microcell_key(F.col("point"))))
    colocated_rank = F.row_number().over(
        Window.partitionBy(*keys, "point").orderBy("id")
    )
    candidates_df = materialize(
        points_df.withColumn("rank", colocated_rank)
        .filter(F.col("rank") <= k + 1)
        .drop("rank")
    )
    nearby_df = _join_nearby_candidates(
        _compute_search_bounds(candidates_df, keys, k, radius_m),
        candidates_df,
        keys,
        radius_m,
    )
    distance_m = F.floor(
        great_circle_distance_m(F.col("point"), F.col("other.point")) + 0.5
    ).cast("int")
    pairs_df = (
        points_df.join(nearby_df.hint("merge"), ["curve", "block", *keys])
        .filter((F.col("id") != F.col("other.id")) & (distance_m <= radius_m))
        .select(
            "id",
            F.col("other.id").alias("neighbour_id"),
            distance_m.alias("distance_m"),
            F.col("other.value").alias("neighbour_value"),
        )
    )
    neighbour_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance_m", "neighbour_id")
    )
    ranked_df = pairs_df.select(
        "id", neighbour_rank.alias("place"), *pairs_df.columns[1:]
    )
    return ranked_df.filter(F.col("place") <= k)


# Listing heat maps, hotspots, nearest comparables and coordinate imputation.


def _grid_cell_columns(cells_per_degree: Column | int) -> list[Column]:
    return [
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    ]


def rent_map_grid(
    listings: DataFrame, resolutions: Sequence[int] = (16, 128, 1024)
) -> DataFrame:
    """Aggregate clean listings by grid cell at each of the ``resolutions`` (cells per degree)."""
    by_type_df = (
        listings.filter(is_valid_coordinate())
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .groupBy(
            "cells_per_degree", *_grid_cell_columns(F.col("cells_per_degree")), "type"
        )
        .agg(F.count("*").alias("rows"), F.sum("rent").alias("rents"))
    )
    mode_sort_key = F.when(F.col("type").isNotNull(), F.struct(-F.col("rows"), "type"))
    return by_type_df.groupBy("cells_per_degree", "cell_y", "cell_x").agg(
        F.sum("rows").alias("listings"),
        (F.sum("rents") / F.sum("rows")).alias("avg_rent"),
        F.min_by("type", mode_sort_key).alias("commonest_type"),
    )


def find_hotspots(
    listings: DataFrame, cells_per_degree: int = 256, min_listings: int = 5
) -> DataFrame:
    """Cluster adjacent grid cells that each contain at least ``min_listings`` clean listings."""
    dense_cells_df = materialize(
        listings.filter(is_valid_coordinate())
        .groupBy(*_grid_cell_columns(cells_per_degree))
        .agg(
            F.min("row_id").alias("a"),
            F.count("*").alias("rows"),
            F.sum("rent").alias("rents"),
        )
        .filter(F.col("rows") >= min_listings)
    )
    adjacent_cells = (
        F.struct(F.col("cell_y") + dy, F.col("cell_x") + dx)
        for dy, dx in _NEIGHBOUR_OFFSETS
    )
    neighbour_columns = F.inline(F.array(*adjacent_cells)).alias("cell_y", "cell_x")
    neighbours_df = dense_cells_df.select(F.col("a").alias("b"), neighbour_columns)
    components = connected_components(
        dense_cells_df.join(neighbours_df, ["cell_y", "cell_x"])
    )
    return (
        map_nodes_to_components(
            dense_cells_df.withColumn("district", F.col("a")), "district", components
        )
        .groupBy("district")
        .agg(
            F.min("a").alias("hotspot_id"),
            F.count("*").alias("cells"),
            F.sum("rows").alias("listings"),
            (F.sum("rents") / F.sum("rows")).alias("avg_rent"),
        )
        .drop("district")
    )


def find_nearest_comparables(
    listings: DataFrame, k: int = 5, radius_m: int = 2_000
) -> DataFrame:
    """Find each clean listing's nearest neighbours with the same type and bedroom count."""
    join_keys = ["type", "beds"]
    valid_df = listings.filter(is_valid_coordinate()).dropna(subset=join_keys)
    return nearest_neighbours(
        valid_df, join_keys, "row_id", "rent", k=k, radius_m=radius_m
    ).toDF("row_id", "place", "comparable_row_id", "distance_m", "comparable_rent")


def fill_missing_coordinates(listings: DataFrame) -> DataFrame:
    """Impute raw listings' missing coordinates with address medians, falling back to location."""
    lookup_columns = ("address", "location")
    axes = ("latitude", "longitude")
    normalised_df = null_nans(listings).select(
        "row_id",
        *axes,
        *(normalize_key(column).alias(column) for column in lookup_columns),
    )
    lookup_keys_df = normalised_df.unpivot(
        ["row_id", *axes], list(lookup_columns), "source", "place"
    )
    missing_df = lookup_keys_df.filter(~has_coordinates()).drop(*axes)
    valid_df = lookup_keys_df.filter(is_valid_coordinate() & F.col("place").isNotNull())
    coordinates_df = valid_df.unpivot(
        ["source", "place"], list(axes), "axis", "degrees"
    )
    medians_df = (
        exact_median(coordinates_df, ["source", "place", "axis"], "degrees", "median")
        .groupBy("source", "place")
        .agg(
            *(
                F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
                for axis in axes
            )
        )
    )
    priority = F.when(
        has_coordinates(),
        F.array_position(F.lit(list(lookup_columns)), F.col("source")),
    )
    return (
        missing_df.join(stored(medians_df), ["source", "place"], "left")
        .groupBy("row_id")
        .agg(
            F.coalesce(F.min_by("source", priority), F.lit("none")).alias(
                "filled_from"
            ),
            *(F.min_by(axis, priority).alias(axis) for axis in axes),
        )
    )


# Job entry points that read their input tables from a data directory.


def run_rent_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent heat-map cells at three zoom levels."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return rent_map_grid(prepare_market_listings(listings))


def run_rental_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high listing density using only coordinates."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return find_hotspots(prepare_market_listings(listings))


def run_nearest_comparable_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest neighbours of the same type and bedroom count within 2 km."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return find_nearest_comparables(prepare_market_listings(listings))


def run_fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates from other listings with the same address or location."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    return fill_missing_coordinates(listings)
