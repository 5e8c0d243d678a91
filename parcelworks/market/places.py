"""Fuzzy matching of portal location names to registry area names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions import normalize_key
from parcelworks.operators.frames import first_per_key
from parcelworks.workspace import materialize

LONG_NAME_THRESHOLD = 48


# Exact edit-distance join, implemented as an equi-join.
#
# Two names within ``d`` edits can be made equal by deleting at most ``d`` characters from each, so
# short names are joined on their deletion variants. Only near-identical names share a variant, even
# when many have a word in common. Long names have too many variants and use substring keys instead:
# one of the right name's ``d + 1`` segments must appear unchanged in the left name, at nearly the
# same position.


def _deletion_variant_keys(names: DataFrame, max_edits: int) -> DataFrame:
    """Generate a join ``key`` per variant of ``text`` with up to ``max_edits`` deletions."""
    variants = names.withColumns({"key": F.col("text"), "gap": F.length("text") + 1})
    for _ in range(max_edits):
        # Deleting from right to left visits each set of positions once; position 0 deletes nothing.
        positions = F.sequence(F.lit(0), F.greatest(F.col("gap") - 1, F.lit(0)))
        shortened_key = F.when(F.col("gap") > 0, F.overlay("key", F.lit(""), "gap", 1))
        variants = variants.withColumn("gap", F.explode(positions))
        variants = variants.withColumn("key", shortened_key.otherwise(F.col("key")))
    return variants.select("text", F.xxhash64("key").alias("key"))


def _substring_keys(names: DataFrame, max_edits: int, tolerance: int) -> DataFrame:
    """Generate a join ``key`` per segment, varying offset and total length within ``tolerance``."""

    def explode_range(low: int, high: int) -> Column:
        return F.explode(F.sequence(F.lit(low), F.lit(high)))

    length = F.length("text") + F.col("longer")
    width = F.floor(length / (max_edits + 1)).cast("int")
    segment = F.substring("text", F.col("piece") * width + F.col("shift") + 1, width)
    return (
        names.withColumn("longer", explode_range(-tolerance, tolerance))
        .withColumn("shift", explode_range(-tolerance, tolerance))
        .withColumn("piece", explode_range(0, max_edits))
        .select("text", F.xxhash64(length, "piece", segment).alias("key"))
    )


def edit_distance_join(left: DataFrame, right: DataFrame, max_edits: int) -> DataFrame:
    """Find all pairs within Levenshtein distance ``max_edits``, measured in code points.

    Both inputs must have a ``text`` column. Returns distinct ``left, right, edit_distance`` rows.
    """

    def build_keys(names: DataFrame, tolerance: int, alias: str) -> DataFrame:
        # A fixed partition count stops Spark from coalescing the names into a few tasks based on
        # their size before the explode.
        num_partitions = int(
            names.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        texts = names.select("text").repartition(num_partitions, "text").distinct()
        deletion_keys = _deletion_variant_keys(
            texts.filter(F.length("text") <= LONG_NAME_THRESHOLD + tolerance), max_edits
        )
        substring_keys = _substring_keys(
            texts.filter(F.length("text") > LONG_NAME_THRESHOLD - tolerance),
            max_edits,
            tolerance,
        )
        return deletion_keys.union(substring_keys).withColumnRenamed("text", alias)

    # Spark's size estimate also ignores the explode, so hint a merge join to prevent a broadcast.
    candidates = build_keys(left, max_edits, "left").join(
        build_keys(right, 0, "right").hint("merge"), "key"
    )
    distance = F.levenshtein("left", "right", max_edits)
    matches = candidates.filter(distance >= 0).select("left", "right").distinct()
    return matches.withColumn("edit_distance", distance)


# Matching portal location names to registry area names.


def _count_normalized_names(df: DataFrame, column: str) -> DataFrame:
    """Count rows per normalized name, normalizing each distinct raw value only once."""
    raw_counts = df.groupBy(column).count()
    counts = raw_counts.groupBy(normalize_key(column).alias(column)).agg(
        F.sum("count").alias("rows")
    )
    return (
        materialize(counts)
        .filter(F.col(column).isNotNull())
        .withColumn("text", F.lower(column))
    )


def match_locations(
    listings: DataFrame, valuations: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each location to the closest area name within ``max_edits``, ignoring case.

    Ties go to the name with more valuations, which is more likely to be the correct spelling.
    """
    locations = _count_normalized_names(listings, "location")
    areas = _count_normalized_names(valuations, "area_name_en")
    # Most locations match an area exactly and can skip the fuzzy join, as no area can be closer.
    text = F.col("text")
    exact_matches = areas.select(
        text.alias("left"), text.alias("right"), F.lit(0).alias("edit_distance")
    )
    fuzzy_matches = edit_distance_join(
        locations.join(areas, "text", "left_anti"), areas, max_edits
    )
    candidates = (
        exact_matches.union(fuzzy_matches)
        .join(areas.withColumnRenamed("text", "right"), "right")
        .select(
            F.col("left").alias("text"),
            "edit_distance",
            (-F.col("rows")).alias("rarity"),
            "area_name_en",
        )
    )
    best_matches = first_per_key(
        candidates, ["text"], ["edit_distance", "rarity", "area_name_en"]
    )
    return locations.join(best_matches, "text", "left").select(
        "location", "area_name_en", "edit_distance"
    )


# Job entry points.


def run_location_area_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each portal location to its registry area name, tolerating minor misspellings."""
    listings = spark.read.parquet(f"{data_dir}/rental_listings.parquet")
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return match_locations(listings, valuations)
