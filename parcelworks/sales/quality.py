"""Data quality reports on raw valuations and the effects of cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions import (
    DATE_LAYOUTS,
    as_column,
    nan_to_null,
    columns_except,
    parse_date,
    tidy,
)
from parcelworks.operators.frames import profile_columns, null_nans, value_counts
from parcelworks.sales.cleaning import (
    DEFAULT_RULES,
    SalesRules,
    built_properties,
    prepare_dated_sales,
    resolve_date_format,
)
from parcelworks.sources.outputs import replace_parquet
from parcelworks.workspace import new_scratch_path


def count_categories(
    valuations: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Count raw types, subtypes and statuses before and after the subtype filter, in one pass."""

    def build_entry(stage: str, col_name: str, condition: Column) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            F.lit(col_name).alias("column_name"),
            F.when(condition, F.col(col_name)).alias("category"),
        )

    category_entries = F.array(
        build_entry("not_land", "property_type_en", F.lit(True)),
        build_entry("not_land", "property_sub_type_en", F.lit(True)),
        build_entry("kept_subtypes", "property_sub_type_en", rules.keeps_subtype()),
        build_entry("kept_subtypes", "row_status_code", rules.keeps_subtype()),
    )
    partial_counts = (
        valuations.filter(rules.keeps_type())
        .groupBy("property_type_en", "property_sub_type_en", "row_status_code")
        .count()
        .select(F.inline(category_entries), "count")
    )
    return value_counts(
        partial_counts, "category", "stage", "column_name", weight="count"
    )


def repair_dates(valuations: DataFrame) -> DataFrame:
    """Parse each date with the first matching format; flag it as ambiguous if formats disagree."""
    dates_by_format = {fmt: F.col(f"reading_{i}") for i, fmt in enumerate(DATE_LAYOUTS)}
    parsed = valuations.select(
        "row_id",
        *(
            parse_date("instance_date", fmt).alias(f"reading_{i}")
            for i, fmt in enumerate(DATE_LAYOUTS)
        ),
    )
    matching_formats = (
        F.when(date.isNotNull(), fmt) for fmt, date in dates_by_format.items()
    )
    dates = list(dates_by_format.values())
    return parsed.select(
        "row_id",
        F.coalesce(*matching_formats).alias("layout"),
        F.coalesce(*dates).alias("parsed_date"),
        (~F.least(*dates).eqNullSafe(F.greatest(*dates))).alias("ambiguous"),
    )


def rejected_valuations(
    valuations: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw rows rejected by cleaning, each with the first ``reason`` that applies."""
    date_format = resolve_date_format(valuations, rules).date_layout
    reason = (
        F.when(~rules.keeps_type(), "land")
        .when(~rules.keeps_subtype().eqNullSafe(True), "subtype")
        .when(F.col("instance_date").isNull(), "missing_date")
        .when(parse_date("instance_date", date_format).isNull(), "bad_date")
        .when(nan_to_null("actual_worth").isNull(), "missing_worth")
        .when(F.col("property_type_en").isNull(), "missing_type")
        .when(F.col("area_name_en").isNull(), "missing_area_name")
    )
    return valuations.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def quarantine_rejects(
    valuations: DataFrame, output_dir: str, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite ``<output_dir>/rejected_valuations``, partitioned by reason, and return its rows.

    Raises ``RuntimeError`` unless the quarantined and valid row counts sum to the input count.
    """
    rules = resolve_date_format(valuations, rules)
    rejected = rejected_valuations(valuations, rules)
    path = replace_parquet(rejected, output_dir, "rejected_valuations", "reason")
    quarantined = valuations.sparkSession.read.schema(rejected.schema).parquet(path)
    n_total, n_valid, n_rejected = (
        df.count()
        for df in (valuations, prepare_dated_sales(valuations, rules), quarantined)
    )
    if n_valid + n_rejected != n_total:
        raise RuntimeError(
            f"{n_valid} kept and {n_rejected} rejected rows are not the {n_total} read"
        )
    return quarantined


def find_area_spelling_variants(valuations: DataFrame) -> DataFrame:
    """Summarize the raw spelling variants of each normalized area name."""
    raw_name = F.col("area_name_en")
    count = F.col("count")
    spellings = valuations.filter(raw_name.isNotNull()).groupBy(raw_name).count()
    return (
        spellings.withColumn("area_name", tidy(raw_name))
        .groupBy("area_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.count("*").alias("spellings"),
            F.min_by(raw_name, F.struct(-count, raw_name)).alias("commonest_spelling"),
            F.sum(F.when(raw_name != F.col("area_name"), count).otherwise(0)).alias(
                "changed_rows"
            ),
        )
    )


def repeated_valuations(valuations: DataFrame) -> DataFrame:
    """Find duplicate procedure numbers; ``versions == 1`` indicates exact duplicates."""
    keyed = null_nans(valuations).filter(F.col("procedure_number").isNotNull())
    versions = keyed.groupBy(*map(as_column, columns_except(keyed, ["row_id"]))).agg(
        F.count("*").alias("copies"),
        F.min("row_id").alias("earliest"),
        F.max("row_id").alias("latest"),
    )
    procedures = versions.groupBy("procedure_number").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("earliest").alias("first_row_id"),
        F.max("latest").alias("last_row_id"),
        F.min_by("actual_worth", "earliest").alias("first_worth"),
        F.max_by("actual_worth", "latest").alias("last_worth"),
    )
    return procedures.filter(F.col("copies") > 1)


def incomplete_share_by_year(
    valuations: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Count incomplete valuations per year, and how many of them have a null ``actual_worth``."""
    is_incomplete = rules.is_incomplete()
    is_incomplete_without_worth = is_incomplete & F.col("actual_worth").isNull()
    return (
        built_properties(valuations, rules)
        .groupBy(F.year("instance_date").alias("year"))
        .agg(
            F.count("*").alias("valuations"),
            F.count_if(is_incomplete).alias("incomplete"),
            (F.count_if(is_incomplete) / F.count("*")).alias("incomplete_share"),
            F.count_if(is_incomplete_without_worth).alias("incomplete_without_worth"),
        )
    )


# Job entry points that read their input tables from a data directory.


def run_sales_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count types, subtypes and statuses before and after the subtype filter."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return count_categories(valuations)


def run_mixed_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format valuation dates and flag those with an ambiguous day/month order."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return repair_dates(valuations)


def run_sales_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the valuations rejected by cleaning and read them back with their reasons."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    quarantined = quarantine_rejects(valuations, new_scratch_path(spark, "sales"))
    return quarantined.select("row_id", "procedure_number", "instance_date", "reason")


def run_valuation_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, cardinality, skew and maximum string length."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return profile_columns(valuations.drop("row_id"))


def run_area_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw spelling variants of each normalized area name."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return find_area_spelling_variants(valuations)


def run_repeated_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valuations exported more than once, as exact duplicates or as restatements."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return repeated_valuations(valuations)


def run_incomplete_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete valuations per year, and how many of them have a null ``actual_worth``."""
    valuations = spark.read.parquet(f"{data_dir}/valuations.parquet")
    return incomplete_share_by_year(valuations)
