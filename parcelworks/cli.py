"""Clean, publish and analyse property-market data on Spark."""

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from parcelworks.changes.register import EXPORT_BATCH_ID, PriceSummary
from parcelworks.fx.exchange_rates import HISTORY_START, build_usd_rates
from parcelworks.market.holdings import publish_holdings
from parcelworks.moderation.classifier import publish_ratings
from parcelworks.moderation.takedown import take_down
from parcelworks.operators.differences import table_diff
from parcelworks.plans.dashboard import DashboardModel
from parcelworks.plans.jobs import (
    query_saved_tables,
    run_fx_download_job,
    run_fx_job,
    run_rental_job,
    run_sales_job,
)
from parcelworks.plans.refresh import OUTPUTS, MarketRefresh
from parcelworks.rentals.cleaning import RentalRules
from parcelworks.reports import discover_reports
from parcelworks.sales.cleaning import SalesRules, prepare_dated_sales
from parcelworks.sales.prices import compute_price_benchmarks
from parcelworks.sources.deliveries import with_unknown_columns
from parcelworks.sources.extra_fields import save_with_extra_fields
from parcelworks.sources.inference import load_csv_table, with_inferred_columns
from parcelworks.sources.outputs import write_csv
from parcelworks.sources.saved_tables import SavedTables
from parcelworks.sources.tables import (
    LISTING_RECORD_SCHEMA,
    SCHEMAS,
    VALUATION_RECORD_SCHEMA,
)
from parcelworks.streaming.feeds import (
    CompletionTimes,
    CurrentRates,
    DailyStatusCounts,
    DistinctListings,
)
from parcelworks.streaming.job import FILE_OPTIONS, stream_files
from parcelworks.streaming.reviews import PostingReviews
from parcelworks.streaming.sales import (
    LiveAreaPrices,
    PriceAlerts,
    ValuationFileIngestion,
)
from parcelworks.workspace import SETTINGS, stored

Command = Callable[[SparkSession, argparse.Namespace], None]

# Streaming job name -> (job class, source table). File ingestion reads CSV, so it has no table.
STREAMS = {
    "valuation-files": (ValuationFileIngestion, None),
    "area-prices": (LiveAreaPrices, "valuations"),
    "distinct-listings": (DistinctListings, "rental_listings"),
    "current-rates": (CurrentRates, "fx_observations"),
    "status-counts": (DailyStatusCounts, "valuation_changes"),
    "completion-times": (CompletionTimes, "valuation_changes"),
}


def _resolve_input_schema(
    spark: SparkSession, args: argparse.Namespace, base_schema: str
) -> str:
    if args.infer_types:
        return with_inferred_columns(spark, args.input, base_schema)
    return (
        with_unknown_columns(spark, args.input, base_schema)
        if args.all_columns
        else base_schema
    )


def _sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build cleaned sales, the sales_data table and five reports from valuation CSV files."""
    rules = SalesRules(
        date_layout=args.date_layout,
        date_layouts=tuple(args.date_layouts),
        infinite_prices=not args.null_for_zero_area,
    )
    schema = _resolve_input_schema(spark, args, VALUATION_RECORD_SCHEMA)
    run_sales_job(
        spark, args.input, args.output, rules, schema, single_file=args.single_file
    )


def _run_rentals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the rental_data table, rent reports and cleaned listings from listing CSV files."""
    rules = RentalRules(cities=tuple(args.cities), min_rent=args.min_rent)
    schema = _resolve_input_schema(spark, args, LISTING_RECORD_SCHEMA)
    run_rental_job(spark, args.input, args.output, rules, schema)


def _run_fx(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the monthly exchange rate table from a Parquet observation archive or downloads."""
    if args.downloads:
        run_fx_download_job(spark, args.input, args.output, args.start, args.as_of)
    else:
        run_fx_job(spark.read.parquet(args.input), args.output, args.start, args.as_of)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish sales, rentals and rates from a data directory, resuming an interrupted refresh."""
    MarketRefresh(spark, args.input, args.output, args.id, args.as_of).run(args.only)


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish dashboard fact and dimension tables from a data directory and print their path."""
    valuations, listings, observations = (
        spark.read.parquet(f"{args.input}/{name}.parquet")
        for name in ("valuations", "rental_listings", "fx_observations")
    )
    rates = build_usd_rates(observations, as_of=args.as_of)
    print(DashboardModel(spark, args.output).refresh(valuations, listings, rates))


def _run_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the Parquet export or a batch of changes into the register and its price summary."""
    summary = PriceSummary(spark, args.output)
    input_df = spark.read.parquet(args.input)
    if args.batch == EXPORT_BATCH_ID:
        summary.load_export(input_df)
    else:
        summary.apply(args.batch, input_df)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    job_cls, source_table = STREAMS[args.job]
    if source_table is None:
        job = job_cls(spark, args.output, inbox=args.input)
        stream_df = stream_files(spark, args.input)
    else:
        reader = spark.readStream.schema(SCHEMAS[source_table]).options(**FILE_OPTIONS)
        job = job_cls(spark, args.output)
        stream_df = reader.parquet(args.input)
    job.start(stream_df, args.every).awaitTermination()


def _run_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Alert on price outliers in the change stream, using benchmarks computed from an export."""
    benchmarks = stored(
        compute_price_benchmarks(prepare_dated_sales(spark.read.parquet(args.export)))
    )
    schema = SCHEMAS["valuation_changes"]
    stream_df = (
        spark.readStream.schema(schema).options(**FILE_OPTIONS).parquet(args.input)
    )
    PriceAlerts(spark, args.output, benchmarks).start(
        stream_df, args.every
    ).awaitTermination()


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one report on a data directory and write the result to a new directory."""
    result = discover_reports()[args.name](spark, args.input)
    if args.csv:
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on tables saved by earlier jobs and write the result as CSV to a new directory."""
    write_csv(
        query_saved_tables(spark, args.input, args.statement, args.values), args.output
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into a table using an inferred schema, or a declared one plus extra fields."""
    if args.columns:
        save_with_extra_fields(spark, args.input, args.columns, args.name, args.output)
    else:
        loaded = load_csv_table(spark, args.input, args.name, args.output, args.share)
        loaded.describe().show(len(loaded.types), truncate=False)


def _run_delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete rows matching a condition from a saved table."""
    tables = SavedTables(spark, args.folder)
    tables.delete(args.table, args.where, args.values, save_as=args.save_as)


def _replace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or replace a table from a query over the saved tables, including the target itself."""
    SavedTables(spark, args.folder).replace_with(
        args.table, args.statement, args.values
    )


def _run_drop(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop a saved table if it exists and print the path to its retained data files."""
    if retained_path := SavedTables(spark, args.folder).drop(args.table):
        print(retained_path)


def _run_diff(spark: SparkSession, args: argparse.Namespace) -> None:
    """Diff two Parquet tables, writing rows whose occurrence counts differ to a new directory."""
    old_df, new_df = (
        spark.read.parquet(path).drop(*args.ignore) for path in (args.old, args.new)
    )
    table_diff(old_df, new_df, args.range_by).write.parquet(args.output)


def _run_holdings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish resold properties, for expansion in SQL, and their rates of return."""
    publish_holdings(spark, args.input, args.output)


def _run_takedown(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split Parquet listings into retained and removed sets based on their reviews."""
    take_down(
        spark.read.parquet(args.listings), spark.read.parquet(args.reviews), args.output
    )


def _run_rate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn from past reviews, rate all other listings, and measure that on later reviews."""
    listings, reviews = map(spark.read.parquet, (args.listings, args.reviews))
    publish_ratings(listings, reviews, args.output, args.cutoff)


def _run_match_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join the posting and review streams read from two directories."""
    job = PostingReviews(spark, args.output, lateness=dt.timedelta(args.lateness))
    events = job.from_folders(args.listings, args.reviews)
    if args.every:
        job.start(events, args.every).awaitTermination()
    else:
        job.catch_up(events)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    parser = argparse.ArgumentParser(prog="parcelworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *positional_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in positional_args or ("input", "output"):
            command.add_argument(arg_name)
        command.set_defaults(run=handler)
        return command

    sales = add_command("sales", _sales)
    rentals = add_command("rentals", _run_rentals)
    sales.add_argument(
        "--date-layout", help="a pattern or 'mixed'; default: the first date's"
    )
    sales.add_argument(
        "--date-layouts",
        nargs="+",
        default=SalesRules.date_layouts,
        help="patterns to choose from",
    )
    sales.add_argument(
        "--null-for-zero-area", action="store_true", help="no infinite prices"
    )
    sales.add_argument(
        "--single-file", action="store_true", help="also write clean_sales.csv"
    )
    rentals.add_argument("--cities", nargs="+", default=RentalRules.cities)
    rentals.add_argument(
        "--min-rent", type=float, default=RentalRules.min_rent, help="USD a year"
    )
    for command in (sales, rentals):
        extra_columns_group = command.add_mutually_exclusive_group()
        extra_columns_group.add_argument(
            "--all-columns",
            action="store_true",
            help="the input is one export with one header; pass its unknown columns through",
        )
        extra_columns_group.add_argument(
            "--infer-types",
            action="store_true",
            help="pass all files' unknown columns through, as numbers or dates where they are such",
        )

    fx = add_command("fx", _run_fx)
    refresh = add_command("refresh", _run_refresh)
    fx.add_argument(
        "--downloads", action="store_true", help="read series_id=<code> folders of CSV"
    )
    fx.add_argument("--start", type=dt.date.fromisoformat, default=HISTORY_START)
    refresh.add_argument(
        "--id", required=True, help="the same id resumes, a new one starts over"
    )
    refresh.add_argument("--only", nargs="+", choices=OUTPUTS, default=OUTPUTS)
    for command in (fx, refresh, add_command("dashboard", _run_dashboard)):
        command.add_argument(
            "--as-of", type=dt.date.fromisoformat, help="default: today"
        )

    changes = add_command("changes", _run_changes)
    changes.add_argument(
        "--batch", type=int, required=True, help="0 for the export, then rising"
    )

    stream = add_command("stream", _run_stream)
    alerts = add_command("alerts", _run_alerts)
    stream.add_argument("--job", required=True, choices=STREAMS)
    alerts.add_argument(
        "--export", required=True, help="the Parquet table of valuations"
    )
    match = add_command(
        "match-reviews", _run_match_reviews, "listings", "reviews", "output"
    )
    match.add_argument(
        "--lateness", type=float, default=14, help="days to wait for late rows"
    )
    for command in (stream, alerts, match):
        command.add_argument(
            "--every", help="such as '5 minutes'; default: catch up and stop"
        )

    add_command("takedown", _run_takedown, "listings", "reviews", "output")
    rate = add_command("rate", _run_rate, "listings", "reviews", "output")
    rate.add_argument(
        "--cutoff",
        type=dt.datetime.fromisoformat,
        required=True,
        help="learn from reviews before",
    )
    add_command("holdings", _run_holdings)

    load = add_command("load", _run_load)
    load.add_argument("--name", required=True, help="of the table")
    schema_group = load.add_mutually_exclusive_group()
    schema_group.add_argument(
        "--share", type=float, default=1.0, help="of values that must fit a type"
    )
    schema_group.add_argument(
        "--columns", help="such as 'id int, note string'; the rest is kept as text"
    )

    sql = add_command("sql", _run_sql)
    replace = add_command("replace", _replace, "folder", "table")
    delete = add_command("delete", _run_delete, "folder", "table")
    delete.add_argument("--where", required=True, help="an SQL condition")
    delete.add_argument("--save-as", help="a table to replace by the deleted rows")
    add_command("drop", _run_drop, "folder", "table")
    for command in (sql, replace):
        command.add_argument("--statement", required=True, help="over the saved tables")
    for command in (sql, replace, delete):
        command.add_argument(
            "--values", type=json.loads, default=[], help="a JSON list for the ?s"
        )

    diff = add_command("diff", _run_diff, "old", "new", "output")
    diff.add_argument("--ignore", nargs="+", default=[], help="columns not to compare")
    diff.add_argument(
        "--range-by", nargs="*", help="columns in which differences lie close"
    )

    report = add_command("report", _run_report)
    report.add_argument(
        "--name", required=True, choices=discover_reports(), metavar="REPORT"
    )
    report.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    subparsers.add_parser("list", help="List the reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in discover_reports().items():
            print(f"{name}: {report.__doc__}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("parcelworks").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"parcelworks {args.command}").config(
        map=SETTINGS
    )
    args.run(builder.getOrCreate(), args)
