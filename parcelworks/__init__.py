"""Property-market data jobs on Apache Spark: valuations, rental listings and exchange rates."""

__version__ = "0.1.0"
