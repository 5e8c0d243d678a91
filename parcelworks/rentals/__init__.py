"""Rental listings: cleaning, data quality, rent statistics, maps and supply."""
