"""Sale valuations: cleaning, data quality and price statistics."""
