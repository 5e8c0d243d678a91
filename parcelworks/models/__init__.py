"""Statistical models of prices and rents.

Spark aggregates rows into summary statistics whose size depends only on the model's terms.
Anything that scales with the data, such as per-area or per-property effects, stays in DataFrames.
"""
