"""Exchange rates: downloads, the monthly USD rate table, and per-series history."""
