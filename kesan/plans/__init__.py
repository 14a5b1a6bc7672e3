"""Whole jobs: ingest batches, the warehouse build and reports. Each public
query function takes (spark, folder) and returns a DataFrame."""
