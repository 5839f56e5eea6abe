"""Data sources and sinks: JSON feeds, their Parquet archive, and the data lake."""
