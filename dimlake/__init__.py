"""Build a star-schema Parquet data lake from a music service's raw JSON feeds with Apache Spark."""

__version__ = "0.1.0"
