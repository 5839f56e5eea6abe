"""Shared measure definitions that keep reports consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def n_plays() -> Column:
    """Count rows, including duplicate plays and multiple catalog matches."""
    return F.count("*").alias("n_plays")


def n_listeners() -> Column:
    """Return the exact distinct user count, excluding anonymous plays."""
    return F.count_distinct("user_id").alias("n_listeners")


def is_free() -> Column:
    return F.col("level") == "free"


def is_paid() -> Column:
    return F.col("level") == "paid"
