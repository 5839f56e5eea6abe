"""Cleaning transformations applied to every string column of a DataFrame."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.functions.text import blank_to_null


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column, preserving tabs and newlines."""
    return _map_strings(df, F.trim)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace strings that are empty or contain only ASCII whitespace with null."""
    return _map_strings(df, blank_to_null)


def _map_strings(df: DataFrame, func: Callable[[Column], Column]) -> DataFrame:
    escaped = {
        name: name.replace("`", "``") for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(
        {name: func(F.col(f"`{ident}`")) for name, ident in escaped.items()}
    )
