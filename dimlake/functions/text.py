"""String cleaning and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_blank(text: Column) -> Column:
    """Return whether ``text`` contains anything but ASCII whitespace, or null for null input."""
    # All whitespace sorts below "!", so the comparison short-circuits the regex for most values.
    return (text >= "!") | text.rlike(r"\S")


def blank_to_null(text: Column) -> Column:
    """Replace strings that are empty or contain only ASCII whitespace with null."""
    return F.when(is_not_blank(text), text)


def clean_text(text: Column) -> Column:
    """Trim leading and trailing spaces, and replace blank strings with null."""
    return F.when(is_not_blank(text), F.trim(text))


def normalize_case(text: Column) -> Column:
    """Uppercase a name for comparison using full Unicode case mapping (sharp s becomes "SS")."""
    return F.upper(text)
