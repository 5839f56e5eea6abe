"""Column helpers shared by the corpus operators."""

from collections.abc import Callable
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace; null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array for an associative operation in O(n log n).

    Appending one result at a time would copy the array once per element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def get_levels(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(values, lambda array: F.aggregate(get_levels(array), array, scan_step))


class Carried:
    """Passthrough columns, renamed by position to avoid collisions with intermediate columns."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.columns = [f"_carried{i}" for i in range(len(self._names))]
        self.frame = df.toDF(*self.columns)

    def __getitem__(self, name: str) -> Column:
        if name not in self._names:
            raise ValueError(
                f"the input needs a column {name!r}, but has {self._names}"
            )
        return F.col(self.columns[self._names.index(name)])

    def without(self, name: str) -> "Carried":
        """Return a copy with the same DataFrame that no longer passes ``name`` through."""
        result = copy(self)
        result.columns = [
            column
            for column, original in zip(self.columns, self._names)
            if original != name
        ]
        result._names = [original for original in self._names if original != name]
        return result

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the input columns and append ``result_cols``, replacing any of the same name."""
        replaced = {name.lower() for name in result_cols}
        pairs = zip(self.columns, self._names)
        restored = [
            F.col(column).alias(name)
            for column, name in pairs
            if name.lower() not in replaced
        ]
        return df.select(*restored, *result_cols)


def only(df: DataFrame, *names: str) -> DataFrame:
    """Select the first column with each name, even if names repeat or differ only in case."""
    passthrough = Carried(df)
    return passthrough.frame.select(*(passthrough[name].alias(name) for name in names))
