"""DataFrame size checks for broadcast joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DatetimeType,
    NumericType,
    StructField,
)

# Maximum decoded size of a DataFrame, as a multiple of the broadcast threshold.
_DECOMPRESSION_FACTOR = 16

_WORD_BYTES = 8
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DatetimeType)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast.

    Its estimated size must be within ``spark.sql.autoBroadcastJoinThreshold``. That estimate counts
    compressed bytes, and repeated rows compress to nearly nothing, so the decoded size is also
    checked unless the estimate is very small.
    """
    threshold = _get_broadcast_threshold(df)
    estimate = _estimated_bytes(df)
    if estimate > threshold:
        return False
    return (
        estimate <= threshold / _DECOMPRESSION_FACTOR
        or _decoded_bytes(df) <= threshold * _DECOMPRESSION_FACTOR
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a DataFrame that failed :func:`fits_broadcast`."""
    return (
        df.hint("merge") if _estimated_bytes(df) <= _get_broadcast_threshold(df) else df
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _decoded_bytes(df: DataFrame) -> int:
    variable_fields = (
        field
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    row_bytes = sum(
        map(_content_bytes, variable_fields), F.lit(_WORD_BYTES * (len(df.columns) + 1))
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _content_bytes(field: StructField) -> Column:
    data_type = field.dataType
    value = F.col(field.name)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH_TYPES
    ):
        return F.zeroifnull(F.array_size(value) * _WORD_BYTES)
    return F.zeroifnull(F.octet_length(value.cast("string")))
