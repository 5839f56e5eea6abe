"""Data profiling for a feed's raw fields, before and after casting."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.functions.numbers import FLOATING_TYPES, sum_where
from dimlake.functions.text import is_not_blank
from dimlake.sources.feeds import Feed, clean_and_cast


def field_profile(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the missing, blank, padded, unparseable, valid and distinct values of each field.

    The feed is scanned once and pre-aggregated by field and raw value before the shuffle, so each
    distinct raw value is cast only once and the exact distinct counts run across the cluster.
    """
    text, value = F.col("text"), F.col("value")
    metrics = {
        "n_rows": F.lit(True),
        "n_missing": text.isNull(),
        "n_blank": ~is_not_blank(text),
        "n_padded": is_not_blank(text) & (text.startswith(" ") | text.endswith(" ")),
        "n_unreadable": is_not_blank(text) & value.isNull(),
        "n_valid": value.isNotNull(),
    }
    counts_df = (
        raw_df.select(F.posexplode(F.array(*feed.raw_names)).alias("pos", "text"))
        .groupBy("pos", "text")
        .count()
        .withColumn("value", _staged_text(feed, F.col("pos"), text))
        .groupBy("pos", "value")
        .agg(
            *(
                sum_where(condition, "count").alias(name)
                for name, condition in metrics.items()
            )
        )
        .groupBy("pos")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.count(value).alias("n_distinct")
        )
    )
    fields_df = raw_df.sparkSession.tvf.posexplode(F.lit(feed.staged_names)).select(
        "pos", F.lit(feed.name).alias("feed"), F.col("col").alias("field")
    )
    return fields_df.join(counts_df, "pos", "left").drop("pos").fillna(0)


def _staged_text(feed: Feed, position: Column, text: Column) -> Column:
    """Return the staged value of the field at ``position`` as a canonical string for comparison."""
    indices_by_type = defaultdict(list)
    for index, field in enumerate(feed.fields):
        indices_by_type[field.type].append(index)

    def normalize(data_type: str) -> Column:
        value = clean_and_cast(text, data_type)
        # Add zero to normalize -0.0 to 0.0; they are equal but would cast to different strings.
        return (value + 0 if data_type in FLOATING_TYPES else value).cast("string")

    return F.coalesce(
        *(
            F.when(position.isin(indices), normalize(dtype))
            for dtype, indices in indices_by_type.items()
        )
    )
