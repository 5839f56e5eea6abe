"""Detect changes that do not fail a load: schema drift, volume anomalies and refresh diffs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimlake.functions.numbers import sum_where
from dimlake.functions.times import day_of
from dimlake.operators.selection import drop_null_keys, union_all
from dimlake.sources.feeds import Feed
from dimlake.sources.layout import Table


def schema_drift(lines: DataFrame, feed: Feed) -> DataFrame:
    """Report the fields in a feed's files that its declared schema silently drops or flattens.

    ``finding`` is "wrong_case" for a declared name in another case, "unknown" for any other name,
    and "nested" for a declared field that holds an object or an array.
    """
    name = F.col("field")
    declared_names = [field.source for field in feed.fields]
    finding = (
        F.when(~F.lower(name).isin(feed.raw_names), "unknown")
        .when(~name.isin(declared_names), "wrong_case")
        .when(F.schema_of_variant("value").rlike("^(OBJECT|ARRAY)"), "nested")
    )
    record = F.try_variant_get(
        F.try_parse_json("line_text"), "$", "map<string, variant>"
    )
    fields = lines.filter(feed.covers(F.col("file_path"))).select(
        "file_path", F.explode(record).alias("field", "value")
    )
    return (
        drop_null_keys(fields.withColumn("finding", finding), "finding")
        .groupBy(F.lit(feed.name).alias("feed"), "field", "finding")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("file_path").alias("n_files"),
            F.min("file_path").alias("first_file"),
        )
    )


def volume_anomalies(
    events: DataFrame, weeks: int = 4, tolerance: float = 1.5, max_gap_days: int = 366
) -> DataFrame:
    """Compare daily event counts with the median of non-empty same weekdays within +/- ``weeks``.

    The result includes every day with events and the empty days between them. ``finding`` is
    "drop" or "spike" if a day deviates from the median by more than a factor of ``tolerance``. It
    is null for normal days and for days with fewer than two other days to compare with.

    Args:
        max_gap_days: Longer runs of empty days are attributed to bad timestamps rather than an
            outage, and are omitted.
    """
    days = (
        drop_null_keys(events, "ts").groupBy(day_of(F.col("ts")).alias("day")).count()
    )
    # This unpartitioned window holds only one row per day, however large the log is.
    gap = F.datediff(F.lead("day").over(Window.orderBy("day")), "day") - 1
    days = days.withColumn("gap", F.when(gap <= max_gap_days, gap).otherwise(0))

    offset = F.col("distance")
    actual = F.col("n_events")
    baseline = F.col("usual_events")
    weekly_offsets = F.sequence(F.lit(-7 * weeks), F.lit(7 * weeks), F.lit(7))
    in_baseline = F.array_contains(weekly_offsets, offset)
    daily_stats = (
        days.withColumn(
            "distance",
            F.explode(F.array_union(weekly_offsets, F.sequence(F.lit(0), "gap"))),
        )
        .groupBy(F.date_add("day", offset).alias("event_date"))
        .agg(
            sum_where(offset == 0, "count").alias("n_events"),
            F.median(F.when(in_baseline, F.col("count"))).alias("usual_events"),
            F.count_if(in_baseline & (offset != 0)).alias("peers"),
            F.bool_or(offset.between(0, F.col("gap"))).alias("in_log"),
        )
    )
    anomaly = F.when(actual * tolerance < baseline, "drop").when(
        actual > baseline * tolerance, "spike"
    )
    finding = F.when(F.col("peers") >= 2, anomaly).alias("finding")
    return daily_stats.filter("in_log").select("event_date", actual, baseline, finding)


def table_changes(
    old: Mapping[Table, DataFrame], new: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count the added, removed, changed and unchanged keys per table after a refresh.

    A key has changed if its rows differ in any value or in count. Use this to review a new lake
    before downstream consumers depend on it.
    """
    return union_all(_count_changes(table, old[table], new[table]) for table in new)


def _count_changes(table: Table, old: DataFrame, new: DataFrame) -> DataFrame:
    combined = union_all(
        df.select(*table.names, F.lit(is_new).alias("_new"))
        for df, is_new in ((old, False), (new, True))
    )
    row_counts = combined.groupBy(*table.names).agg(
        F.count_if(~F.col("_new")).alias("_before"), F.count_if("_new").alias("_after")
    )
    before, after = F.col("_before"), F.col("_after")
    change_type = (
        F.when(F.sum(before) == 0, "added")
        .when(F.sum(after) == 0, "removed")
        .when(F.bool_or(before != after), "changed")
        .otherwise("unchanged")
    )
    count_exprs = (
        F.count_if(F.col("_fate") == name).alias(f"n_{name}")
        for name in ("added", "removed", "changed", "unchanged")
    )
    key_changes = row_counts.groupBy(*table.key).agg(change_type.alias("_fate"))
    return key_changes.agg(F.lit(table.name).alias("table_name"), *count_exprs)
