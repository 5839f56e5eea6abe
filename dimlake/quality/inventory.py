"""Inventory reports for input files and lake tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimlake.functions.numbers import sum_where
from dimlake.model.tables import FACT_SONGPLAYS, STAR_TABLES
from dimlake.operators.selection import has_keys, union_all
from dimlake.sources.feeds import Feed
from dimlake.sources.json_lines import scan_recursively
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table


def feed_files(
    spark: SparkSession, input_root: str, feed: Feed, subdir: str = ""
) -> DataFrame:
    """Recursively list JSON files that contain records, and whether each matches the feed's glob.

    ``n_keyed`` counts the records in which the feed's required field is not null.

    Args:
        subdir: Scan only this subdirectory, since the rest of the input root holds other feeds.
    """
    return (
        scan_recursively(spark, input_root, feed, subdir)
        .groupBy(F.lit(feed.name).alias("feed"), "file_path")
        .agg(
            F.count("*").alias("n_records"),
            F.count(feed.field(feed.essential).raw_name).alias("n_keyed"),
        )
        .withColumn("in_pattern", feed.covers(F.col("file_path")))
    )


def lake_summary(lake: Lake, tables: Sequence[Table] = STAR_TABLES) -> DataFrame:
    """Count the rows, keys, duplicate keys, partitions and matched plays of each stored table."""
    return union_all(_summarize_table(table, lake.read(table)) for table in tables)


def rows_by_month(
    lake: Lake, tables: Sequence[Table] = STAR_TABLES, *, keep_empty: bool = False
) -> DataFrame:
    """Count rows per table, year and month; year or month is null if the table lacks that column.

    Args:
        keep_empty: Include empty tables that have neither column, with a count of 0.
    """

    def count_rows(table: Table) -> DataFrame:
        group_cols = [name for name in ("year", "month") if name in table.names]
        period_cols = (
            (F.col(name) if name in group_cols else F.lit(None)).cast("int").alias(name)
            for name in ("year", "month")
        )
        counts = lake.read(table).groupBy(*group_cols).agg(F.count("*").alias("n_rows"))
        return counts.select(
            F.lit(table.name).alias("table_name"), *period_cols, "n_rows"
        )

    counts = union_all(map(count_rows, tables))
    return counts if keep_empty else counts.filter(F.col("n_rows") > 0)


def _summarize_table(table: Table, df: DataFrame) -> DataFrame:
    is_fact_table = table.name == FACT_SONGPLAYS.name
    grouping_sets = (
        [table.key, table.partition_by] if table.partition_by else [table.key]
    )
    groups = df.groupingSets(grouping_sets, *table.key, *table.partition_by).agg(
        (F.grouping(table.key[0]) == 0).alias("is_key"),
        F.count("*").alias("size"),
        F.count("song_id" if is_fact_table else F.lit(None)).alias("matched"),
    )
    is_key = F.col("is_key")
    return groups.agg(
        F.lit(table.name).alias("table_name"),
        sum_where(is_key, "size").alias("n_rows"),
        F.count_if(is_key & has_keys(*table.key)).alias("n_keys"),
        F.count_if(is_key & (F.col("size") > 1)).alias("n_duplicate_keys"),
        F.count_if(~is_key).alias("n_partitions"),
        F.when(F.lit(is_fact_table), sum_where(is_key, "matched")).alias("n_matched"),
    )
