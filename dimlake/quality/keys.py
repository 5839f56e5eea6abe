"""Primary key and foreign key checks."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dimlake.functions.numbers import sum_where
from dimlake.operators.selection import drop_null_keys, union_all
from dimlake.sources.layout import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyCheck:
    """The number of duplicate keys in a table, with the smallest one as an example."""

    n_duplicate_keys: int
    example: Row | None


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its row count, ``n_rows``. Null keys are included."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") > 1)
    )


def check_key(table: Table, df: DataFrame) -> KeyCheck:
    """Count a table's duplicate keys and log the result."""
    duplicates_df = duplicate_keys(df, table.key)
    result = KeyCheck(*duplicates_df.agg(F.count("*"), F.min(F.struct("*"))).first())
    if result.n_duplicate_keys:
        logger.warning(
            "%s has %d duplicate keys, such as %s",
            table.name,
            result.n_duplicate_keys,
            result.example.asDict(),
        )
    else:
        logger.info("%s has no duplicate keys", table.name)
    return result


def duplicate_key_report(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's duplicate keys as strings. Tables with unique keys produce no rows."""
    return union_all(
        duplicate_keys(df, table.key).select(
            F.lit(table.name).alias("table_name"),
            _key_as_string(table).alias("key_value"),
            "n_rows",
        )
        for table, df in tables.items()
    )


def matched_plays(facts_df: DataFrame) -> DataFrame:
    """Return the fact rows that matched a catalog song, as a sanity check on the lookup."""
    return drop_null_keys(facts_df, "song_id")


def foreign_key_report(
    facts_df: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count facts per dimension with a null, orphaned, uniquely matched or ambiguous foreign key.

    Facts are scanned once and aggregated by key before joining, so hot keys cannot skew the join.
    """

    def build_key_struct(table: Table) -> Column:
        return F.struct(
            F.lit(table.name).alias("dimension"), _key_as_string(table).alias("key")
        )

    foreign_keys_df = facts_df.select(
        F.inline(F.array(*map(build_key_struct, dimensions)))
    )
    dim_keys_df = union_all(
        dim_df.select(build_key_struct(table).alias("target")).select("target.*")
        for table, dim_df in dimensions.items()
    )
    key_counts_df = (
        foreign_keys_df.groupBy("dimension", "key")
        .agg(F.count("*").alias("n_facts"))
        .join(
            dim_keys_df.groupBy("dimension", "key").count(),
            ["dimension", "key"],
            "left",
        )
    )
    dim_counts_df = key_counts_df.groupBy("dimension").agg(
        sum_where(F.col("key").isNull(), "n_facts").alias("n_null"),
        sum_where(F.col("key").isNotNull() & F.col("count").isNull(), "n_facts").alias(
            "n_orphan"
        ),
        sum_where(F.col("count") == 1, "n_facts").alias("n_single"),
        sum_where(F.col("count") > 1, "n_facts").alias("n_ambiguous"),
    )
    dim_names = F.lit([table.name for table in dimensions])
    dim_names_df = facts_df.sparkSession.tvf.explode(dim_names).toDF("dimension")
    return dim_names_df.join(dim_counts_df, "dimension", "left").fillna(0)


def _key_as_string(table: Table) -> Column:
    key = F.col(table.key[0]) if len(table.key) == 1 else F.struct(*table.key)
    return key.cast("string")
