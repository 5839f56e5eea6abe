"""Quarantine invalid feed lines that a load would otherwise drop silently."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimlake.operators.selection import union_all
from dimlake.sources.feeds import Feed, stage
from dimlake.sources.json_lines import parse_lines
from dimlake.workspace import Scratch, run_concurrently


def validate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Stage each non-blank line of the feed's files and tag invalid ones with a rejection reason.

    ``reason`` is "malformed" if the line is not a JSON object, ``feed.rejection`` if the required
    field is missing, and null for a valid record. Only rejected lines retain ``line_text``.
    """
    parsed_df = parse_lines(lines.filter(feed.covers(F.col("file_path"))), feed)
    staged_df = stage(
        parsed_df, feed, carry=["file_path", "line_no", "line_text", "malformed"]
    )
    reason = F.when(F.col("malformed"), "malformed").when(
        F.col(feed.essential).isNull(), feed.rejection
    )
    return staged_df.withColumns(
        {"reason": reason, "line_text": F.when(reason.isNotNull(), F.col("line_text"))}
    ).drop("malformed")


def quarantine(lines: Mapping[Feed, DataFrame], output_root: str) -> DataFrame:
    """Split each feed's numbered lines into ``accepted/<feed>`` and ``quarantine/<feed>``.

    Accepted records are written in staged form. Rejected lines are written unchanged with their
    source location and rejection reason, then read back and returned. Each line is parsed once.
    Existing output is never overwritten, so each run needs its own ``output_root``.
    """
    spark = next(iter(lines.values())).sparkSession
    jobs = (
        partial(_split, lines_df, feed, output_root) for feed, lines_df in lines.items()
    )
    return union_all(run_concurrently(spark, *jobs))


def _split(lines: DataFrame, feed: Feed, output_root: str) -> DataFrame:
    spark = lines.sparkSession
    quarantine_path = f"{output_root}/quarantine/{feed.name}"
    with Scratch(spark) as scratch:
        validated_df = scratch.materialize(validate_lines(lines, feed))
        accepted_df = validated_df.filter(F.col("reason").isNull()).select(
            *feed.staged_names
        )
        accepted_df.write.parquet(f"{output_root}/accepted/{feed.name}")
        rejected_df = validated_df.filter(F.col("reason").isNotNull()).select(
            F.lit(feed.name).alias("feed"),
            "file_path",
            "line_no",
            "reason",
            "line_text",
        )
        rejected_df.write.parquet(quarantine_path)
    return spark.read.schema(rejected_df.schema).parquet(quarantine_path)
