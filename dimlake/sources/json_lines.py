"""Read JSON Lines files with an explicit schema.

The schema is never inferred. Blank lines are skipped, and a line that is not exactly one JSON
object produces a row of nulls. Field names are case-sensitive, unknown fields are ignored, and
non-string values are returned as JSON text. A path or glob that matches nothing raises an error.

Spark's JSON reader accepts trailing content after an object, while :func:`parse_lines` is strict
but several times slower. A cheap text scan therefore finds the files with such lines first, and
only those files fall back to the strict parser. Both parsers otherwise produce the same values.
"""

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dimlake.operators.joins import lookup_join
from dimlake.sources.feeds import Feed, stage
from dimlake.sources.text_files import FileSet, absolute_path, relative_path
from dimlake.workspace import materialize

_CORRUPT_RECORD_COLUMN = "_unparsed"
_BYTE_ORDER_MARK = "\ufeff"
_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"
_MAX_EXACT_NESTING_DEPTH = 4

# If more files than this need strict parsing, use the strict parser for all files.
_MAX_EXPLICIT_PATHS = 1000


def read_json(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read JSON Lines files from a path, a glob, or a list of either."""
    return _read_json_records(FileSet(spark, paths), schema).drop("_path")


def read_records(
    spark: SparkSession, paths: str | Sequence[str], feed: Feed
) -> DataFrame:
    """Read a feed's raw records as string columns from a path, a glob, or a list of either."""
    return read_json(spark, paths, feed.json_schema).toDF(*feed.raw_names)


def scan_feed(spark: SparkSession, input_root: str, feed: Feed) -> DataFrame:
    """Read raw records from the files matching the feed's pattern under ``input_root``."""
    return read_records(spark, f"{input_root}/{feed.pattern}", feed)


def stage_feed(
    spark: SparkSession, input_root: str, feed: Feed, *, keep_blanks: bool = False
) -> DataFrame:
    """Read, clean and cast the feed's records under ``input_root``."""
    return stage(scan_feed(spark, input_root, feed), feed, keep_blanks=keep_blanks)


def stage_files(
    spark: SparkSession,
    input_root: str,
    feed: Feed,
    paths: Sequence[str] = (),
    *,
    known: DataFrame | None = None,
    keep_blanks: bool = False,
) -> DataFrame:
    """Return staged records with their source ``file_path``, relative to ``input_root``.

    Args:
        paths: Paths or globs to read instead of the feed's default pattern.
        known: The ``file_path`` values of files that can be skipped. This is only an optimization;
            some of their records may still be returned.
    """
    root = absolute_path(spark, input_root)
    # Collects one path per file, which is no more than Spark's own file listing holds.
    skip_paths = (
        ()
        if known is None
        else {posixpath.join(root, path) for (path,) in known.collect()}
    )
    files = FileSet(spark, paths or f"{input_root}/{feed.pattern}", skip_paths)
    raw_df = _read_json_records(files, feed.json_schema).toDF(*feed.raw_names, "_path")
    raw_df = raw_df.withColumn(
        "file_path", relative_path(spark, input_root, F.col("_path"))
    )
    return stage(raw_df, feed, carry=["file_path"], keep_blanks=keep_blanks)


def stage_json(
    spark: SparkSession, paths: str | Sequence[str], feed: Feed, view: str | None = None
) -> DataFrame:
    """Read, clean and cast a feed's records, and register them as the temp view ``view``."""
    staged_df = stage(read_records(spark, paths, feed), feed)
    staged_df.createOrReplaceTempView(view or feed.view)
    return staged_df


def scan_recursively(
    spark: SparkSession,
    root: str,
    feed: Feed,
    subdir: str = "",
    extension: str = "json",
) -> DataFrame:
    """Recursively read raw records from files with ``extension`` under ``root`` or its ``subdir``.

    ``file_path`` holds each record's source file, relative to ``root``.
    """
    records_df = _read_json_records(
        FileSet(spark, f"{root}/{subdir}/**/*.{extension}"), feed.json_schema
    )
    file_path = relative_path(spark, root, F.col("_path")).alias("file_path")
    return records_df.toDF(*feed.raw_names, "_path").select(file_path, *feed.raw_names)


def read_numbered_lines(spark: SparkSession, input_root: str, feed: Feed) -> DataFrame:
    """Read the feed's files as text, with ``file_path``, 1-based ``line_no`` and ``line_text``.

    Large files are still read in parallel: each input split is numbered independently, then offset
    by the line count of the preceding splits.
    """
    lines_df = FileSet(spark, f"{input_root}/{feed.pattern}").lines().drop("_modified")
    lines_df = materialize(
        lines_df.withColumn("serial", F.monotonically_increasing_id())
    )
    splits_df = lines_df.groupBy("_path", "_split").agg(
        F.count("*").alias("size"), F.min("serial").alias("start")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("_path").orderBy("_split")
    ) - F.col("size")
    offsets_df = splits_df.select(
        "_path",
        "_split",
        relative_path(spark, input_root, F.col("_path")).alias("file_path"),
        (lines_before - F.col("start") + 1).alias("shift"),
    )
    return lookup_join(
        lines_df, materialize(offsets_df), ["_path", "_split"], "inner"
    ).select(
        "file_path", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Drop blank lines, parse ``line_text`` into raw fields, and add a ``malformed`` flag."""
    record = F.col("_record")
    return _with_parsed_record(lines_df, feed.json_schema).select(
        *lines_df.columns,
        *(record[field.source].alias(field.raw_name) for field in feed.fields),
        (record.isNull() | record[_CORRUPT_RECORD_COLUMN].isNotNull()).alias(
            "malformed"
        ),
    )


def _read_json_records(files: FileSet, schema: StructType) -> DataFrame:
    """Read the schema's fields and the source ``_path`` of each record."""
    lines_df = files.lines()
    line = _line_without_bom()
    record = _parse_json(line, schema)
    has_trailing_data = F.when(
        ~_is_single_json_value(line),
        record.isNotNull() & record[_CORRUPT_RECORD_COLUMN].isNull(),
    )
    affected_paths = (
        lines_df.filter(has_trailing_data)
        .select("_path")
        .distinct()
        .take(_MAX_EXPLICIT_PATHS + 1)
    )

    permissive_df = files.scan("json", schema, mode="PERMISSIVE").select(
        *schema.names, "_path"
    )
    if not affected_paths:
        return permissive_df
    is_affected = F.col("_path").isin([path for (path,) in affected_paths])
    use_strict = (
        is_affected if len(affected_paths) <= _MAX_EXPLICIT_PATHS else F.lit(True)
    )
    strict_df = _with_parsed_record(lines_df.filter(use_strict), schema).select(
        "_record.*", "_path"
    )
    return permissive_df.filter(~use_strict).union(
        strict_df.drop(_CORRUPT_RECORD_COLUMN)
    )


def _with_parsed_record(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Drop blank lines and add a parsed ``_record``, whose fields are null for malformed lines."""
    text = F.col("line_text")
    line = _line_without_bom()
    record = _parse_json(_quote_raw_values(line, schema), schema)
    validated_record = F.when(
        F.is_valid_utf8(line) & _is_single_json_value(line), record
    )
    # Wrap the parser in explode so it runs once per line, however many filters use its fields.
    non_blank_df = lines_df.filter((text >= "!") | text.rlike(r"[^ \t]"))
    return non_blank_df.withColumn("_record", F.explode(F.array(validated_record)))


def _line_without_bom() -> Column:
    text = F.col("line_text")
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def _parse_json(line: Column, schema: StructType) -> Column:
    return F.from_json(
        line,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def _is_single_json_value(line: Column) -> Column:
    """Check that nothing follows the line's first JSON value, with a fast path for flat objects."""
    is_flat = F.octet_length(F.substring_index(line, "}", 1)) + 1 >= F.octet_length(
        line
    )
    is_flat &= ~line.contains("[")
    return is_flat | F.json_array_length(
        F.concat(F.lit("["), line, F.lit(",0]"))
    ).eqNullSafe(2)


def _quote_raw_values(line: Column, schema: StructType) -> Column:
    """Quote floats and nested values in string fields so ``from_json`` does not reformat them."""
    names = "|".join(
        re.escape(field.name) for field in schema if field.dataType == StringType()
    )
    nested = "(?!)"
    for _ in range(_MAX_EXACT_NESTING_DEPTH):
        nested = rf"""[{{\[](?:"[^"'\\]*+"|[^"'\\{{}}\[\]\t]++|{nested})*+[}}\]]"""
    value = rf"\s*+({_FLOAT_PATTERN}|{nested})(?=\s*+[,}}])"
    return F.regexp_replace(
        line, rf':(?={value})(?<="(?:{names})"\s{{0,9}}:)\s*+\1', ":'$1'"
    )
