"""Read every file that matches a glob pattern, including those with names Spark doesn't support.

Spark silently skips names that start with ``_`` or ``.``, and fails on names that contain a colon.
Executors first copy these files to the shared directory under safe names, so that the same reader
handles all files. Other files are read in place.
"""

import logging
import posixpath
import re
import shutil
import uuid
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimlake.filesystem import FileSystem
from dimlake.operators.selection import union_all
from dimlake.workspace import new_app_temp_path

logger = logging.getLogger(__name__)

LINE_SCHEMA = "line_text string"

# Matches relative paths that Spark may skip or fail on.
UNSUPPORTED_PATH_PATTERN = "(^|/)[_.]|:"

_WILDCARD = re.compile(r"[*?\[\]{}\\]")
_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"

# Copies are stored at <any directory>/_MIRROR_DIR/<original path>. Each path segment is prefixed
# with "~", which also replaces the "%" of percent-encoding.
_MIRROR_DIR = "renamed-for-spark"


@dataclass(frozen=True)
class FileListing:
    """Qualified paths matching a pattern, split into those Spark can read directly and the rest.

    If ``folders`` is not empty, filtering those directories by the pattern's last segment selects
    exactly the same files.
    """

    plain: list[str]
    refused: list[str]
    folders: list[str]


class FileSet:
    """The files that match one or more glob patterns.

    In addition to Hadoop's wildcards, a pattern may end in ``**/name`` to match recursively. A
    pattern that matches nothing is an error, unless it has this recursive form.

    Args:
        skip: Absolute paths to skip. They are still read if Arrow cannot list the filesystem.
    """

    def __init__(
        self,
        spark: SparkSession,
        patterns: str | Sequence[str],
        skip: Container[str] = (),
    ):
        self.spark = spark
        self._skip = skip
        self._loads = list(
            map(self._load, [patterns] if isinstance(patterns, str) else patterns)
        )

    def scan(self, file_format: str, schema: StructType | str, **options) -> DataFrame:
        """Read the files, adding the columns from :func:`with_file_metadata`."""
        return union_all(
            with_file_metadata(
                self.spark.read.load(
                    format=file_format, schema=schema, **load_args, **options
                )
            )
            for load_args in self._loads
        )

    def lines(self) -> DataFrame:
        """Read each line as ``line_text``, adding the columns from :func:`with_file_metadata`."""
        return self.scan("text", LINE_SCHEMA)

    def _wanted(self, files: list[str]) -> list[str]:
        return [file for file in files if _strip_scheme(file) not in self._skip]

    def _load(self, pattern: str) -> dict:
        listing = list_files(self.spark, pattern)
        supported = self._wanted(listing.plain)
        unsupported = self._wanted(listing.refused)
        if listing.refused or len(supported) < len(listing.plain):
            copies = copy_with_safe_names(
                self.spark, unsupported, new_app_temp_path(self.spark)
            )
            return {
                "path": [_WILDCARD.sub(r"\\\g<0>", path) for path in supported + copies]
            }
        base_dir, recursive_marker, name_glob = pattern.rpartition("/**/")
        if recursive_marker:
            return {
                "path": base_dir,
                "recursiveFileLookup": True,
                "pathGlobFilter": name_glob,
            }
        if listing.folders:
            # Passing the glob would make Spark launch a task per file just to list it again.
            directories = [
                _WILDCARD.sub(r"\\\g<0>", directory) for directory in listing.folders
            ]
            return {"path": directories, "pathGlobFilter": posixpath.basename(pattern)}
        return {"path": pattern}


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the source file's ``_path``, ``_split`` offset and ``_modified`` time to a file scan.

    The path is absolute, and refers to the original for copied files. Filters on it prune files.
    """
    uri = F.col("_metadata.file_path")
    encoded_path = F.regexp_replace(uri, _SCHEME_AND_HOST, "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    mirror_path = F.replace(
        F.substring_index(uri, f"/{_MIRROR_DIR}", -1), F.lit("/~"), F.lit("/")
    )
    original_path = F.when(
        uri.contains(f"/{_MIRROR_DIR}/~"),
        F.url_decode(F.translate(mirror_path, "~", "%")),
    )
    return df.select(
        "*",
        original_path.otherwise(path).alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("_modified"),
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme or host, as in the ``_path`` column."""
    return _strip_scheme(FileSystem(spark, path).qualified(path))


def relative_path(spark: SparkSession, root: str, path: Column) -> Column:
    """Make an absolute path relative to ``root``. Paths outside ``root`` are unchanged."""
    prefix = absolute_path(spark, root).rstrip("/") + "/"
    return F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)


def list_files(spark: SparkSession, pattern: str) -> FileListing:
    """List matching files with Arrow, including hidden ones. On failure, warn and list none."""
    wildcard = _WILDCARD.search(pattern)
    prefix_len = pattern.rfind("/", 0, wildcard.start() if wildcard else None) + 1
    base_uri = (
        FileSystem(spark, pattern[:prefix_len] or ".")
        .qualified(pattern[:prefix_len] or ".")
        .rstrip("/")
    )
    try:
        arrow_fs, base_path = fs.FileSystem.from_uri(_arrow_uri(base_uri))
        selector = fs.FileSelector(
            base_path, allow_not_found=True, recursive="/" in pattern[prefix_len:]
        )
        files = (file for file in arrow_fs.get_file_info(selector) if file.is_file)
        paths = [file.path[len(base_path) + 1 :] for file in files]
    except (pa.ArrowException, OSError) as error:
        logger.warning(
            "files in %s named _* or .* cannot be looked for: %s", base_uri, error
        )
        paths = []

    matches = sorted(filter(_glob_to_regex(pattern[prefix_len:]).fullmatch, paths))
    parents = _parent_folders(pattern[prefix_len:], matches, paths)
    listing = FileListing([], [], [f"{base_uri}/{parent}" for parent in parents])
    for path in matches:
        unsupported = re.search(UNSUPPORTED_PATH_PATTERN, path)
        (listing.refused if unsupported else listing.plain).append(f"{base_uri}/{path}")
    return listing


def copy_with_safe_names(
    spark: SparkSession, files: Sequence[str], target_dir: str
) -> list[str]:
    """Copy files missing from ``target_dir`` on the executors, and return every copy's path."""

    def copy_files(uri_pairs: Iterator[Row]) -> None:
        for pair in uri_pairs:
            (source_fs, source), (target_fs, target) = map(fs.FileSystem.from_uri, pair)
            if not target_fs.get_file_info(target).is_file:
                temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}"
                target_fs.create_dir(posixpath.dirname(target))
                with source_fs.open_input_stream(source, None) as input_stream:
                    with target_fs.open_output_stream(temp_path, None) as output_stream:
                        shutil.copyfileobj(input_stream, output_stream)
                target_fs.move(temp_path, target)

    mirror_root = f"{FileSystem(spark, target_dir).qualified(target_dir)}/{_MIRROR_DIR}"
    copies = [mirror_root + _encode_safe_path(_strip_scheme(file)) for file in files]
    if files:
        uris = {
            "source": list(map(_arrow_uri, files)),
            "target": list(map(_arrow_uri, copies)),
        }
        spark.createDataFrame(pa.table(uris)).foreachPartition(copy_files)
    return copies


def _parent_folders(
    pattern: str, matches: Sequence[str], all_paths: Sequence[str]
) -> list[str]:
    """Return the matches' parent directories, or none if Spark might read other files from them.

    Spark can interpret a subdirectory as a partition or a streaming metadata log, and it reads the
    files in any directory whose own name matches the pattern.
    """
    if "/" not in pattern or re.search(r"[\[{\\]|\*\*", pattern):
        return []
    depth = pattern.count("/") + 1
    regex = _glob_to_regex(pattern)
    for path in all_paths:
        *dir_names, rest = path.split("/", depth)
        if len(dir_names) == depth and (
            regex.fullmatch("/".join(dir_names))
            or re.search("[=:]|^_", f"{dir_names[-1]}/{rest}")
        ):
            return []
    return sorted(set(map(posixpath.dirname, matches)))


def _strip_scheme(path: str) -> str:
    return re.sub(_SCHEME_AND_HOST, "", path)


def _encode_safe_path(path: str) -> str:
    return quote(path).replace("~", "%7E").replace("%", "~").replace("/", "/~")


def _arrow_uri(path: str) -> str:
    return quote(re.sub("^s3[an]:", "s3:", path), "/:@")


def _glob_to_regex(pattern: str) -> re.Pattern:
    def translate_token(match: re.Match) -> str:
        token = match[0]
        if token[0] == "[" and len(token) > 1:
            return token.replace("[!", "[^")
        if token[0] == "{" and len(token) > 1:
            return f"(?:{'|'.join(_glob_to_regex(x).pattern for x in token[1:-1].split(','))})"
        return {"**/": "(?:.*/)?", "*": "[^/]*", "?": "[^/]"}.get(
            token, re.escape(token[-1])
        )

    return re.compile(
        re.sub(r"\*\*/|\[.+?\]|\{.*?\}|\\?.", translate_token, pattern), re.DOTALL
    )
