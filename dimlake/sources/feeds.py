"""JSON feed definitions, and the staging step that cleans and casts their records."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dimlake.functions.numbers import lenient_cast
from dimlake.functions.text import clean_text
from dimlake.functions.times import epoch_ms_to_time

EPOCH_MS = "epoch_ms"


@dataclass(frozen=True)
class Field:
    """A field in a feed's schema.

    Attributes:
        name: The staged column name.
        type: A Spark type name, or ``EPOCH_MS`` for a timestamp in epoch milliseconds.
        json_name: The field name in the source JSON, if different from ``name``.
    """

    name: str
    type: str = "string"
    json_name: str | None = None

    @property
    def source(self) -> str:
        """The case-sensitive field name in the source JSON."""
        return self.json_name or self.name

    @property
    def raw_name(self) -> str:
        """The column name in raw records: the lowercased source field name."""
        return self.source.lower()


@dataclass(frozen=True)
class Feed:
    """A JSON Lines data source. Every field is read as a string and cast during staging.

    Attributes:
        name: Short name, used in reports.
        pattern: Glob for the feed's files, relative to an input root; ``*`` does not match ``/``.
        fields: Field definitions, in staged column order.
        essential: The field required for a record to be valid.
        rejection: The quarantine reason for records missing the required field.
    """

    name: str
    pattern: str
    fields: tuple[Field, ...]
    essential: str
    rejection: str = "no_key"

    @property
    def folder(self) -> str:
        """The feed's top-level directory under an input root."""
        return self.pattern.partition("/")[0]

    @property
    def view(self) -> str:
        """The SQL view name for the staged feed."""
        return f"stage_{self.folder}"

    @property
    def json_schema(self) -> StructType:
        return StructType(
            [StructField(field.source, StringType()) for field in self.fields]
        )

    @property
    def raw_names(self) -> list[str]:
        return [field.raw_name for field in self.fields]

    @property
    def staged_names(self) -> list[str]:
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        return self.fields[self.staged_names.index(name)]

    def covers(self, file_path: Column) -> Column:
        """Check whether a path, relative to the input root, matches the feed's pattern."""
        parts = (re.escape(part) for part in self.pattern.split("*"))
        return file_path.rlike("^" + "[^/]*".join(parts) + r"\z")


# Song catalog: path pattern under the input root, and staged schema.
SONG_FEED = Feed(
    name="song",
    pattern="song_data/*/*/*/*.json",
    fields=(
        Field("num_songs", "int"),
        Field("artist_id"),
        Field("artist_latitude", "double"),
        Field("artist_longitude", "double"),
        Field("artist_location"),
        Field("artist_name"),
        Field("song_id"),
        Field("title"),
        Field("duration", "double"),
        Field("year", "smallint"),
    ),
    essential="song_id",
    rejection="no_song_id",
)

# Activity log: path pattern under the input root, and staged schema.
LOG_FEED = Feed(
    name="log",
    pattern="log_data/*/*/*.json",
    fields=(
        Field("artist"),
        Field("auth"),
        Field("first_name", json_name="firstName"),
        Field("gender"),
        Field("item_in_session", "int", json_name="itemInSession"),
        Field("last_name", json_name="lastName"),
        Field("length", "double"),
        Field("level"),
        Field("location"),
        Field("method"),
        Field("page"),
        Field("registration", EPOCH_MS),
        Field("session_id", "bigint", json_name="sessionId"),
        Field("song"),
        Field("status"),
        Field("ts", EPOCH_MS),
        Field("user_agent", json_name="userAgent"),
        Field("user_id", "bigint", json_name="userId"),
    ),
    essential="ts",
    rejection="no_time",
)

FEEDS = (LOG_FEED, SONG_FEED)


def stage(
    raw_df: DataFrame,
    feed: Feed,
    *,
    carry: Sequence[str] = (),
    keep_blanks: bool = False,
) -> DataFrame:
    """Clean, cast and rename raw columns in a single projection, without dropping rows.

    Strings are trimmed. Blank strings and unparseable numbers become null.

    Args:
        carry: Additional columns of ``raw_df`` to pass through unchanged.
        keep_blanks: Keep blank strings after trimming instead of converting them to null.
    """
    return raw_df.select(
        *(_staged_column(field, keep_blanks) for field in feed.fields), *carry
    )


def clean_and_cast(
    raw_col: Column, data_type: str, keep_blanks: bool = False
) -> Column:
    """Clean a raw string column and cast it to ``data_type`` using the staging rules."""
    if data_type == "string":
        return F.trim(raw_col) if keep_blanks else clean_text(raw_col)
    if data_type == EPOCH_MS:
        return epoch_ms_to_time(raw_col)
    return lenient_cast(raw_col, data_type)


@cache
def _staged_column(field: Field, keep_blanks: bool) -> Column:
    return clean_and_cast(F.col(field.raw_name), field.type, keep_blanks).alias(
        field.name
    )
