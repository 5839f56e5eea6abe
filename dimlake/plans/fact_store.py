"""Fact table reads and writes, keeping play ids unique across all writes."""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dimlake.functions.times import time_literal
from dimlake.model.facts import with_play_ids
from dimlake.model.tables import FACT_SONGPLAYS, month_partition_path
from dimlake.operators.keys import with_unique_key
from dimlake.plans.suppression import drop_erased_users
from dimlake.sources.lake import Lake, IncompleteTableError, empty_frame
from dimlake.sources.layout import Table, arrange

_WHOLE_TABLE = "whole-table"
_FILE_LIST = StructType([StructField("file_path", StringType())])


class FactStore:
    """Writes fact rows to a lake, assigning a ``songplay_id`` to each new row.

    Ids are assigned in the task that first writes the row, so task retries cannot create duplicate
    ids. Each write starts above the id high-water mark, which is stored in a sidecar file so that
    later loads avoid a table scan. Plays of erased users are filtered out.

    A write can record a manifest of the log files it loads. The manifest takes effect together with
    the facts, so an interrupted job cannot leave a file loaded but unlisted, or vice versa.
    """

    def __init__(self, lake: Lake, table: Table = FACT_SONGPLAYS):
        self.lake = lake
        self.table = table
        self._note = f"{lake.path(table)}/_NEXT_ID"
        self._file_lists = f"{lake.path(table)}/_loaded"

    def read(self) -> DataFrame:
        return self.lake.read(self.table)

    def read_period(self, start: date | datetime, end: date | datetime) -> DataFrame:
        """Read the facts in ``[start, end)``, scanning only the matching month partitions."""
        if not self.lake.exists(self.table):
            raise IncompleteTableError(self.lake.path(self.table))
        months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
        requested = {
            month_partition_path(month // 12, month % 12 + 1) for month in months
        }
        partitions = [
            folder for folder in self.lake.partitions(self.table) if folder in requested
        ]
        month_start = F.make_date("year", "month", F.lit(1)).cast("timestamp_ntz")
        return self.lake.read_partitions(self.table, partitions).filter(
            (month_start < time_literal(end))
            & (F.col("start_time") >= time_literal(start))
            & (F.col("start_time") < time_literal(end))
        )

    def loaded_files(self) -> DataFrame:
        """Return the ``file_path`` of each log file already loaded into the table."""
        spark = self.lake.spark
        committed = {_WHOLE_TABLE, *self.lake.changes(self.table)}
        manifests = committed.intersection(self.lake.files.names(self._file_lists))
        if not manifests:
            return empty_frame(spark, _FILE_LIST)
        return spark.read.schema(_FILE_LIST).json(
            [f"{self._file_lists}/{name}" for name in manifests]
        )

    def overwrite(
        self,
        facts: DataFrame,
        *,
        repeatable_ids: bool = False,
        files: DataFrame | None = None,
    ) -> None:
        """Assign ids to ``facts`` and overwrite the whole table; see :func:`with_play_ids`."""
        if repeatable_ids:
            facts_with_ids = with_play_ids(
                drop_erased_users(self.lake, facts), repeatable=True
            )
            self.lake.write(self.table, facts_with_ids)
        else:
            self.lake.write(
                self.table, self._arranged_with_ids(facts, 1), arranged=True
            )
        self._list_files(files, _WHOLE_TABLE)

    def append_once(
        self, facts: DataFrame, load_name: str, files: DataFrame | None = None
    ) -> None:
        """Assign ids to ``facts`` and append them, unless ``load_name`` was already committed."""
        first_id = self._next_id()

        def on_staged(staged: DataFrame) -> None:
            self._note_next_id(first_id, staged)
            self._list_files(files, load_name)

        df = self._arranged_with_ids(facts, first_id)
        self.lake.append_once(
            self.table, df, load_name, arranged=True, on_staged=on_staged
        )

    def replace_months(
        self,
        partitions: Sequence[str],
        facts: DataFrame,
        retained_facts: DataFrame | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite partitions with ``facts`` (new ids) and ``retained_facts`` (existing ids).

        If ``facts`` has a ``songplay_id`` column, only rows with a null id are treated as new; the
        rest are retained with their existing ids.

        Args:
            check: Validates the staged rows before the commit, and can raise to abort the write.
        """
        first_id = self._next_id()
        has_ids = "songplay_id" in facts.columns
        df = drop_erased_users(
            self.lake, facts, F.isnull("songplay_id") if has_ids else None
        )
        df = with_unique_key(df, "songplay_id", first_id, fill=has_ids)
        if retained_facts is not None:
            df = df.unionByName(retained_facts)

        def on_staged(staged: DataFrame) -> None:
            if check:
                check(staged)
            self._note_next_id(first_id, staged)

        self.lake.replace_partitions(self.table, partitions, df, on_staged=on_staged)

    def _arranged_with_ids(self, facts: DataFrame, first_id: int) -> DataFrame:
        sorted_facts = arrange(
            drop_erased_users(self.lake, facts), self.table, order=["start_time"]
        )
        return with_unique_key(sorted_facts, "songplay_id", first_id)

    def _list_files(self, files: DataFrame | None, load_name: str) -> None:
        if files is not None:
            paths = files.select("file_path").distinct()
            paths.write.mode("overwrite").json(f"{self._file_lists}/{load_name}")

    def _next_id(self) -> int:
        if not self.lake.exists(self.table):
            return 1
        content = (
            self.lake.files.read_text(self._note)
            if self.lake.files.exists(self._note)
            else ""
        )
        # A trailing newline confirms that the sidecar file was fully written.
        return (
            int(content) if content.endswith("\n") else _next_songplay_id(self.read())
        )

    def _note_next_id(self, first_id: int, staged: DataFrame) -> None:
        self.lake.files.write_text(
            self._note, f"{max(first_id, _next_songplay_id(staged))}\n"
        )


def _next_songplay_id(facts: DataFrame) -> int:
    return (facts.agg(F.max("songplay_id")).first()[0] or 0) + 1
