"""Rematch stored plays against late-arriving catalog records.

Every job stores unmatched facts with their match key. Rematching therefore needs neither the log
nor a second table that could get out of sync with the fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimlake.model.facts import with_match_label
from dimlake.model.plays import MATCH_KEY, keyed_catalog, match_catalog
from dimlake.model.tables import REPAIRABLE_FACTS
from dimlake.operators.joins import lookup_join
from dimlake.operators.selection import distinct_rows
from dimlake.operators.sizing import fits_broadcast
from dimlake.plans.fact_store import FactStore
from dimlake.sources.lake import Lake
from dimlake.workspace import Scratch


def rematch_plays(lake: Lake, late_catalog: DataFrame) -> list[str]:
    """Match the stored unmatched plays against newly arrived, staged catalog records.

    A play that now matches is replaced by one "late" row per matching record, with new ids. All
    other rows keep their ids. Only months with a new match are rewritten, so a rerun is a no-op.
    Returns the rewritten partitions.
    """
    lake.recover(REPAIRABLE_FACTS)
    with Scratch(lake.spark) as scratch:
        catalog = late_catalog.select("artist_name", "title", "song_id", "artist_id")
        catalog = scratch.materialize(catalog)
        months = _months_to_repair(lake, catalog)
        if months:
            table = lake.as_stored(REPAIRABLE_FACTS, months)
            facts = lake.read_partitions(table, months)
            rematched = _rematch_plays(facts.filter(_is_unmatched()), catalog)
            FactStore(lake, table).replace_months(
                months, rematched, facts.filter(~_is_unmatched())
            )
    return months


def _is_unmatched() -> Column:
    return F.col("matched_in").eqNullSafe("none")


def _months_to_repair(lake: Lake, catalog: DataFrame) -> list[str]:
    unmatched = lake.read(REPAIRABLE_FACTS).filter(_is_unmatched())
    new_keys = keyed_catalog(catalog).select(*MATCH_KEY)
    if not fits_broadcast(new_keys):
        unmatched = distinct_rows(unmatched, *REPAIRABLE_FACTS.partition_by, *MATCH_KEY)
    # A shuffle join sees only one row per key and month, so skip sampling the facts for hot keys.
    matches = lookup_join(
        unmatched, new_keys, MATCH_KEY, "semi", sample_from=unmatched.limit(0)
    )
    return REPAIRABLE_FACTS.partitions_of(matches)


def _rematch_plays(unmatched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return newly matched plays as "late" rows with a null id, and the rest unchanged."""
    rematched = match_catalog(unmatched.drop("song_id", "artist_id"), catalog)
    id_if_unmatched = F.when(~F.col("matched"), F.col("songplay_id"))
    return with_match_label(
        rematched.withColumn("songplay_id", id_if_unmatched), "late"
    )
