"""Attribute subscription upgrades to the adverts that preceded them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimlake.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
    time_bucket_index,
)
from dimlake.operators.selection import drop_null_keys
from dimlake.sources.lake import Lake
from dimlake.sources.layout import Table
from dimlake.streaming.tallies import IncrementalAggregationJob


class AdvertUpgrades(IncrementalAggregationJob):
    """Counts the adverts a user was served in the ``lookback`` seconds up to each upgrade.

    Events may arrive out of order and arbitrarily late. Each advert is replicated to every hourly
    bucket its attribution window overlaps, so each (user, hour) group is self-contained and stays
    small, even for the most active user.
    """

    name = "advert_upgrades"
    period = "hour_start"
    tallies = Table(
        "adverts_and_upgrades",
        "day date, hour_start timestamp_ntz, user_id bigint, ts timestamp_ntz, is_advert boolean",
        key=("hour_start",),
        partition_by=("day",),
    )
    result = Table(
        "advert_upgrades",
        "user_id bigint, upgraded_at timestamp_ntz, n_adverts bigint, "
        "last_advert_at timestamp_ntz, hour_start timestamp_ntz, day date",
        key=("user_id", "upgraded_at"),
        partition_by=("day",),
    )

    def __init__(self, lake: Lake, lookback: int = 1800):
        super().__init__(lake)
        self._lookback = lookback

    def prepare(self, events: DataFrame) -> DataFrame:
        page = F.col("page")
        return (
            drop_null_keys(events, "user_id", "ts")
            .filter(page.isin("Advert", "ConfirmUpgrade"))
            .select("user_id", "ts", (page == "Advert").alias("is_advert"))
        )

    def tally(self, batch_df: DataFrame) -> DataFrame:
        lookahead = (
            F.when(F.col("is_advert"), self._lookback)
            .otherwise(0)
            .cast("interval second")
        )
        hours = F.sequence(
            time_bucket_index(F.col("ts"), SECONDS_PER_HOUR),
            time_bucket_index(F.col("ts") + lookahead, SECONDS_PER_HOUR),
        )
        exploded_df = batch_df.distinct().withColumn("hour", F.explode(hours))
        return exploded_df.withColumn(
            "hour_start", from_epoch_seconds(F.col("hour") * SECONDS_PER_HOUR)
        ).drop("hour")

    def summarize(self, partials_df: DataFrame) -> DataFrame:
        lookback_window = (
            Window.partitionBy("user_id", "hour_start")
            .orderBy(epoch_seconds(F.col("ts")))
            .rangeBetween(-self._lookback, 0)
        )
        attributed_df = partials_df.distinct().withColumns(
            {
                "n_adverts": F.count_if("is_advert").over(lookback_window),
                "last_advert_at": F.max(F.when(F.col("is_advert"), F.col("ts"))).over(
                    lookback_window
                ),
            }
        )
        return attributed_df.filter(~F.col("is_advert")).withColumnRenamed(
            "ts", "upgraded_at"
        )

    def read(self) -> DataFrame:
        return super().read().drop(self.period)
