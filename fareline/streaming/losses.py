"""What an hourly stream loses as late, for several watermark delays, kept up to date as it runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.sources import topics
from fareline.streaming.rides import HOUR_MS
from fareline.streaming.topic_tables import TopicTables
from fareline.tables import path_exists, remove_own_folder

REPORT = """delay_seconds int, arrival_date date, messages bigint, lost bigint, revenue decimal(38,9), lag_ms bigint,
  latest_ms bigint"""


def latest_before(messages: DataFrame, known: int | None) -> DataFrame:
    """Adds ``passed``, the greatest ``event_ms`` of the messages that arrived earlier, ``known`` included.

    Messages are ordered within their minute of arrival only; what earlier minutes reached is
    one row per minute, so just these few rows are ordered in one task.
    """
    minute = F.date_trunc("minute", "timestamp")
    timed = messages.withColumn("minute", minute)
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    reached = timed.groupBy("minute").agg(F.max("event_ms").alias("top")).select("minute", F.max("top").over(earlier).alias("reached"))
    arrived = Window.partitionBy("minute").orderBy("timestamp", "partition", "offset").rowsBetween(Window.unboundedPreceding, -1)
    return (timed.withColumn("within", F.max("event_ms").over(arrived)).join(reached, "minute")
            .withColumn("passed", F.greatest("within", "reached", F.lit(known).cast("bigint"))).drop("minute", "within", "reached"))


class StreamLosses(TopicTables):
    """Messages and revenue lost per arrival day, for each of ``delays`` in seconds.

    A message is lost if its hour had ended, by the delay or more, before the latest event time
    seen until then. Each batch writes the whole report so far, a few rows per day, from the one
    before it; a replayed batch starts from the same one and writes the same again. Batches must
    follow the order of arrival, as a topic's do.
    """

    def __init__(self, spark: SparkSession, root: str, delays: Sequence[int] = (5, 21_600, 86_400)):
        super().__init__(spark, root)
        self.delays = list(delays)
        self._made: list[str] = []

    def _report(self, before: int | None = None) -> DataFrame:
        """The report after the last batch, or after the last one before batch ``before``."""
        folder = f"{self.root}/losses"
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], REPORT)
        reports = self.spark.read.schema(f"{REPORT}, batch_id bigint").parquet(folder)
        if before is not None:
            reports = reports.where(F.col("batch_id") < before)
        last = reports.agg(F.max("batch_id")).first()[0]
        return reports.where(F.col("batch_id") == F.lit(last)).drop("batch_id")

    def take(self, checked: DataFrame, batch_id: int) -> None:
        so_far = self._report(batch_id)
        rides = topics.valid_rides(checked).where("tpep_pickup_datetime IS NOT NULL").select(
            "timestamp", "partition", "offset", "total_amount", F.col("tpep_pickup_datetime").alias("event_ms"))
        event, passed = F.col("event_ms"), F.col("passed")
        window_end = event - F.pmod(event, F.lit(HOUR_MS)) + HOUR_MS
        lost = F.coalesce(window_end <= passed - F.col("delay_seconds") * 1000, F.lit(False))
        new = (latest_before(rides, so_far.agg(F.max("latest_ms")).first()[0])
               .withColumn("delay_seconds", F.explode(F.array(*map(F.lit, self.delays)))).withColumn("is_lost", lost)
               .groupBy("delay_seconds", F.to_date("timestamp").alias("arrival_date")).agg(
                   F.count(F.lit(1)).alias("messages"), F.count_if("is_lost").alias("lost"),
                   F.sum(F.when(F.col("is_lost"), F.col("total_amount")).cast("decimal(38,9)")).alias("revenue"),
                   F.greatest(F.max(passed - event), F.lit(0)).alias("lag_ms"), F.max("event_ms").alias("latest_ms")))
        total = so_far.unionByName(new).groupBy("delay_seconds", "arrival_date").agg(
            F.sum("messages").alias("messages"), F.sum("lost").alias("lost"), F.sum("revenue").cast("decimal(38,9)").alias("revenue"),
            F.max("lag_ms").alias("lag_ms"), F.max("latest_ms").alias("latest_ms"))
        path = f"{self.root}/losses/batch_id={batch_id}"
        total.coalesce(1).write.mode("overwrite").parquet(path)
        self._made = [p for p in self._made if p != path] + [path]
        while len(self._made) > 2:
            remove_own_folder(self.spark, self._made.pop(0))

    def report(self) -> DataFrame:
        return self._report().select(
            "delay_seconds", "arrival_date", "messages", "lost", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("lost_revenue"),
            (F.col("lag_ms") / 1000).alias("max_lag_seconds"))
