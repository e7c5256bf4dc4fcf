"""Tables kept from a message topic: a lake of rides, spells of demand per zone, and new rides.

Each stream works in micro-batches through :class:`TopicTables`. What a batch writes depends
only on its messages and on what is stored, and writing it again changes nothing, so replayed
batches and restarts leave every table as it would be without them. Invalid messages go to
``quarantine`` with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareline.operators.materialize import append_table, overwrite_partitions, replace_table, run_together
from fareline.operators.relational import among, lookup
from fareline.sources import topics
from fareline.streaming.rides import EVERY, topic_stream, trigger_of
from fareline.tables import Workspace, path_exists

PAUSE = "INTERVAL 1 HOUR"
EXACT_TIME = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def add_new(ws: Workspace, rows: DataFrame, table: str, keys: Sequence[str], day: str) -> list:
    """Adds the rows whose ``keys`` the table does not hold yet; returns the days of all rows.

    The table has a folder per ``day``, a function of the keys, and only the rows' days are read.
    """
    rows = rows.dropDuplicates(keys)
    days = [r[0] for r in rows.select(day).distinct().collect()]
    if ws.exists(table):
        stored = ws.table(table).where(among(day, days)).select(*(F.col(k).alias(f"stored_{k}") for k in keys))
        rows = rows.join(stored, reduce(and_, (F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in keys)), "left_anti")
    append_table(ws, rows, table, [day])
    return days


class TopicTables:
    """A stream of topic records into tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.ws = Workspace(spark, "topic", root=f"{self.root}/tables")

    def take(self, checked: DataFrame, batch_id: int) -> None:
        """Stores what the valid ones of a batch's checked messages say."""
        raise NotImplementedError

    def rejected(self, checked: DataFrame) -> DataFrame:
        return checked.where("NOT valid")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        checked = topics.validate(batch).persist()
        try:
            run_together(lambda: self.take(checked, batch_id), lambda: self.rejected(checked).select(
                "topic", "partition", "offset", "timestamp", "value", "reason")
                .write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}"))
        finally:
            checked.unpersist()

    def start(self, records: DataFrame, trigger: str = EVERY) -> StreamingQuery:
        """Starts the stream, or goes on where it stopped."""
        writer = records.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.root}/checkpoint")
        return trigger_of(writer, trigger).start()

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine").drop("batch_id")


class RideLake(TopicTables):
    """Every ride once, however often and however late its message is sent, with zone names.

    The table ``rides`` has a folder per pickup date."""

    def __init__(self, spark: SparkSession, root: str, zones: DataFrame):
        super().__init__(spark, root)
        self.zones = zones

    def take(self, checked: DataFrame, batch_id: int) -> None:
        rides = topics.valid_rides(checked).withColumn("pickup_datetime", F.timestamp_millis("tpep_pickup_datetime"))
        for side, column in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
            named = lookup(self.zones.select(F.col("LocationID").alias(column), F.col("Borough").alias(f"{side}_borough"),
                                             F.col("Zone").alias(f"{side}_zone")))
            rides = rides.join(named, column, "left")
        keys = ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "pickup_datetime"]
        rides = rides.select(*keys, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
                             F.to_date("pickup_datetime").alias("pickup_date"))
        add_new(self.ws, rides, "rides", keys, "pickup_date")

    def rides(self) -> DataFrame:
        return self.ws.table("rides").drop("pickup_date")


def spells(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Joins rows with ``session_start`` and ``session_end`` that lie at most ``PAUSE`` apart."""
    order = Window.partitionBy(*by).orderBy("session_start", "session_end")
    until = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("session_start") > until + F.expr(PAUSE), F.lit(True)).cast("int")
    return (rows.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(order)).groupBy(*by, "spell")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 *(F.sum(c).cast(kind).alias(c) for c, kind in SUMS.items())).drop("spell"))


SUMS = {"num_trips": "bigint", "revenue": "decimal(38,9)", "tips": "decimal(38,9)"}


class GreenSessions(TopicTables):
    """Spells of unbroken demand per pickup zone, with their trips and revenue.

    Distinct trips are stored by day, and each day's spells per zone are summed from them
    whenever the day gets trips. Spells of all days, at most 24 a day and zone, are then joined
    into ``sessions``, which is replaced as a whole: none that grew or joined stays behind.
    """

    def _timed(self, checked: DataFrame) -> DataFrame:
        text = F.col("green_trips.lpep_pickup_datetime")
        time = F.when(text.rlike(EXACT_TIME), F.expr("try_cast(green_trips.lpep_pickup_datetime AS timestamp)"))
        return checked.where("topic = 'green-trips'").withColumn("time", time)

    def take(self, checked: DataFrame, batch_id: int) -> None:
        trips = (self._timed(checked).where("valid AND time IS NOT NULL AND green_trips.PULocationID IS NOT NULL")
                 .select("green_trips.*", "time", F.to_date("time").alias("day")))
        keys = [c for c in trips.columns if c not in ("time", "day")]
        days = add_new(self.ws, trips, "trips", keys, "day")
        single = self.ws.table("trips").where(among("day", days)).select(
            "PULocationID", "day", F.col("time").alias("session_start"), F.col("time").alias("session_end"),
            F.lit(1).alias("num_trips"), F.col("total_amount").cast(SUMS["revenue"]).alias("revenue"),
            F.col("tip_amount").cast(SUMS["tips"]).alias("tips"))
        overwrite_partitions(self.ws, spells(single, ["PULocationID", "day"]), "day_spells", "day")
        replace_table(self.ws, spells(self.ws.table("day_spells").drop("day"), ["PULocationID"]), "sessions")

    def rejected(self, checked: DataFrame) -> DataFrame:
        unreadable = self._timed(checked).where("valid AND time IS NULL").withColumn("reason", F.lit("unreadable pickup time"))
        return checked.where("NOT valid").unionByName(unreadable.drop("time"))

    def sessions(self) -> DataFrame:
        return self.ws.table("sessions").select(
            "PULocationID", "session_start", "session_end", "num_trips", F.col("revenue").cast("double").alias("total_revenue"),
            F.col("tips").cast("double").alias("total_tips"))


class NewRides(TopicTables):
    """The rides that arrive after the stream's first start, one row per message.

    The first start stores the topic's latest offsets; later ones go on from the checkpoint.
    """

    def records(self, source: dict) -> DataFrame:
        """The topic's stream from where it stood at the first start."""
        if source.get("format") == "kafka":
            return topic_stream(self.spark, {**source, "options": {"startingOffsets": "latest", **source.get("options", {})}})
        start = f"{self.root}/start"
        if not path_exists(self.spark, f"{start}/_SUCCESS"):
            self._latest(source["path"]).write.mode("overwrite").parquet(start)
        passed = self.spark.read.parquet(start)
        return (topic_stream(self.spark, source).join(F.broadcast(passed), ["topic", "partition"], "left")
                .where(F.col("offset") > F.coalesce("latest", F.lit(-1))).drop("latest"))

    def _latest(self, path: str) -> DataFrame:
        """The last offset of each partition; no rows while the topic has no files."""
        try:
            records = self.spark.read.schema(topics.RECORD).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            records = self.spark.createDataFrame([], topics.RECORD)
        return records.groupBy("topic", "partition").agg(F.max("offset").alias("latest"))

    def take(self, checked: DataFrame, batch_id: int) -> None:
        (topics.valid_rides(checked).select("PULocationID", "DOLocationID", "trip_distance", "total_amount",
                                            F.timestamp_millis("tpep_pickup_datetime").alias("pickup_datetime"))
         .write.mode("overwrite").parquet(f"{self.root}/rides/batch_id={batch_id}"))

    def rides(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/rides").drop("batch_id")
