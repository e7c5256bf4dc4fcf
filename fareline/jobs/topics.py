"""Publishing trips as topic messages, validating a topic and peeking at it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.operators.materialize import replace_table
from fareline.session import prepare
from fareline.sources import topics
from fareline.tables import Workspace, read_table


def ride_event_publish(spark: SparkSession, tables_dir: str, target: dict | None = None) -> DataFrame:
    """Publishes every yellow trip to the ``rides`` topic; returns the messages decoded back."""
    prepare(spark)
    ws = Workspace(spark, "topics", tables_dir)
    target = target or {"path": ws.path("published")}
    events = topics.ride_events(read_table(spark, tables_dir, "yellow_trips"))
    topics.write_topic(topics.encode_json(events, topics.RIDE_EVENT), "rides", target)
    return topics.decode(topics.read_topic_folder(spark, target["path"], "rides"), topics.RIDE_EVENT)


def green_event_publish(spark: SparkSession, tables_dir: str, target: dict | None = None) -> DataFrame:
    """Publishes every green trip to the ``green-trips`` topic; returns the messages decoded back."""
    prepare(spark)
    ws = Workspace(spark, "topics", tables_dir)
    target = target or {"path": ws.path("published")}
    events = topics.green_events(read_table(spark, tables_dir, "green_trips"))
    topics.write_topic(topics.encode_json(events, topics.GREEN_EVENT), "green-trips", target)
    return topics.decode(topics.read_topic_folder(spark, target["path"], "green-trips"), topics.GREEN_EVENT)


def ride_message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marks every message valid or invalid and writes the invalid ones, raw, to a quarantine table."""
    prepare(spark)
    ws = Workspace(spark, "topics", tables_dir)
    checked = topics.validate(read_table(spark, tables_dir, "ride_messages"))
    replace_table(ws, checked.where("NOT valid").select(
        "topic", "partition", "offset", "timestamp", "value", "reason"), "quarantine")
    return checked.select("topic", "partition", "offset", "valid", "reason")


def topic_peek(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ten valid ride messages by (partition, offset), decoded."""
    prepare(spark)
    return topics.peek(topics.validate(read_table(spark, tables_dir, "ride_messages")), "rides", n)
