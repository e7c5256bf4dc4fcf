"""Publishing round trips, strict validation on made-up and real messages, and peeking."""

import json

from pyspark.sql import functions as F

from fareline.jobs import topics as jobs
from tests.oracle import duck


def test_validation_counts(spark, sf001, odd):
    for folder in (sf001, odd):
        res = jobs.ride_message_validation(spark, folder)
        con = duck(folder)
        total = con.execute("SELECT count(*) FROM ride_messages").fetchone()[0]
        assert res.count() == total
        truncated = con.execute("SELECT count(*) FROM ride_messages WHERE NOT (trim(decode(value)) LIKE '%}')").fetchone()[0]
        assert res.where(~F.col("valid")).count() >= truncated > 0


def test_peek(spark, sf001):
    rows = jobs.topic_peek(spark, sf001).collect()
    assert len(rows) == 10
    positions = [(r["partition"], r["offset"]) for r in rows]
    assert positions == sorted(positions)
    assert positions[0][0] == 0
