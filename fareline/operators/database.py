"""Database tables as sinks through Spark's JDBC writer.

Batch loads replace a table from the frame's schema or append in batches of rows;
a stream appends each micro-batch. Each executor task opens its own connection,
so ``partitions`` bounds the concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def jdbc_replace(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 10_000) -> None:
    """Recreates ``table`` from the frame's schema and loads every row."""
    (df.write.mode("overwrite").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 5_000, partitions: int | None = None) -> None:
    """Appends the rows in insert batches of ``batch_size`` over at most ``partitions`` connections."""
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def stream_jdbc_append(stream: DataFrame, url: str, table: str, checkpoint: str,
                       properties: dict | None = None, trigger: str = "10 seconds") -> StreamingQuery:
    """Inserts each micro-batch into ``table`` (at least once: a replayed batch is inserted again)."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        jdbc_append(batch, url, table, properties)
    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger).start())
