"""Ways to store a result as a table: view, full replace, append, partitioned, window
replace, upsert, delete-insert and truncate-insert.

Tables are Parquet folders in a :class:`~fareline.tables.Workspace`. Whenever a write
replaces data that its own plan reads, the new contents are first written once to a
scratch copy in the shared checkpoint folder, so the overwrite never reads files it
is deleting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareline.tables import Workspace, staged_copy


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Sets a SQL setting for the duration of one write, then restores it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def open_files(spark: SparkSession, most: int = 64):
    """For writes by partition: a task keeps a file open for each of up to ``most`` partitions in
    place of sorting its rows by partition first, which may take more memory than it has."""
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(most))


def run_together(*steps: Callable[[], object]) -> list:
    """Runs independent steps (each one or more Spark jobs) concurrently; returns their results.

    Spark schedules jobs submitted from several threads side by side, so a small
    write no longer waits for a large one to finish. The first error is raised
    after every step has ended.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def rows_written(written: Observation) -> int:
    """The rows counted while writing. Spark drops the count from a plan that it finds to be
    empty before running it, and then has none to give."""
    try:
        return int(written.get["rows"])
    except Py4JJavaError:
        return 0


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Names a query without storing anything."""
    df.createOrReplaceTempView(name)
    return df


def replace_table(ws: Workspace, df: DataFrame, table: str,
                  partition_by: Sequence[str] = (), sort_within: Sequence[str] = (), gathered: bool = False) -> int:
    """Full rebuild: the table holds exactly ``df`` afterwards. Returns the rows written.

    The new contents are written beside the old ones, and the table switches to them once
    they are complete; if the write fails, it stays as it was. The row count is observed while writing, so the data is read once.
    ``gathered`` rows come from a table with the same partitions and are written without a shuffle.
    """
    obs = Observation(f"rows_{table}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        # Rebalance by the partition columns: AQE splits a hot partition value over
        # several tasks instead of sending all its rows to one writer.
        out = out if gathered else out.hint("rebalance", *partition_by)
        if sort_within:
            out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_files(ws.spark) if gathered else nullcontext():
        writer.parquet(ws.location(table, new=True))
    ws.register(table)
    return rows_written(obs)


def append_table(ws: Workspace, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> int:
    """Insert-only; duplicates are left for downstream steps to remove.

    With ``partition_by`` the rows land in folders per value (rebalanced so a hot
    value is split over several writers), and readers filtering on those columns
    skip the other folders.
    """
    ws.exists(table)  # names a table of an earlier process in the catalog, so its rows stay
    obs = Observation(f"append_{table}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.hint("rebalance", *partition_by) if partition_by else out
    writer = writer.write.mode("append").format("parquet").option("path", ws.location(table))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{ws.database}.{table}")
    ws.refresh(table)
    return rows_written(obs)


def replace_partitions(ws: Workspace, df: DataFrame, table: str, partition_col: str,
                       touched: DataFrame, reads_target: bool = True) -> None:
    """Rewrites the partitions listed in ``touched`` (one column, ``partition_col``).

    Partitions present in ``df`` are overwritten in place (dynamic overwrite);
    touched partitions that ``df`` leaves empty are emptied with a static
    ``INSERT OVERWRITE ... PARTITION``. Other partitions are not read or written.
    When ``df`` reads the table itself (``reads_target``), it is first written once
    to a scratch copy so the overwrite never reads files it replaces.
    """
    if not ws.exists(table):
        replace_table(ws, df, table, partition_by=[partition_col])
        return
    if reads_target:
        with staged_copy(df) as staged:
            values = _overwrite_present(ws, staged, table, partition_col, touched)
    else:
        values = _overwrite_present(ws, df, table, partition_col, touched)
    fields = [f for f in ws.table(table).schema.fields if f.name != partition_col]
    no_rows = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
    for value in values:
        folder = "NULL" if value is None else f"'{value}'"
        ws.spark.sql(
            f"INSERT OVERWRITE TABLE {ws.name(table)} "
            f"PARTITION ({partition_col} = {folder}) SELECT {no_rows} WHERE false")
    ws.refresh(table)


def _overwrite_present(ws: Workspace, df: DataFrame, table: str, partition_col: str,
                       touched: DataFrame) -> list:
    """Dynamic overwrite of ``df``'s partitions; returns touched values ``df`` has no rows for."""
    order = ws.table(table).columns
    with session_setting(ws.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.select(*order).write.insertInto(f"{ws.database}.{table}", overwrite=True)
    filled = df.select(F.col(partition_col).alias("_filled")).distinct()
    emptied = touched.join(filled, F.col(partition_col).eqNullSafe(F.col("_filled")), "left_anti")
    return [row[partition_col] for row in emptied.collect()]  # at most the touched partitions


def overwrite_partitions(ws: Workspace, df: DataFrame, table: str, partition_col: str) -> None:
    """Replaces exactly the partitions that ``df`` holds rows for (dynamic overwrite).

    ``df`` must not read ``table`` itself; other partitions are neither read nor written.
    """
    if not ws.exists(table):
        replace_table(ws, df, table, partition_by=[partition_col])
        return
    order = ws.table(table).columns
    with session_setting(ws.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.select(*order).write.insertInto(f"{ws.database}.{table}", overwrite=True)
    ws.refresh(table)


def merge_upsert(ws: Workspace, incoming: DataFrame, table: str, keys: Sequence[str],
                 partition_col: str | None = None, check_keys: bool = True) -> int:
    """Upsert by primary key: rows of ``incoming`` replace stored rows with the same key.

    ``incoming`` must be unique on ``keys``; a batch repeating a key is rejected
    (``check_keys=False`` skips the check for batches unique by construction).
    When the table is partitioned by ``partition_col`` (a function of the key), only
    the partitions the batch touches are read and rewritten. Applying the same batch
    twice leaves the same table.
    """
    with staged_copy(incoming, "incoming") as batch:
        return _merge(ws, batch, table, keys, partition_col, check_keys)


def _merge(ws: Workspace, incoming: DataFrame, table: str, keys: Sequence[str], partition_col: str | None,
           check_keys: bool) -> int:
    if check_keys and incoming.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count():
        raise ValueError(f"incoming batch repeats a key of {list(keys)}")
    if not ws.exists(table):
        return replace_table(ws, incoming, table, partition_by=[partition_col] if partition_col else ())
    current = ws.table(table)
    if partition_col:
        touched = incoming.select(partition_col).distinct()
        current = current.join(touched, current[partition_col].eqNullSafe(touched[partition_col]), "left_semi")
    cond = [current[k].eqNullSafe(incoming[k]) for k in keys]
    kept = current.join(incoming.select(*keys), cond, "left_anti")
    merged = kept.unionByName(incoming.select(*current.columns))
    if partition_col:
        replace_partitions(ws, merged, table, partition_col, touched)
        return -1
    with staged_copy(merged) as copy:
        return replace_table(ws, copy, table)


def delete_insert(ws: Workspace, incoming: DataFrame, table: str, key: str,
                  key_is_partition: bool = False) -> None:
    """Replaces every stored row sharing a ``key`` value with ``incoming``, then inserts it.

    When the table is partitioned by ``key`` this is a dynamic overwrite of exactly
    the partitions the batch holds; otherwise the kept rows are rewritten.
    """
    if not ws.exists(table):
        replace_table(ws, incoming, table, partition_by=[key] if key_is_partition else ())
        return
    if key_is_partition:
        replace_partitions(ws, incoming, table, key, incoming.select(key).distinct())
        return
    current = ws.table(table)
    keys = incoming.select(key).distinct()
    kept = current.join(keys, current[key].eqNullSafe(keys[key]), "left_anti")
    with staged_copy(kept.unionByName(incoming.select(*current.columns))) as copy:
        replace_table(ws, copy, table)


def truncate_insert(ws: Workspace, df: DataFrame, table: str) -> None:
    """Replaces all rows of an existing table and keeps its definition (schema, location).

    Columns are matched to the table by name and cast to its types.
    """
    target = ws.table(table)
    fields = target.schema.fields
    shaped = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    shaped.write.insertInto(f"{ws.database}.{table}", overwrite=True)
    ws.refresh(table)
