"""Streaming sources over landed tables and a helper that runs a query until input is drained.

A landed table is either a Parquet folder (``<name>.parquet/`` with part files that
keep arriving) or a single ``<name>.parquet`` file in a folder of tables. Both are read
as a file stream with the table's declared schema; files are taken in arrival order.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from marketframe.session import path_kind
from marketframe.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over the landed table ``name`` under ``folder``."""
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_kind(spark, path) == "dir":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_until_drained(writer: DataStreamWriter) -> None:
    """Process everything available now, in as many micro-batches as the source asks, however long it takes.

    A failed query raises its error here.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
MAP_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # every partition of every stateful step has a store, most of them small: reserve no disk for each
    f"{ROCKSDB}.allowFAllocate": "false",
    # counting the stored rows costs a lookup before every write and removal
    f"{ROCKSDB}.trackTotalNumberOfRows": "false",
}


@contextmanager
def map_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, the store that holds maps."""
    before = {name: spark.conf.get(name, None) for name in MAP_STATE}
    for name, value in MAP_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


#: Time of the row that ends a feed, later than any real one.
END_OF_FEED = datetime(2200, 1, 1, tzinfo=timezone.utc)


def drain(transform: Callable[[DataFrame], DataFrame], spark: SparkSession, folder: str, name: str, out: str,
          max_files: int | None = None, close: bool = True, **values: object) -> DataFrame:
    """Run ``transform`` over what has landed of table ``name``; returns all of its results.

    Results that no later row can change are kept in ``out/table``. Event time only moves
    on with newer rows, so the last windows of a drained feed still wait. With ``close``
    they are finished on a copy of the checkpoint, by one row of no symbol dated after
    everything else (``values`` fill its other columns), and returned beside the kept
    results. The feed itself stays open: a later run over more files goes on where this one
    stopped, and gives the same result as if all had landed at once.
    """
    checkpoint, table = os.path.join(out, "checkpoint"), os.path.join(out, "table")
    schema = SCHEMAS[name]

    def stream(marks: str) -> DataFrame:
        return transform(table_stream(spark, folder, name, max_files).unionByName(spark.readStream.schema(schema).parquet(marks)))

    unmarked = os.path.join(out, "open", name)
    if path_kind(spark, unmarked) is None:
        spark.createDataFrame([], schema).write.parquet(unmarked)
    run_until_drained(stream(unmarked).writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint).outputMode("append"))
    kept = spark.read.parquet(table)
    if not close:
        return kept
    last = os.path.join(out, "last", uuid.uuid4().hex)
    marked, copied, rows = (os.path.join(last, x) for x in ("end", "checkpoint", "rows"))
    row = {f.name: None for f in schema.fields} | {"symbol": "", "ts": END_OF_FEED} | values
    spark.createDataFrame([tuple(row.values())], schema).coalesce(1).write.parquet(marked)
    copy_folder(spark, checkpoint, copied)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(rows, f"batch={batch_id}"))

    run_until_drained(stream(marked).writeStream.foreachBatch(save).option("checkpointLocation", copied).outputMode("append"))
    return kept.unionByName(spark.read.parquet(rows).select(*kept.columns))


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder within any Hadoop-supported file system."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    a, b = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    jvm.org.apache.hadoop.fs.FileUtil.copy(a.getFileSystem(conf), a, b.getFileSystem(conf), b, False, conf)
