"""Session helpers: a sensible local session and the shared work folder.

Jobs that write tables (snapshots, quarantines, streaming checkpoints) put them under
the folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage. When that setting is absent and Spark runs in local mode, a fresh private
folder is created for this process and registered as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


#: Rows that ``spread`` gives to one task.
TASK_ROWS = 500_000

CLUSTER_CONF = {
    # plan with runtime statistics: coalesce small shuffle partitions, split skewed ones
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    # start wide and let AQE coalesce; scan splits sized to fit executor memory
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    # broadcast only what runtime statistics prove small
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def cluster_settings() -> dict[str, str]:
    """Settings the jobs are built for on a large cluster (pass to ``SparkSession.builder.config``).

    ``spark.checkpoint.dir`` is not among them: it must name shared storage of the cluster.
    """
    return dict(CLUSTER_CONF)


def local_session(app: str = "marketframe", cores: int | str = "*", checkpoint_dir: str | None = None,
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster jobs expect: UTC, AQE, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables, from the session's settings.

    Reads ``spark.checkpoint.dir`` (or a folder already set with ``setCheckpointDir``).
    Only in local mode, and only when neither is set, a new private folder is made.
    """
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        jdir = sc._jsc.sc().getCheckpointDir()
        found = jdir.get() if jdir.isDefined() else None
    if found:
        if not sc._jsc.sc().getCheckpointDir().isDefined():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; job tables and checkpoints go there")
    made = tempfile.mkdtemp(prefix="marketframe-")
    sc.setCheckpointDir(made)
    return made


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared folder; a new run id unless given."""
    return os.path.join(shared_dir(spark), job, run_id or uuid.uuid4().hex)


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"dir"``, ``"file"`` or None for a path on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    return "dir" if fs.getFileStatus(p).isDirectory() else "file"


def by_partition(df, *columns: str):
    """``df`` dealt out so that each value of ``columns`` is written by few tasks, large ones by several.

    Without this, every task of a partitioned write leaves a file for each value it holds.
    """
    return df.hint("rebalance", *map(F.col, columns))


def spread(df, rows: int, *columns: str):
    """``df`` with ``rows`` rows dealt out by ``columns``, so that a task gets about ``TASK_ROWS`` at most.

    A grouping by these columns then needs no further shuffle, and its memory does not grow
    with the table. Small tables keep the session's number of shuffle partitions.
    """
    tasks = -(-rows // TASK_ROWS)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*([tasks] if tasks > usual else []), *columns)


def _materialized_root(spark: SparkSession) -> str:
    return os.path.join(shared_dir(spark), "materialized", spark.sparkContext.applicationId)


def materialize(df):
    """Write ``df`` once as a Parquet table under the shared folder and read it back.

    Used where one expensive result feeds several branches of a plan, so it is computed
    once instead of once per branch; it also cuts the lineage, so a lost executor does
    not recompute everything upstream. A write is one job, where an eager RDD checkpoint
    would compute the plan twice (once to count, once to save). The tables of one
    application share a folder that ``release_materialized`` removes.
    """
    spark = df.sparkSession
    path = os.path.join(_materialized_root(spark), uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def release_materialized(spark: SparkSession) -> bool:
    """Delete the intermediate tables this application wrote with ``materialize``.

    Call it once the results that read them have been written or collected; DataFrames
    built on them cannot be evaluated afterwards. Removes only this application's own
    folder; returns whether there was one.
    """
    root = _materialized_root(spark)
    if path_kind(spark, root) is None:
        return False
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True))
