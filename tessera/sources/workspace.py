"""Where jobs keep intermediate and output folders.

Jobs that write files (CSV reports, stored stages, streaming checkpoints) need
a folder every executor can reach.  The cluster names one in
``spark.checkpoint.dir``; this module reads it from the session.  Only a
``local`` session without that setting gets a fresh folder of its own, as in
tests; a cluster session without it is an error, since a machine-local folder
would be invisible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "tessera"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="tessera-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for ``name`` under the shared checkpoint folder.

    With ``fresh`` the folder name carries a random suffix, so concurrent or
    repeated runs never share it.
    """
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{checkpoint_root(spark)}/{_SUBDIR}/{name}{suffix}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` in the session's warehouse, where later sessions find it again."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{_SUBDIR}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    What follows reads the files instead of repeating the work, also after an
    executor is lost, and Spark plans joins with it on its real size.
    """
    path = work_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """``path`` in the file system that it belongs to, and that file system."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())
