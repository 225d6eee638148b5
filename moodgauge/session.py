"""Session and working-folder helpers for the service's entry points.

Jobs that write intermediate tables, checkpoints or models put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  Only a local
session without that setting gets a fresh scratch folder, as tests do; on a
cluster the setting is required, since a machine-local folder would not survive
the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "moodgauge", master: str | None = None) -> SparkSession:
    """Session for the command-line entry points.

    Times are in UTC, adaptive execution is on, and tables live in the Hive
    catalog, where other processes find them.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .enableHiveSupport()
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodgauge-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def quarantine(spark: SparkSession, rejects: DataFrame, job: str) -> str:
    """Write ``rejects`` (rows set aside with a reason) to a new quarantine folder; return it."""
    folder = run_folder(spark, f"{job}-quarantine")
    rejects.write.mode("errorifexists").parquet(folder)
    return folder


# Lists to which the folders of stored tables are added while they are written.
_noting: list[list[str]] = []


@contextmanager
def tables_noted(folders: list[str]) -> Iterator[None]:
    """Add to ``folders`` each folder that :func:`stored` makes inside the block."""
    _noting.append(folders)
    try:
        yield
    finally:
        _noting.remove(folders)


def delete_tables(spark: SparkSession, folders: list[str]) -> None:
    """Delete the noted folders of tables that nothing reads any more, and empty the list."""
    while folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder under the checkpoint root and read them from there.

    Loops that build on their own result use it, so that plans stay short and a
    lost executor costs one step only.
    """
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    for folders in _noting:
        folders.append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
