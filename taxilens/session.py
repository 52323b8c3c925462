"""Session helpers: a tuned local session for development, and the shared folder for written state.

Jobs that cut lineage (``DataFrame.checkpoint``), keep streaming checkpoints or write intermediate
tables put them under the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.
A cluster is expected to set it; only a local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def local_session(app_name: str = "taxilens", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC as the session zone."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for ``DataFrame.checkpoint``.

    The folder comes from ``spark.checkpoint.dir``. When that is unset, a local session gets a new
    temporary folder; a cluster session fails, as a machine-local folder would not survive the loss
    of the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"{CHECKPOINT_SETTING} must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="taxilens-checkpoints-")
        spark.conf.set(CHECKPOINT_SETTING, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` in the shared checkpoint folder, which is set up first if need be."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/taxilens/{purpose}/{uuid.uuid4().hex}"


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and its parents) on its file system if it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def _on_file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, on whatever file system that is."""
    fs, hpath = _on_file_system(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a single file."""
    fs, hpath = _on_file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has made."""
    fs, hpath = _on_file_system(spark, path)
    fs.delete(hpath, True)
