"""Helpers for shared storage and for truncating lineage in a way that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    Fall back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="airledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    temp_dir = new_temp_path(spark, purpose)
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory and return the checkpointed DataFrame."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_counting(rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Checkpoint all `rows` and count those matching `where` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, F.count_if(F.expr(where)).alias("matches"))
    )
    return checkpointed_df, observation.get["matches"]


def write_through(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to the new directory `path` and read them back.

    This gives Spark accurate size statistics, whereas a checkpoint retains the earlier estimate.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_count(
    rows: DataFrame, path: str, where: str = "true"
) -> tuple[DataFrame, int]:
    """Write all `rows` with `write_through` and count those matching `where` in the same pass."""
    observation = Observation()
    written_df = write_through(
        rows.observe(observation, F.count_if(F.expr(where)).alias("matches")), path
    )
    return written_df, observation.get["matches"]


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a new Parquet table in the shared directory and read them back."""
    return write_through(rows, new_temp_path(rows.sparkSession, purpose))


def materialize_and_count(
    rows: DataFrame, purpose: str, where: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize all `rows` and count those matching `where` in the same pass."""
    return write_and_count(rows, new_temp_path(rows.sparkSession, purpose), where)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as Spark reports it: absolute, with a scheme and no trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
