"""Stage tables: save a DataFrame as Parquet and read it back.

A run saves each stage so it can stop and resume between stages. A save replaces the
whole dataset at its location. Spark's file committer only publishes the files of tasks
that finished and writes a ``_SUCCESS`` marker last; :func:`load_stage` refuses a folder
without it, so a save that stopped midway is never read as if it were complete, and the
next save replaces it.
"""

from __future__ import annotations

import atexit
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def save_stage(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    hadoop_path, fs = _hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, posixpath.join(path, SUCCESS_MARKER))


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage saved by :func:`save_stage`; fails when the save did not complete."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete stage table at {path}")
    return spark.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself earlier in the same run."""
    hadoop_path, fs = _hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def scratch_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for an intermediate table."""
    from stockrecon.session import work_path

    return work_path(spark, "tables", uuid.uuid4().hex, name)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    try:
        remove_own_folder(spark, path)
    except Exception as error:  # the JVM may be gone by now; the folder then stays
        print(f"intermediate table not removed: {path} ({type(error).__name__})")


def save_scratch(df: DataFrame, name: str) -> DataFrame:
    """Save an intermediate table in a fresh folder under the shared folder and read it
    back, which cuts the lineage: a lost executor recomputes from the table.

    Results built on the table stay readable as long as the application runs; the folder
    is removed when it ends.
    """
    spark = df.sparkSession
    path = scratch_table_path(spark, name)
    atexit.register(_remove_at_exit, spark, path)
    save_stage(df, path)
    return spark.read.schema(df.schema).parquet(path)


def save_and_load(df: DataFrame, path: str) -> DataFrame:
    """Save ``df`` at ``path`` and return the rows read back from storage."""
    save_stage(df, path)
    return load_stage(df.sparkSession, path)
