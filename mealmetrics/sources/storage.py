"""Writing result tables and snapshots as Parquet folders.

A folder is complete once Spark's commit protocol has written its
``_SUCCESS`` marker; readers and resumable jobs rely on that marker, never
on a partly written folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a fully committed write."""
    return path_exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def contents_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files at ``paths``: it changes when their data does."""
    found = []
    for path in paths:
        fs, hadoop_path = _fs_path(spark, path)
        if fs.exists(hadoop_path):
            files = fs.listFiles(hadoop_path, True)
            while files.hasNext():
                f = files.next()
                found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:16]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself in this run."""
    fs, hadoop_path = _fs_path(spark, path)
    fs.delete(hadoop_path, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the table read back.

    Reading back cuts the lineage: later queries start from the stored
    files, and a lost executor costs a re-read, not a recomputation.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
