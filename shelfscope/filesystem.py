"""Filesystem operations missing from the DataFrame API. They work on any storage that Spark can read and write."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def has_glob_matches(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the success marker of a completed write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_input_file_sizes(df: DataFrame, most_files: int) -> list[int] | None:
    """Return the size in bytes of each input file of ``df``, or None if there are more than ``most_files``."""
    # Keep the array in the JVM: fetching a million file names one by one over Py4J would take minutes.
    uris = df._jdf.inputFiles()
    spark = df.sparkSession
    if len(uris) > most_files:
        return None
    resolved_paths = (_resolve(spark, spark._jvm.java.net.URI(uri)) for uri in uris)
    return [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    ]


class ManagedDirectories:
    """Tracks directories created by this process, so that cleanup never deletes any others."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: list[str] = []

    def create(self, path: str) -> str:
        fs, hadoop_path = _resolve(self._spark, path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        self._paths.append(path)
        return path

    def remove(self, keep: Collection[str] = ()) -> None:
        for path in [path for path in self._paths if path not in keep]:
            fs, hadoop_path = _resolve(self._spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)
