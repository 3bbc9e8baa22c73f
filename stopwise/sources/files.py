"""File system helpers that work on any Hadoop-compatible storage."""

from collections.abc import Iterable
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark import RDD
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system rather than HDFS or object storage."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def all_paths_under(spark: SparkSession, paths: Iterable[str], folder: str) -> bool:
    """Return whether `paths` is non-empty and every URI in it is under `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    root_uri = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    uris = list(map(urlsplit, paths))
    return bool(uris) and all(
        uri[:2] == root_uri[:2] and uri.path.startswith(f"{root_uri.path}/")
        for uri in uris
    )


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_files_recursive(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted relative paths of all files in a folder and its subfolders."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)

    def walk(parent) -> Iterable[str]:
        for status in fs.listStatus(parent):
            name = status.getPath().getName()
            if status.isDirectory():
                yield from (f"{name}/{subpath}" for subpath in walk(status.getPath()))
            else:
                yield name

    return sorted(walk(hadoop_path)) if fs.exists(hadoop_path) else []


class TemporaryFolder:
    """A uniquely named folder that is deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self._store, self._location = _resolve_hadoop_path(spark, self.path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    @property
    def mounted_path(self) -> str:
        """The folder's operating system path. Only valid if `is_local_path` is true for it."""
        return self._store.makeQualified(self._location).toUri().getPath()

    def remove(self) -> None:
        self._store.cancelDeleteOnExit(self._location)
        self._store.delete(self._location, True)


class RDDCheckpoint:
    """An eager checkpoint that truncates an RDD's lineage. Call `remove` to delete its files."""

    def __init__(self, spark: SparkSession, rdd: RDD) -> None:
        rdd.checkpoint()
        rdd.count()
        self._store, self._location = _resolve_hadoop_path(
            spark, rdd.getCheckpointFile()
        )

    def remove(self) -> None:
        self._store.delete(self._location, True)
