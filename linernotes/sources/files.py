"""Directory listing and small text file I/O on any file system that Spark supports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FileSystem:
    """A wrapper for the Hadoop file system of ``path``: a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Streams create a directory per batch, too many to fetch each name in its own JVM call.
        entries = self._fs.listStatus(self._path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a UTF-8 file and any missing parent directories. Fails if the file exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to an unused path, creating its parent directories."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a path recursively. Use only on paths that the caller created during this run."""
        self._fs.delete(self._path(path), True)


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or rewritten.

    Only names, sizes and modification times are read, never contents.
    """
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*_list_files(spark, path).agg(F.count("*"), digest).first())


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    return _list_files(spark, path).agg(F.sum("length")).first()[0] or 0


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
