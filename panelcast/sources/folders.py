"""Helpers for marker files and small files on any Hadoop file system (HDFS, object store or local disk)."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no {description} at {path}.")


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It cannot be partially written, so it safely signals completion."""
    write_bytes(spark, path, b"")


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Search ``path`` recursively and return the name of the first file Spark would not skip as hidden, if any."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    children = file_system.listStatusIterator(hadoop_path)
    while children.hasNext():
        child = children.next()
        name = child.getPath().getName()
        if not name.startswith(("_", ".")):
            if file_name := (
                name
                if child.isFile()
                else find_first_data_file(spark, child.getPath().toString())
            ):
                return file_name
    return None
