"""Lightweight metadata operations on any Hadoop file system configured in Spark."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def get_modification_time(spark: SparkSession, path: str) -> int:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getFileStatus(jvm_path).getModificationTime()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names directly in `folder` that match a glob. Return [] if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return [
        status.getPath().getName() for status in fs.listStatus(jvm_path, glob_filter)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, path: str, destination: str) -> None:
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.rename(jvm_path, hadoop_path(spark, destination)[1]):
        raise OSError(f"cannot move {path} to {destination}")
