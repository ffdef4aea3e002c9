"""Path utilities for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, as the catalog resolves relative paths differently."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.delete(hadoop_path, True)
