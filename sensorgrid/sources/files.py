"""Parquet write options and storage-agnostic Hadoop FileSystem helpers."""

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType, StructType


def parquet_options(schema: StructType) -> dict[str, str]:
    """Return write options for Zstandard compression with no dictionary encoding for doubles.

    Dictionary encoding costs more time than it saves on double columns.
    """
    doubles = [field.name for field in schema if field.dataType == DoubleType()]
    return {"compression": "zstd"} | {
        f"parquet.enable.dictionary#{c}": "false" for c in doubles
    }


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def delete_scratch_dir(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a scratch directory that this application created and no longer reads."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a scratch directory that this application just created for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)
