"""File operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import string
from urllib.parse import quote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_qualified_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its qualified URI, which resolves the same on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def locate_in_task(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path; Python tasks cannot use Hadoop's."""
    return FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), safe=string.punctuation)
    )


def glob(spark: SparkSession, pattern: str, last: int | None = None) -> list[str]:
    """Return the paths matching a pattern, sorted by name and optionally only the ``last`` N."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    start = 0 if last is None else max(len(statuses) - last, 0)
    return [
        statuses[index].getPath().toString() for index in range(start, len(statuses))
    ]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_partitions(
    spark: SparkSession,
    root: str,
    folders: list[str],
    schema: StructType | str,
    **options: str | bool,
) -> DataFrame:
    """Read the given partition directories under a table's root without listing the others."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.format("parquet")
        .schema(schema)
        .load(folders, basePath=root, **options)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
