"""Path utilities backed by the same Hadoop file systems that Spark uses."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Hadoop's LocalFileSystem cannot build a checksum path for a name with a colon. RawLocalFileSystem skips checksums.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat a path like ``sales[1].csv`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def no_glob_options(path: str) -> dict[str, str]:
    """Return reader options that disable globbing. Unlike escaping, this also handles file names with a colon."""
    return {
        "__globPaths__": "false",
        **(NO_CHECKSUM_OPTIONS if ":" in path.rpartition("/")[2] else {}),
    }


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
