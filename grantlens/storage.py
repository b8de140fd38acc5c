"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class StoredPath:
    """A file or directory path on a Hadoop-compatible file system."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> StoredPath:
        return StoredPath(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self.hadoop_path)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._file_system.globStatus((self / pattern).hadoop_path) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def move_to(self, target: StoredPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        self._file_system.mkdirs(target.hadoop_path.getParent())
        if not self._file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.location} to {target.location}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def read_parquet_schema(spark: SparkSession, file_uri: str) -> StructType:
    """Read the schema from a Parquet file's footer. Unlike schema inference, this triggers no Spark job."""

    def get_jvm_class(name: str):
        return getattr(spark._jvm, f"org.apache.{name}")

    state = spark._jsparkSession.sessionState()
    path = StoredPath(spark, unquote(file_uri)).hadoop_path
    footer = get_jvm_class("parquet.hadoop.ParquetFileReader").readFooter(
        state.newHadoopConf(), path
    )
    converter = get_jvm_class(
        "spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
    )(state.conf())
    return StructType.fromJson(
        json.loads(converter.convert(footer.getFileMetaData().getSchema()).json())
    )
