"""Destinations for named tables. Existing data stays readable until the new data is fully written."""

from __future__ import annotations

import logging
import re
import uuid
from abc import ABC, abstractmethod
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from grantlens.functions.names import quote_identifier, sql_text
from grantlens.session import new_output_path
from grantlens.storage import StoredPath

log = logging.getLogger(__name__)

SESSION_CATALOG = "spark_catalog"
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Destination(ABC):
    """Base class for reading and writing tables by name."""

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str = "overwrite",
        run_id: str | None = None,
    ) -> DataFrame:
        """Write ``df`` with a Spark save mode, and return the stored table.

        A failed write leaves the existing rows in place. Appends are idempotent per ``run_id`` (letters,
        digits, ``_`` and ``-``): a retry completes the first attempt without adding duplicates.
        """
        if mode not in ("overwrite", "append", "ignore", "error", "errorifexists"):
            raise ValueError(f"unknown save mode {mode!r}")
        if run_id is not None and not re.fullmatch(r"[A-Za-z0-9_-]+", run_id):
            raise ValueError(
                f"a run id has letters, digits, '_' and '-' only, got {run_id!r}"
            )
        if mode == "append":
            self._append(name, df, run_id or uuid.uuid4().hex)
        elif mode == "overwrite" or not self.exists(name):
            self._replace(name, df)
        elif mode == "ignore":
            return self.read(name)
        else:
            raise FileExistsError(f"{name} exists in {self}")
        log.info("wrote %s.%s (%s)", self, name, mode)
        return self.read(name)

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def _replace(self, name: str, df: DataFrame) -> None:
        """Atomically replace the table's contents with ``df``."""

    @abstractmethod
    def _append(self, name: str, df: DataFrame, run_id: str) -> None:
        """Append ``df`` to the table, unless it was already appended under ``run_id``."""


class FolderDestination(Destination):
    """Stores tables as ``<folder>/<name>.parquet``, the layout that ``Sources.from_folder`` reads.

    Data is written to a staging directory and renamed into place once complete. The previous version is
    archived under ``<folder>/_superseded``. Files use Zstandard compression unless the session sets a codec.
    """

    def __init__(
        self, spark: SparkSession, folder: str, suffix: str = ".parquet"
    ) -> None:
        self._spark = spark
        self._folder = StoredPath(spark, str(folder).rstrip("/"))
        self._suffix = suffix

    def path(self, name: str) -> StoredPath:
        """Return the table's storage path."""
        return self._folder / f"{name}{self._suffix}"

    def read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self.path(name).location)

    def exists(self, name: str) -> bool:
        return bool(self.path(name).matches("[!_.]*"))

    def write_aside(self, name: str, df: DataFrame) -> StoredPath:
        """Write a new table version to a staging directory, leaving the current version unchanged."""
        staging_path = self._folder / f"_unfinished/{name}-{uuid.uuid4().hex}"
        _compressed_writer(df).parquet(staging_path.location)
        return staging_path

    def switch(self, name: str, staging_path: StoredPath) -> None:
        """Promote a version staged by ``write_aside`` to the current version."""
        current_path = self.path(name)
        backup_path = (
            self._folder / f"_superseded/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        if had_version := current_path.exists():
            current_path.move_to(backup_path)
        try:
            staging_path.move_to(current_path)
        except Exception:
            if had_version:
                backup_path.move_to(current_path)
            raise

    def _replace(self, name: str, df: DataFrame) -> None:
        self.switch(name, self.write_aside(name, df))

    def _append(self, name: str, df: DataFrame, run_id: str) -> None:
        # Readers skip directories starting with an underscore. The run's _SUCCESS marker stays for idempotency.
        run_dir = self.path(name) / f"_runs/{run_id}"
        if not (run_dir / "_SUCCESS").exists():
            _compressed_writer(df).options(**MARK_SUCCESS).mode("overwrite").parquet(
                run_dir.location
            )
        for file in run_dir.matches("part-*"):
            (run_dir / file).move_to(self.path(name) / file)

    def __str__(self) -> str:
        return self._folder.location


class SchemaDestination(Destination):
    """Stores tables as ``<catalog>.<schema>.<name>``. A missing schema is created, at ``location`` if given."""

    def __init__(
        self,
        spark: SparkSession,
        catalog: str,
        schema: str,
        location: str | None = None,
    ) -> None:
        self._spark = spark
        self._name = f"{catalog}.{schema}"
        self._quoted = f"{quote_identifier(catalog)}.{quote_identifier(schema)}"
        if not spark.catalog.databaseExists(self._quoted):
            location_clause = f"LOCATION {sql_text(location)}" if location else ""
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._quoted} {location_clause}")
        # Other catalogs replace a table in one transaction. The session catalog drops it first and refuses
        # to create a table over untracked files, so this class manages its data files directly.
        self._files = None
        if catalog == SESSION_CATALOG:
            self._files = FolderDestination(
                spark, spark.catalog.getDatabase(self._quoted).locationUri, suffix=""
            )

    @classmethod
    def unnamed(cls, spark: SparkSession) -> SchemaDestination:
        """Create a uniquely named schema in the session catalog, stored in the shared directory."""
        return cls(
            spark,
            SESSION_CATALOG,
            generate_schema_name(),
            new_output_path(spark, "schema"),
        )

    def read(self, name: str) -> DataFrame:
        if self._files and not self._is_listed(name):
            return self._files.read(name)
        return self._spark.table(self._table(name))

    def exists(self, name: str) -> bool:
        return self._is_listed(name) or bool(self._files and self._files.exists(name))

    def define_view(self, name: str, query: str) -> None:
        """Create the view ``name`` from a SQL ``query``, or alter it if it exists."""
        self._spark.sql(
            f"{'ALTER' if self._is_listed(name) else 'CREATE'} VIEW {self._table(name)} AS {query}"
        )

    def _replace(self, name: str, df: DataFrame) -> None:
        if not self._files:
            df.writeTo(self._table(name)).createOrReplace()
            return
        staging_path = self._files.write_aside(name, df)
        if self._is_listed(name) and not self._takes(name, df):
            self._spark.sql(f"DROP TABLE {self._table(name)}")
        self._files.switch(name, staging_path)
        self._list(name, df)

    def _append(self, name: str, df: DataFrame, run_id: str) -> None:
        table = self._table(name)
        run_marker = f"grantlens.run.{run_id}"
        if self._files:
            if self._is_listed(name) and not self._takes(name, df):
                raise ValueError(
                    f"cannot append to {self}.{name}, which has other columns or lies elsewhere"
                )
            self._files._append(name, df, run_id)
            self._list(name, df)
        elif not self._is_listed(name) or run_marker not in dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
        ):
            df.write.mode("append").saveAsTable(table)
            self._spark.sql(
                f"ALTER TABLE {table} SET TBLPROPERTIES ('{run_marker}' = 'appended')"
            )

    def _is_listed(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self._table(name))

    def _takes(self, name: str, df: DataFrame) -> bool:
        """Return whether the registered table is Parquet, is at the expected location and has the schema of ``df``."""
        metadata = {
            row.col_name: row.data_type
            for row in self._spark.sql(f"DESC EXTENDED {self._table(name)}").collect()
        }
        storage_matches = (metadata.get("Provider"), metadata.get("Location")) == (
            "parquet",
            self._files.path(name).location,
        )
        return (
            storage_matches and self._spark.table(self._table(name)).dtypes == df.dtypes
        )

    def _list(self, name: str, df: DataFrame) -> None:
        if self._is_listed(name):
            self._spark.catalog.refreshTable(self._table(name))
        else:
            self._spark.catalog.createTable(
                self._table(name), self._files.path(name).location, "parquet", df.schema
            )

    def _table(self, name: str) -> str:
        return f"{self._quoted}.{quote_identifier(name)}"

    def __str__(self) -> str:
        return self._name


def generate_schema_name() -> str:
    """Generate a unique schema name."""
    return f"grantlens_{uuid.uuid4().hex}"


def destination_or_default(
    destination: Destination | None, spark: SparkSession
) -> Destination:
    """Return ``destination``, or create a new schema destination if none is given."""
    return destination or SchemaDestination.unnamed(spark)


def _compressed_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )
