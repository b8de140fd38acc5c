"""A common interface to source tables in Parquet directories, catalogs or DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.sources.schemas import CATALOG_TABLES, SCHEMAS, check_schema
from grantlens.storage import read_parquet_schema

DEFAULT_INFORMATION_SCHEMA = "system.information_schema"


class Sources:
    """Provides source tables by name, such as ``sources["table_privileges"]``.

    Tables are loaded and validated lazily, so a job needs only the ones it reads. Each has exactly its
    declared columns. A schema mismatch raises ``SourceSchemaError`` before any row is read.
    """

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, data: Data) -> Sources:
        """Return ``data`` if it is already a ``Sources``; otherwise treat it as a directory path."""
        return data if isinstance(data, Sources) else cls.from_folder(spark, data)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Read tables from ``<folder>/<name>.parquet``, each a single file or a directory."""

        def load_table(name: str) -> DataFrame:
            df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
            # Parquet reads a missing column as null, which would be mistaken for "nobody has access".
            files = sorted(df.inputFiles())
            for file in {*files[:1], *files[-1:]}:
                check_schema(name, read_parquet_schema(spark, file))
            return df

        return cls(spark, load_table)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        directory_schema: str,
        information_schema: str = DEFAULT_INFORMATION_SCHEMA,
    ) -> Sources:
        """Read objects and grants from standard information schema views, and the rest from ``directory_schema``.

        Each table is refreshed on load to avoid stale data in the session cache.
        """

        def load_table(name: str) -> DataFrame:
            table = f"{information_schema if name in CATALOG_TABLES else directory_schema}.{catalog_table_name(name)}"
            spark.catalog.refreshTable(table)
            return _conform_to_schema(name, spark.table(table))

        return cls(spark, load_table)

    @classmethod
    def from_frames(cls, spark: SparkSession, **dfs: DataFrame) -> Sources:
        """Create sources from DataFrames keyed by table name."""
        return cls(spark, lambda name: _conform_to_schema(name, dfs[name]))

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            self.spark,
            lambda name: (
                _conform_to_schema(name, overrides[name])
                if name in overrides
                else self[name]
            ),
        )

    def verify(self, names: Iterable[str]) -> list[DataFrame]:
        """Load and validate tables eagerly, so a job fails before writing any output."""
        return [self[name] for name in names]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]


# Input to a batch query: the path to a directory of Parquet tables, or a Sources instance.
Data = str | Sources


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of the source table ``name`` under ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def catalog_table_name(name: str) -> str:
    """Map the source table ``name`` to its name in the catalog."""
    return name.removeprefix("info_")


def _conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    check_schema(name, df.schema)
    return df.select(
        *(
            (
                field.name
                if field.name in df.columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in SCHEMAS[name]
        )
    )
