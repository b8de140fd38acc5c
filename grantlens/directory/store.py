"""A persisted copy of the directory, updated by upserting newer listings."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from grantlens.directory.ingest import DirectoryListing
from grantlens.model import ACCOUNT, GROUP, GROUP_KEY, SERVICE_PRINCIPAL, USER
from grantlens.operators.joins import union_all
from grantlens.operators.staging import checkpoint, run_concurrently
from grantlens.sinks import FolderDestination, KeyedTable
from grantlens.sources import SCHEMAS, Sources


@dataclass(frozen=True)
class RecordTable:
    """A directory table and the SQL expressions that map its records to a common schema."""

    table: str
    record_type: str
    name: str
    key: tuple[str, ...] = ("id",)
    scope: str = f"'{ACCOUNT}'"
    active: str = "active"


RECORD_TABLES = {
    USER: RecordTable("dir_users", USER, "user_name"),
    SERVICE_PRINCIPAL: RecordTable(
        "dir_service_principals", SERVICE_PRINCIPAL, "application_id"
    ),
    GROUP: RecordTable(
        "dir_groups",
        GROUP,
        "display_name",
        ("id", "group_scope"),
        "group_scope",
        "boolean(NULL)",
    ),
}
_MEMBERS_TABLE = "dir_group_members"


class DirectoryStore:
    """Stores users, service principals, groups and member lists under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        table_keys = {
            record_table.table: list(record_table.key)
            for record_table in RECORD_TABLES.values()
        } | {_MEMBERS_TABLE: GROUP_KEY}
        self._tables = {
            name: KeyedTable(spark, f"{folder}/{name}", SCHEMAS[name], key)
            for name, key in table_keys.items()
        }

    def load(self, sources: Sources) -> None:
        """Run the initial load from the directory tables in ``sources``, skipping tables already loaded."""
        unloaded_tables = {
            name: table for name, table in self._tables.items() if not table.is_loaded
        }
        run_concurrently(
            self._spark,
            *(
                partial(table.load, sources[name])
                for name, table in unloaded_tables.items()
            ),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the current directory tables by name, for use with ``Sources.replacing``."""
        return {name: table.read() for name, table in self._tables.items()}

    def sync(self, pages_df: DataFrame) -> DataFrame:
        """Upsert the records in ``pages_df`` and return every record with its ``outcome``.

        A listing may be incomplete, so records missing from it are marked ``unlisted`` and retained,
        along with their members. Only new or changed records are written. An interrupted sync is
        rerun in full.
        """
        batch_id = min(table.next_batch for table in self._tables.values())
        listing = DirectoryListing(pages_df)
        incoming_tables = listing.tables()
        incoming_groups_df = incoming_tables["dir_groups"].selectExpr(
            "group_scope", "id AS group_id"
        )
        *outcome_dfs, _, _ = run_concurrently(
            self._spark,
            *(
                partial(
                    self._upsert,
                    batch_id,
                    record_table,
                    incoming_tables[record_table.table],
                )
                for record_table in RECORD_TABLES.values()
            ),
            partial(
                self._tables[_MEMBERS_TABLE].merge,
                batch_id,
                incoming_tables[_MEMBERS_TABLE],
                cleared=incoming_groups_df,
            ),
            partial(
                listing.write,
                FolderDestination(
                    self._spark, f"{self._folder}/quarantine/batch-{batch_id}"
                ),
                {},
            ),
        )
        return union_all(outcome_dfs)

    def _upsert(
        self, batch_id: int, record_table: RecordTable, incoming_df: DataFrame
    ) -> DataFrame:
        table = self._tables[record_table.table]
        value_struct = f"struct({', '.join(name for name in SCHEMAS[record_table.table].names if name not in record_table.key)})"
        merged_df = checkpoint(
            table.read(before=batch_id)
            .selectExpr(*record_table.key, f"{value_struct} AS stored")
            .join(
                incoming_df.selectExpr(*record_table.key, f"{value_struct} AS listed"),
                list(record_table.key),
                "full",
            )
            .selectExpr(
                *record_table.key,
                "coalesce(listed, stored) AS kept",
                """CASE WHEN stored IS NULL THEN 'inserted'
                        WHEN listed IS NULL THEN 'unlisted'
                        WHEN listed <=> stored THEN 'unchanged'
                        ELSE 'updated' END AS outcome""",
            )
            .select(*record_table.key, "kept.*", "outcome")
        )
        table.merge(batch_id, merged_df.filter("outcome IN ('inserted', 'updated')"))
        return merged_df.selectExpr(
            f"'{record_table.record_type}' AS record_type",
            f"{record_table.scope} AS record_scope",
            "id",
            f"{record_table.name} AS record_name",
            "display_name",
            f"{record_table.active} AS active",
            "outcome",
        )
