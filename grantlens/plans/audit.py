"""The library's entry point: an access audit over one set of sources."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions import privileges
from grantlens.model import (
    GRANTEE_COLUMNS,
    LEVELS,
    OBJECT_KEY,
    PRINCIPAL_COLUMNS,
    PRINCIPAL_KEY,
    READ,
    SCHEMA_KEY,
    TABLE_KEY,
    WRITE,
)
from grantlens.operators.staging import checkpoint, computed_once, run_concurrently
from grantlens.options import AuditOptions
from grantlens.plans import access
from grantlens.plans.bitmaps import (
    ANY_PRIVILEGE,
    BLOCK_KEY,
    ALL_BITMAP_AGGREGATES,
    MODIFIABLE,
    READABLE,
    WRITABLE,
    LosslessBitmaps,
    TableBitmaps,
    is_table_in_bitmap,
    privilege_list,
)
from grantlens.plans.grants import Grants
from grantlens.plans.membership import Membership
from grantlens.plans.resolution import (
    GranteeMap,
    NameIndex,
    SuppliedMaps,
    count_grants_by_grantee,
    expand_groups,
)
from grantlens.sources import Sources


class Audit:
    """Computes the direct grants and effective access of each principal.

    Grantee resolution and table bitmaps are computed once, on first use, and shared by every
    DataFrame that the audit returns, including across threads. Those DataFrames are otherwise lazy.

    Args:
        sources: Catalog objects, grants and the directory.
        options: The audit's scope and settings.
        levels: The object levels whose grantees are resolved. Omitted levels are not read;
            effective access requires all three.
        maps: Grantee-to-principal mappings that replace the directory. If given, the directory is not read.
    """

    def __init__(
        self,
        sources: Sources,
        options: AuditOptions,
        levels: Sequence[str] = LEVELS,
        maps: SuppliedMaps | None = None,
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.options = options
        self.maps = maps
        self.grants = Grants(sources, options, levels)
        self.membership = Membership(sources, options.member_limit)

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        folder: str,
        options: AuditOptions,
        levels: Sequence[str] = LEVELS,
    ) -> Audit:
        """Create an audit of the Parquet tables in ``folder``."""
        return cls(Sources.from_folder(spark, folder), options, levels)

    def with_options(self, options: AuditOptions) -> Audit:
        """Return an all-level audit of the same sources, reusing group membership if the member limit matches."""
        new_audit = Audit(self.sources, options, maps=self.maps)
        if options.member_limit == self.options.member_limit:
            new_audit.membership = self.membership
        return new_audit

    def with_maps(self, maps: SuppliedMaps) -> Audit:
        """Return an audit that uses ``maps`` instead of the directory, reusing the grants and their cached counts."""
        new_audit = Audit(self.sources, self.options, maps=maps)
        new_audit.grants = self.grants
        return new_audit

    @computed_once
    def flat(self) -> GranteeMap:
        """Mapping from each grantee to the single user, service principal or group it resolves to."""
        return GranteeMap(
            (self.maps or NameIndex.of(self.sources, self.options)).resolve(
                self.grants.names()
            )
        )

    @computed_once
    def expanded(self) -> GranteeMap:
        """Mapping from each grantee to its users and service principals, with groups expanded."""
        return GranteeMap(self.expand(), None if self.maps else self.flat)

    def expand(self) -> DataFrame:
        """Return the rows of ``expanded`` without checkpointing, for callers that filter them first."""
        if self.maps:
            return self.maps.expand(self.grants.names())
        flat_map, _ = run_concurrently(
            self.spark, lambda: self.flat, lambda: self.membership.reachability
        )
        return expand_groups(flat_map.frame, self.membership)

    @computed_once
    def open_schemas(self) -> DataFrame:
        """Principals with access to both a schema and its catalog, with a privilege bitmask for each level."""
        return access.get_accessible_schemas(self.grants, self.expanded)

    @computed_once
    def tables(self) -> TableBitmaps:
        """Table-level grants and ownerships, encoded as bitmaps."""
        return TableBitmaps(
            self.grants.at("table"), hot_schemas=self.grants.hot_schemas()
        )

    @computed_once
    def itemised(self) -> LosslessBitmaps:
        """Lossless alternative to ``tables``, so jobs that also need direct grants only encode them once."""
        return LosslessBitmaps(self.grants.at("table"), self.grants.hot_schemas())

    def prepare(self) -> None:
        """Compute ``expanded`` and ``tables`` concurrently instead of sequentially on first use."""
        run_concurrently(self.spark, lambda: self.expanded, lambda: self.tables)

    def members_behind(self, grants: DataFrame) -> GranteeMap:
        """Build the equivalent of ``expanded`` for the given ``grants`` instead of the audit's own."""
        if self.maps:
            return GranteeMap(self.maps.expand(count_grants_by_grantee(grants)))
        flat_map = GranteeMap(self._name_index.resolve(count_grants_by_grantee(grants)))
        return GranteeMap(expand_groups(flat_map.frame, self.membership), flat_map)

    def direct_grants(
        self, level: str | None = None, packed: bool = False
    ) -> DataFrame:
        """Return the grants whose grantee resolves, for one level or all, without expanding groups.

        With ``packed``, table-level grants are decoded from ``itemised`` to avoid shuffling individual rows.
        """
        grants = self.grants.at(level) if level else self.grants.stacked
        use_bitmaps = packed and level == "table" and not self.flat.is_small
        resolved = (
            self.itemised.restored(self.flat)
            if use_bitmaps
            else self.flat.attach(grants)
        )
        return resolved.withColumn("grantee_key", F.col("grantee")).select(
            *grants.columns, *GRANTEE_COLUMNS
        )

    def catalog_access(self) -> DataFrame:
        """Return the principals with access to each catalog and the privileges that grant it."""
        return self._level_access("catalog")

    def schema_access(self) -> DataFrame:
        """Return the principals with an access privilege on each schema, regardless of catalog access."""
        return self._level_access("schema")

    def catalog_schema_access(self) -> DataFrame:
        """Return the principals with access to both a schema and its catalog, and the privileges that grant it."""
        return self.open_schemas.select(
            *PRINCIPAL_COLUMNS,
            *SCHEMA_KEY,
            privileges.decode_privileges("catalog_bits", "catalog").alias(
                "catalog_privilege"
            ),
            privileges.decode_privileges("schema_bits", "schema").alias(
                "schema_privilege"
            ),
        )

    def table_privileges(self) -> DataFrame:
        """Return each principal's privileges on each table, without checking catalog or schema access."""
        return self._table_privileges(ANY_PRIVILEGE)

    def table_readers(self) -> DataFrame:
        """Return the rows of ``table_privileges`` that include a read privilege."""
        return self._table_privileges(READABLE)

    def table_writers(self) -> DataFrame:
        """Return the rows of ``table_privileges`` that include both a read and a write privilege."""
        return self._table_privileges(WRITABLE)

    def admitted(
        self,
        aggregates: Mapping[str, str],
        tables: TableBitmaps | None = None,
        **measures: str,
    ) -> DataFrame:
        """Compute ``aggregates`` per principal and table block, where the catalog and schema are accessible.

        Pass ``tables`` to use finer-grained bitmaps of the audit's grants. See ``access.admitted``.
        """
        if tables is None:
            self.prepare()
        return access.admitted(
            self.grants, self.expanded, tables or self.tables, aggregates, **measures
        )

    def read_access(self, tables: TableBitmaps | None = None) -> DataFrame:
        """Return effective read access to each table, with the privileges held at all three levels."""
        return access.build_access_rows(
            self.admitted(ALL_BITMAP_AGGREGATES, tables), tables or self.tables, READ
        )

    def write_access(self) -> DataFrame:
        """Return effective write access to each table, with the privileges held at all three levels."""
        return access.build_access_rows(
            self.admitted(ALL_BITMAP_AGGREGATES), self.tables, WRITE
        )

    def read_and_write_access(self) -> DataFrame:
        """Return the union of ``read_access`` and ``write_access``."""
        return access.build_read_and_write_rows(self.read_access())

    def access_blocks(self, tables: TableBitmaps | None = None) -> DataFrame:
        """Return the ``readable`` and ``writable`` bitmaps per principal and block, for counting without exploding."""
        bitmaps_df = self.admitted(
            {"readable": f"bit_or({READABLE})", "modifiable": f"bit_or({MODIFIABLE})"},
            tables,
        )
        bitmap_exprs = ["readable", "readable & modifiable AS writable"]
        return bitmaps_df.selectExpr(
            *PRINCIPAL_COLUMNS, *BLOCK_KEY, *bitmap_exprs
        ).filter("readable != 0")

    def effective_access(self, rereadable: bool = False) -> DataFrame:
        """Return a narrow version of ``read_access`` for reports: principal, table and ``can_write``.

        If the result is read several times, set ``rereadable`` to checkpoint the bitmaps before exploding them.
        """
        blocks = (
            checkpoint(self.access_blocks()) if rereadable else self.access_blocks()
        )
        readers = self.tables.unfold(blocks, "readable")
        return readers.select(
            *PRINCIPAL_COLUMNS,
            *TABLE_KEY,
            is_table_in_bitmap("writable").alias("can_write"),
        )

    def custom_access(self, privilege_sets: Mapping[str, Iterable[str]]) -> DataFrame:
        """Return effective access by labelled sets of table privileges, one row per set with any privilege held."""
        label_exprs = [
            F.when(privileges.has_any_privilege("table_privilege", names), label)
            for label, names in privilege_sets.items()
        ]
        return (
            self.tables.unfold(self.admitted(ALL_BITMAP_AGGREGATES), ANY_PRIVILEGE)
            .select(
                *PRINCIPAL_KEY,
                "principal",
                *TABLE_KEY,
                privilege_list().alias("table_privilege"),
            )
            .withColumn(
                "table_access_label",
                F.explode(F.array(*label_exprs).cast("array<string>")),
            )
            .filter("table_access_label IS NOT NULL")
        )

    @computed_once
    def _name_index(self) -> NameIndex:
        return NameIndex.of(self.sources, self.options).staged()

    def _level_access(self, level: str) -> DataFrame:
        privilege_col = privileges.decode_privileges(f"{level}_bits", level).alias(
            "privilege_type"
        )
        access_df = access.get_entry_privileges(
            self.grants, self.expanded, level, named=True
        )
        return access_df.select(*PRINCIPAL_COLUMNS, *OBJECT_KEY[level], privilege_col)

    def _table_privileges(self, bitmap_expr: str) -> DataFrame:
        def list_privileges(tables: TableBitmaps) -> DataFrame:
            exploded_df = tables.unfold(
                tables.held_in_full(self.expanded, named=True), bitmap_expr
            )
            return exploded_df.select(
                *PRINCIPAL_COLUMNS, *TABLE_KEY, privilege_list().alias("privilege_type")
            )

        self.prepare()
        if self.options.ignored_schemas:
            return list_privileges(self.tables)
        # Grants with a null schema are also in scope. They give no effective access but still count as privileges.
        null_schema_tables = TableBitmaps(
            self.grants.at("table")
            .filter("schema_name IS NULL")
            .fillna({"schema_name": ""})
        )
        return list_privileges(self.tables).unionByName(
            list_privileges(null_schema_tables).withColumn("schema_name", F.lit(None))
        )
