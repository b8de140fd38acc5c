"""The grants and ownerships that an audit covers."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.names import is_in
from grantlens.functions.privileges import OWNER
from grantlens.model import LEVELS, OBJECT_KEY, SCHEMA_KEY, SOURCE_TABLE_KEY, TABLE_KEY
from grantlens.operators.joins import find_hot_keys, get_hot_key_threshold, union_all
from grantlens.operators.staging import Staged, computed_once, stage
from grantlens.options import AuditOptions
from grantlens.sources import Sources
from grantlens.sources.schemas import OBJECT_TABLES, PRIVILEGE_TABLES

# Above this many listed catalogs, grants are restricted with a semi join instead of an IN filter.
_CATALOGS_PER_FILTER = 200

_HOT_SCHEMA_MIN_OCCURRENCES = 200


class Grants:
    """Rows of ``grantee``, object key and ``privilege_type`` at catalog, schema or table level.

    No cleaning is applied: duplicates, null grantees and null privileges are all retained.
    """

    def __init__(
        self, sources: Sources, options: AuditOptions, levels: Sequence[str] = LEVELS
    ) -> None:
        self._sources = sources
        self._options = options
        self._levels = levels
        self._by_level: dict[str, DataFrame] = {}

    def owners(self, level: str) -> DataFrame:
        """Return one row per listed object, assigning its owner the ``OWNER`` privilege."""
        return self.in_scope(self._owner_rows(level))

    def explicit(self, level: str) -> DataFrame:
        """Return explicitly granted privileges, including those on objects missing from the object table."""
        return self.in_scope(self._privilege_rows(level))

    def at(self, level: str) -> DataFrame:
        """Return the union of ownerships and explicit grants for one level."""
        if level not in self._levels:
            raise ValueError(
                f"this audit covers the levels {list(self._levels)}, not {level!r}"
            )
        if level not in self._by_level:
            grants_df = self._owner_rows(level).unionByName(self._privilege_rows(level))
            self._by_level[level] = self.in_scope(grants_df)
        return self._by_level[level]

    @cached_property
    def stacked(self) -> DataFrame:
        """The union of ownerships and explicit grants across all levels, labelled by ``object_level``."""
        return union_grant_levels({level: self.at(level) for level in self._levels})

    def in_scope(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the audited catalogs and, if it has a ``schema_name`` column, the audited schemas."""
        options, columns = self._options, df.columns
        if options.ignored_schemas and "schema_name" in columns:
            df = df.filter(~F.col("schema_name").isin(*options.ignored_schemas))
        if self._catalog_names is not None:
            return df.filter(is_in("catalog_name", self._catalog_names))
        catalogs_df = self._listed_catalogs().selectExpr("catalog_name AS _listed")
        return df.join(catalogs_df, F.expr("catalog_name = _listed"), "semi")

    @computed_once
    def census(self) -> Staged:
        """The ``grant_count`` per grantee and per schema, computed in a single pass.

        Schema rows have a null ``grantee`` and count table-level grants. They are only used to decide
        whether to salt a schema, so they are estimated by sampling every n-th grant.
        """
        sample_interval = max(
            get_hot_key_threshold(self._sources.spark) // _HOT_SCHEMA_MIN_OCCURRENCES, 1
        )
        is_sampled_expr = f"object_level = 'table' AND monotonically_increasing_id() % {sample_interval} = 0 AS is_sampled"
        counts_df = (
            self.stacked.selectExpr("grantee", *SCHEMA_KEY, is_sampled_expr)
            .selectExpr(
                "*",
                "explode(IF(is_sampled, array(false, true), array(false))) AS for_schema",
            )
            .groupBy(
                F.expr("IF(for_schema, NULL, grantee) AS grantee"),
                *(
                    F.expr(f"IF(for_schema, {name}, NULL) AS {name}")
                    for name in SCHEMA_KEY
                ),
            )
            .agg(F.expr(f"sum(IF(for_schema, {sample_interval}, 1)) AS grant_count"))
        )
        return stage(
            counts_df,
            largest_schema=F.expr(
                "nvl(max(IF(schema_name IS NULL, 0, grant_count)), 0)"
            ),
        )

    def names(self) -> DataFrame:
        """Return each ``grantee_key`` with its ``grant_count``."""
        return self.census.frame.filter("grantee IS NOT NULL").selectExpr(
            "grantee AS grantee_key", "grant_count"
        )

    def hot_schemas(self) -> Staged:
        """Return the schemas that are hot keys in the table-level grants; see ``find_hot_keys``."""
        schema_counts = self.census.narrowed(
            *SCHEMA_KEY, "grant_count", where="schema_name IS NOT NULL"
        )
        if schema_counts.metrics["largest_schema"] <= get_hot_key_threshold(
            self._sources.spark
        ):
            return Staged(schema_counts.frame.limit(0), rows=0, size=0, metrics={})
        return find_hot_keys(schema_counts.frame, SCHEMA_KEY, copies="grant_count")

    @computed_once
    def _catalog_names(self) -> list[str] | None:
        """The audited catalog names for predicate pushdown, or None if there are too many for an IN filter."""
        if self._options.catalogs is not None:
            return list(self._options.catalogs)
        names = [
            name
            for (name,) in self._listed_catalogs()
            .select("catalog_name")
            .take(_CATALOGS_PER_FILTER + 1)
        ]
        return names if len(names) <= _CATALOGS_PER_FILTER else None

    def _listed_catalogs(self) -> DataFrame:
        return self._sources["info_catalogs"].filter(
            ~F.col("catalog_name").isin(list(self._options.ignored_catalogs))
        )

    def _owner_rows(self, level: str) -> DataFrame:
        return self._sources[OBJECT_TABLES[level]].selectExpr(
            f"{level}_owner AS grantee",
            *object_columns(level),
            f"'{OWNER}' AS privilege_type",
        )

    def _privilege_rows(self, level: str) -> DataFrame:
        return to_grants(self._sources[PRIVILEGE_TABLES[level]], level)


def object_columns(level: str) -> list[str]:
    """Return expressions that select an object's key from a source table, aliased to the audit's column names."""
    if level == "table":
        return [
            f"{source_col} AS {alias}"
            for source_col, alias in zip(SOURCE_TABLE_KEY, TABLE_KEY)
        ]
    return OBJECT_KEY[level]


def to_grants(privileges_df: DataFrame, level: str) -> DataFrame:
    """Project rows from the schema of a privilege source table to the schema used by ``Grants``."""
    return privileges_df.selectExpr("grantee", *object_columns(level), "privilege_type")


def union_grant_levels(grants_by_level: dict[str, DataFrame]) -> DataFrame:
    """Union grants from several levels, filling the key columns below each object's level with nulls."""
    return union_all(
        grants.selectExpr(
            f"'{level}' AS object_level",
            "grantee",
            *(
                name if name in OBJECT_KEY[level] else f"string(NULL) AS {name}"
                for name in TABLE_KEY
            ),
            "privilege_type",
        )
        for level, grants in grants_by_level.items()
    )
