"""Transformations that derive effective access from grants.

Grants are expanded to the principals each grantee resolves to, then aggregated per principal and object.
Table privileges take effect only if the principal can also access the parent catalog and schema.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions import privileges
from grantlens.model import (
    PRINCIPAL_OBJECT_KEY,
    OBJECT_KEY,
    PRINCIPAL_COLUMNS,
    PRINCIPAL_KEY,
    PRINCIPAL_NAME_COLUMNS,
    READ,
    TABLE_KEY,
    WRITE,
)
from grantlens.plans.bitmaps import (
    READABLE,
    WRITABLE,
    TableBitmaps,
    merge_bitmaps,
    privilege_list,
)
from grantlens.plans.grants import Grants
from grantlens.plans.resolution import GranteeMap

# SQL expression for a principal's highest access level. Requires a ``can_write`` column.
ACCESS_LEVEL = f"IF(can_write, '{WRITE}', '{READ}') AS access_level"


def get_entry_privileges(
    grants: Grants,
    members: GranteeMap,
    level: str,
    named: bool = False,
    **measures: str,
) -> DataFrame:
    """Return the principals that can access each catalog or schema, with the enabling privileges as ``<level>_bits``.

    ``measures`` are additional SQL aggregates over the grantees that provide those privileges, returned
    as ``<level>_<name>``. Principal names increase shuffle size, so they are included only if ``named`` is set.
    """
    # Co-partition both levels so that ``get_accessible_schemas`` can join them without another shuffle.
    principal_grants = members.attach(_aggregate_entry_bits(grants, level)).repartition(
        *PRINCIPAL_OBJECT_KEY["catalog"]
    )
    aggregates = (
        F.expr(f"{sql} AS {level}_{name}")
        for name, sql in {"bits": "bit_or(bits)", **measures}.items()
    )
    return principal_grants.groupBy(
        *(PRINCIPAL_COLUMNS if named else PRINCIPAL_KEY), *OBJECT_KEY[level]
    ).agg(*aggregates)


def get_accessible_schemas(
    grants: Grants, members: GranteeMap, **measures: str
) -> DataFrame:
    """Return each principal, with names, and its accessible schemas in accessible catalogs; see ``get_entry_privileges``."""
    catalogs = get_entry_privileges(grants, members, "catalog", named=True, **measures)
    return get_entry_privileges(grants, members, "schema", **measures).join(
        catalogs, PRINCIPAL_OBJECT_KEY["catalog"]
    )


def behind(accessible_schemas: DataFrame, block_privileges: DataFrame) -> DataFrame:
    """Restrict privileges on table blocks to accessible schemas, adding the columns of ``get_accessible_schemas``."""
    return block_privileges.join(accessible_schemas, PRINCIPAL_OBJECT_KEY["schema"])


def admitted(
    grants: Grants,
    members: GranteeMap,
    tables: TableBitmaps,
    block_measures: Mapping[str, str],
    **measures: str,
) -> DataFrame:
    """Return each principal's privileges per table block in accessible schemas, with the ``get_accessible_schemas`` columns.

    Each value in ``block_measures`` and ``measures`` is a single SQL aggregate call, over a block's grantees and over
    those that provide catalog or schema access, respectively. All three levels are expanded to principals together and
    shuffled once. A principal's catalog row sorts before its schema rows, and each schema row before its block rows.
    """
    measures = {"bits": "bit_or(bits)", **measures}
    per_grantee = tables.words
    for level in ("catalog", "schema"):
        entry_bits = _aggregate_entry_bits(grants, level).dropna(
            subset=OBJECT_KEY[level]
        )
        per_grantee = per_grantee.unionByName(entry_bits, allowMissingColumns=True)
    # Keep principal names only on catalog rows to reduce shuffle size.
    name_cols = {
        name: F.when(F.isnull("schema_name"), F.col(name))
        for name in PRINCIPAL_NAME_COLUMNS
    }
    principal_grants = (
        members.attach(per_grantee).dropna(subset=PRINCIPAL_KEY).withColumns(name_cols)
    )
    df = merge_bitmaps(
        principal_grants.repartition(*PRINCIPAL_OBJECT_KEY["catalog"]),
        {**block_measures, **measures},
        PRINCIPAL_NAME_COLUMNS,
    )
    for level, child_col, passthrough_cols in (
        ("catalog", "schema_name", PRINCIPAL_NAME_COLUMNS),
        ("schema", "block", []),
    ):
        window = (
            Window.partitionBy(*PRINCIPAL_OBJECT_KEY[level])
            .orderBy(child_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        source_cols = {name: name for name in passthrough_cols} | {
            f"{level}_{name}": name for name in measures
        }
        inherited_cols = {
            name: F.first(F.when(F.isnull(child_col), F.col(source))).over(window)
            for name, source in source_cols.items()
        }
        df = df.withColumns(inherited_cols).filter(
            f"{level}_bits IS NOT NULL AND {child_col} IS NOT NULL"
        )
    return df.drop(*measures)


def build_access_rows(
    block_privileges: DataFrame, tables: TableBitmaps, label: str
) -> DataFrame:
    """Build the read or write access table from full ``block_privileges``, already restricted to accessible schemas."""
    return tables.unfold(
        block_privileges, WRITABLE if label == WRITE else READABLE
    ).select(
        *PRINCIPAL_COLUMNS,
        *TABLE_KEY,
        privileges.decode_privileges("catalog_bits", "catalog").alias(
            "catalog_privilege"
        ),
        privileges.decode_privileges("schema_bits", "schema").alias("schema_privilege"),
        privilege_list().alias("table_privilege"),
        F.lit(label).alias("table_access_label"),
    )


def has_write_access() -> Column:
    """Return a condition that is true when a row of the read access table also grants write access."""
    return privileges.has_any_privilege(
        "table_privilege", privileges.TABLE_MODIFY_PRIVILEGES
    )


def filter_write_rows(read_access: DataFrame) -> DataFrame:
    """Derive the write access table by filtering the read access table."""
    return read_access.filter(has_write_access()).withColumn(
        "table_access_label", F.lit(WRITE)
    )


def build_read_and_write_rows(read_access: DataFrame) -> DataFrame:
    """Build the rows of both access tables in a single pass over ``read_access``."""
    labels = F.when(has_write_access(), F.lit([READ, WRITE])).otherwise(F.lit([READ]))
    return read_access.withColumn("table_access_label", F.explode(labels))


def _aggregate_entry_bits(grants: Grants, level: str) -> DataFrame:
    """Aggregate use privileges into ``bits`` per grantee and object, deduplicating before the fan-out to group members."""
    return (
        grants.at(level)
        .filter(F.col("privilege_type").isin(*privileges.USE_PRIVILEGES[level]))
        .groupBy("grantee", *OBJECT_KEY[level])
        .agg(
            F.bit_or(privileges.encode_privilege("privilege_type", level)).alias("bits")
        )
    )
