"""Exact access counts by table, by principal and by level.

Functions that take ``effective`` expect the output of ``Audit.effective_access``. Those that do not need
table names take ``blocks`` from ``Audit.access_blocks`` and count set bits instead of rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.privileges import OWNER
from grantlens.model import (
    CATALOG_KEY,
    PRINCIPAL_OBJECT_KEY,
    PRINCIPAL_KEY,
    SCHEMA_KEY,
    TABLE_KEY,
)
from grantlens.operators.ranking import top_n_per_group
from grantlens.plans.audit import Audit
from grantlens.plans.bitmaps import BLOCK_KEY
from grantlens.plans.grants import object_columns
from grantlens.plans.membership import get_users_and_service_principals

ROLLUP_LEVEL = """CASE WHEN schema_name IS NOT NULL THEN 'schema'
                       WHEN catalog_name IS NOT NULL THEN 'catalog'
                       ELSE 'total' END AS rollup_level"""

# Maps each column of the privilege matrix to the privileges it counts.
_PRIVILEGE_MATRIX_COLUMNS = {
    "owner_grants": (OWNER,),
    "all_privileges_grants": ("ALL_PRIVILEGES",),
    "select_grants": ("SELECT",),
    "modify_grants": ("MODIFY",),
    "use_grants": ("USE_CATALOG", "USE_SCHEMA"),
}


def audiences(effective: DataFrame) -> DataFrame:
    """Count the readers and writers of each table that has any.

    Taking the max of a name forces a sort-based aggregation, so readers, which need no name, are counted separately.
    """
    table_key = ["table_name", *SCHEMA_KEY]
    readers = effective.groupBy(*table_key).agg(F.expr("count(*) AS readers"))
    writer_aggs = [
        "count(*) AS writers",
        "count_if(principal_type = 'user') AS users",
        "max(principal) AS name",
    ]
    writers = (
        effective.filter("can_write").groupBy(*table_key).agg(*map(F.expr, writer_aggs))
    )
    return readers.join(writers, table_key, "left").selectExpr(
        *table_key,
        "readers AS reader_count",
        "nvl(writers, 0) AS writer_count",
        "nvl(users, 0) AS user_writer_count",
        "IF(writers = 1, name, NULL) AS sole_writer",
    )


def count_access_per_table(audit: Audit) -> DataFrame:
    """Count the readers and writers of every in-scope table, including tables that have none."""
    tables = audit.grants.in_scope(
        audit.sources["info_tables"].selectExpr(*object_columns("table"), "table_type")
    )
    return tables.join(audiences(audit.effective_access()), TABLE_KEY, "left").fillna(0)


def rank_most_exposed_tables(effective: DataFrame, per_catalog: int) -> DataFrame:
    """Return the top ``per_catalog`` tables in each catalog, ranked by reader count."""
    counts = audiences(effective).select(*TABLE_KEY, "reader_count", "writer_count")
    order_by = [
        F.desc("reader_count"),
        F.desc("writer_count"),
        "schema_name",
        "table_name",
    ]
    return top_n_per_group(counts, CATALOG_KEY, order_by, per_catalog, "exposure_rank")


def count_accessible_objects(blocks: DataFrame) -> DataFrame:
    """Count the accessible catalogs, schemas and tables of each principal that has any access."""
    table_aggs = [
        F.expr("sum(read_tables) AS read_tables"),
        F.expr("sum(write_tables) AS write_tables"),
    ]
    return (
        blocks.groupBy(*PRINCIPAL_KEY, *SCHEMA_KEY)
        .agg(
            F.expr("sum(bit_count(readable)) AS read_tables"),
            F.expr("sum(bit_count(writable)) AS write_tables"),
        )
        .groupBy(*PRINCIPAL_KEY, *CATALOG_KEY)
        .agg(F.expr("count(*) AS schema_count"), *table_aggs)
        .groupBy(*PRINCIPAL_KEY)
        .agg(
            F.expr("count(*) AS catalog_count"),
            F.expr("sum(schema_count) AS schema_count"),
            *table_aggs,
        )
    )


def count_access_per_principal(audit: Audit) -> DataFrame:
    """Return ``count_accessible_objects`` for every named user and service principal, with zeros for no access."""
    principals = (
        get_users_and_service_principals(audit.sources)
        .filter("principal IS NOT NULL")
        .select(*PRINCIPAL_KEY, "principal")
    )
    return principals.join(
        count_accessible_objects(audit.access_blocks()), PRINCIPAL_KEY, "left"
    ).fillna(0)


def rollup(blocks: DataFrame) -> DataFrame:
    """Count accesses, tables, readers and writers per schema, per catalog and overall.

    Each principal is counted once per schema and catalog by flagging its first block there. A single aggregation
    then yields one row per block, plus one per principal for the total. Only those rows are replicated
    across the three levels.
    """
    flags = {}
    for level, order_cols in (
        ("catalog", ["schema_name", "block"]),
        ("schema", ["block"]),
    ):
        window = Window.partitionBy(*PRINCIPAL_OBJECT_KEY[level])
        is_first = F.row_number().over(window.orderBy(*order_cols)) == 1
        flags[f"{level}_readers"] = is_first
        flags[f"{level}_writers"] = is_first & F.expr("bool_or(writable != 0)").over(
            window
        )
    subtotals = blocks.withColumns(flags).groupingSets(
        [BLOCK_KEY, PRINCIPAL_KEY], *BLOCK_KEY, *PRINCIPAL_KEY
    )
    subtotals = subtotals.agg(
        F.expr("sum(bit_count(readable)) AS accesses"),
        F.expr("bit_count(bit_or(readable)) AS tables"),
        F.expr("int(principal_id IS NOT NULL) AS total_readers"),
        F.expr(
            "int(principal_id IS NOT NULL AND bool_or(writable != 0)) AS total_writers"
        ),
        *(F.count_if(name).alias(name) for name in flags),
    )
    per_level = (
        with_total_row(subtotals)
        .selectExpr(
            "* EXCEPT (catalog_name, schema_name)",
            """stack(3, 'schema', catalog_name, schema_name, 'catalog', catalog_name, NULL, 'total', NULL, NULL)
               AS (rollup_level, catalog_name, schema_name)""",
        )
        .filter("block IS NOT NULL OR rollup_level = 'total'")
    )
    metric_template = "CASE rollup_level WHEN 'schema' THEN schema_{0} WHEN 'catalog' THEN catalog_{0} ELSE total_{0} END"
    return per_level.groupBy("rollup_level", *SCHEMA_KEY).agg(
        F.expr(
            "coalesce(sum(accesses) FILTER (WHERE block IS NOT NULL), 0) AS access_count"
        ),
        F.expr(
            "coalesce(sum(tables) FILTER (WHERE block IS NOT NULL), 0) AS table_count"
        ),
        F.expr(
            f"coalesce(sum({metric_template.format('readers')}), 0) AS reader_count"
        ),
        F.expr(
            f"coalesce(sum({metric_template.format('writers')}), 0) AS writer_count"
        ),
    )


def with_total_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup has a grand total even when ``df`` is empty."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).drop("id"), allowMissingColumns=True
    )


def build_privilege_matrix(direct_grants: DataFrame) -> DataFrame:
    """Count distinct direct grants by catalog, object level and principal type, pivoted by privilege category."""
    privilege = F.coalesce("privilege_type", F.lit(""))
    known_privileges = [
        name for names in _PRIVILEGE_MATRIX_COLUMNS.values() for name in names
    ]
    return (
        direct_grants.select(
            "object_level", "grantee", *TABLE_KEY, "privilege_type", "principal_type"
        )
        .distinct()
        .groupBy("catalog_name", "object_level", "principal_type")
        .agg(
            *(
                F.count_if(privilege.isin(*names)).alias(column)
                for column, names in _PRIVILEGE_MATRIX_COLUMNS.items()
            ),
            F.count_if(~privilege.isin(*known_privileges)).alias("other_grants"),
        )
    )
