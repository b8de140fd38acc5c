"""Datasets for the grants dashboard, derived only from the audit tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.privileges import OWNER
from grantlens.model import (
    CATALOG_KEY,
    DIRECT_TABLE_NAMES,
    GROUP,
    PRINCIPAL_COLUMNS,
    READ_TABLE_NAME,
)
from grantlens.operators.joins import union_all
from grantlens.operators.staging import run_concurrently
from grantlens.plans.access import has_write_access
from grantlens.reports.exposure import audiences
from grantlens.sinks import Destination


def refresh_datasets(destination: Destination) -> DataFrame:
    """Overwrite the dashboard datasets in the same destination as the audit tables, and return the overview.

    - ``dashboard_tables``: reader and writer counts per table.
    - ``dashboard_principals``: readable and writable table counts per principal and catalog.
    - ``dashboard_privileges``: direct grant counts by catalog, level, principal type and privilege.
    - ``dashboard_overview``: summary metrics per catalog, aggregated from the other three datasets.
    """
    effective_access_df = destination.read(READ_TABLE_NAME).withColumn(
        "can_write", has_write_access()
    )
    direct_grants_df = union_all(
        destination.read(name).selectExpr(
            *CATALOG_KEY,
            f"'{level}' AS object_level",
            "principal_type",
            "privilege_type",
        )
        for level, name in DIRECT_TABLE_NAMES.items()
    )
    datasets = {
        "dashboard_tables": audiences(effective_access_df),
        "dashboard_principals": effective_access_df.groupBy(
            *CATALOG_KEY, *PRINCIPAL_COLUMNS
        ).agg(
            F.expr("count(*) AS read_tables"),
            F.expr("count_if(can_write) AS write_tables"),
        ),
        "dashboard_privileges": direct_grants_df.groupBy(*direct_grants_df.columns).agg(
            F.expr("count(*) AS grant_count")
        ),
    }
    written_dfs = run_concurrently(
        effective_access_df.sparkSession,
        *(partial(destination.write, *item) for item in datasets.items()),
    )
    return destination.write("dashboard_overview", _build_overview(*written_dfs))


def _build_overview(
    tables_df: DataFrame, principals_df: DataFrame, privileges_df: DataFrame
) -> DataFrame:
    table_stats_df = tables_df.groupBy(*CATALOG_KEY).agg(
        F.expr("count(*) AS readable_tables"),
        F.expr("count_if(writer_count > 0) AS writable_tables"),
        F.expr("count_if(writer_count = 1) AS sole_writer_tables"),
        F.expr("max(reader_count) AS most_readers"),
    )
    principal_stats_df = principals_df.groupBy(*CATALOG_KEY).agg(
        F.expr("count(*) AS reader_count"),
        F.expr("count_if(write_tables > 0) AS writer_count"),
    )
    explicit_grants_df = privileges_df.filter(
        f"privilege_type IS DISTINCT FROM '{OWNER}'"
    )
    grant_stats_df = explicit_grants_df.groupBy(*CATALOG_KEY).agg(
        F.expr("sum(grant_count) AS explicit_grants"),
        F.expr(
            f"sum(IF(principal_type = '{GROUP}', 0, grant_count)) AS personal_grants"
        ),
    )
    return (
        table_stats_df.join(principal_stats_df, CATALOG_KEY)
        .join(grant_stats_df, CATALOG_KEY, "full")
        .fillna(0)
    )
