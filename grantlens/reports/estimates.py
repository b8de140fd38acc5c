"""Approximate, sketch-based metrics for frequently refreshed dashboards."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.privileges import TABLE_READ_PRIVILEGES
from grantlens.model import CATALOG_KEY, PRINCIPAL_KEY, SCHEMA_KEY
from grantlens.plans import access
from grantlens.plans.audit import Audit
from grantlens.reports.exposure import ROLLUP_LEVEL, with_total_row

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def estimate_reader_counts(audit: Audit) -> DataFrame:
    """Estimate distinct readers per schema, per catalog and overall using HyperLogLog.

    It does not matter here which tables of a schema a grantee can read, so grants are deduplicated to
    one row per grantee and schema before groups are expanded. Table-level access is never computed.
    """
    read_grants = audit.grants.at("table").filter(
        F.col("privilege_type").isin(*TABLE_READ_PRIVILEGES)
    )
    readers = audit.expanded.attach(
        read_grants.select("grantee", *SCHEMA_KEY).distinct()
    )
    estimates = (
        access.behind(audit.open_schemas, readers)
        .groupBy(*SCHEMA_KEY)
        .agg(
            F.hll_sketch_agg(F.xxhash64(*PRINCIPAL_KEY), _HLL_PRECISION).alias("sketch")
        )
        .rollup(*SCHEMA_KEY)
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS readers"))
    )
    by_level = with_total_row(estimates).groupBy(F.expr(ROLLUP_LEVEL), *SCHEMA_KEY)
    return by_level.agg(F.expr("coalesce(max(readers), 0) AS reader_estimate"))


def readable_table_percentiles(blocks: DataFrame) -> DataFrame:
    """Return approximate percentiles and the maximum of readable tables per principal, by catalog and type."""
    return (
        blocks.groupBy(*CATALOG_KEY, *PRINCIPAL_KEY)
        .agg(F.expr("sum(bit_count(readable)) AS tables"))
        .groupBy(*CATALOG_KEY, "principal_type")
        .agg(
            F.expr("count(*) AS principal_count"),
            F.expr(
                f"percentile_approx(tables, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY}) AS p"
            ),
            F.expr("max(tables) AS max_tables"),
        )
        .selectExpr(
            *CATALOG_KEY,
            "principal_type",
            "principal_count",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
            "max_tables",
        )
    )


def find_heavy_grantees(table_privileges: DataFrame, min_share: float) -> DataFrame:
    """Find all grantees with at least ``min_share`` of a catalog's table grants, and none below half of that.

    Runs in a single pass and shuffles only a frequent-items sketch per catalog and input partition. The
    error of a sketch with k counters is below 4/k of the rows, here a tenth of ``min_share``, so a
    threshold halfway between the two bounds satisfies both guarantees.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    return (
        table_privileges.filter("grantee IS NOT NULL")
        .groupBy("table_catalog")
        .agg(
            F.expr(f"approx_top_k(grantee, {top_k}, {max_items_tracked}) AS top"),
            F.expr("count(*) AS catalog_rows"),
        )
        .selectExpr(
            "table_catalog", "inline(top) AS (grantee, row_estimate)", "catalog_rows"
        )
        .filter(f"row_estimate >= catalog_rows * {0.75 * min_share}D")
    )
