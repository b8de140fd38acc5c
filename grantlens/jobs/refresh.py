"""The refresh job: writes three direct grant tables, two effective access tables and diagnostics on omissions."""

import hashlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.groups.entries import find_truncated_groups
from grantlens.model import (
    CATALOG_KEY,
    DIRECT_TABLE_NAMES,
    PRINCIPAL_KEY,
    READ_TABLE_NAME,
    WRITE_TABLE_NAME,
)
from grantlens.operators.joins import union_all
from grantlens.operators.staging import checkpoint, run_concurrently
from grantlens.plans.access import filter_write_rows
from grantlens.plans.audit import Audit
from grantlens.plans.bitmaps import TableBitmaps
from grantlens.reports.grantees import unresolved
from grantlens.sinks import Destination
from grantlens.sources.schemas import CATALOG_TABLES, DIRECTORY_TABLES

log = logging.getLogger(__name__)

ACCESS_TABLE_NAMES = (READ_TABLE_NAME, WRITE_TABLE_NAME)
FINISHED_APPENDS_TABLE = "finished_appends"


@dataclass(frozen=True)
class RefreshRun:
    """The destination, write mode and run id shared by all writes in one refresh."""

    destination: Destination
    mode: str = "overwrite"
    run_id: str | None = None

    def write(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write a table and return it as read back from the destination."""
        return self.destination.write(table_name, df, self.mode, self.run_id)

    def warn_of(self, table_name: str, df: DataFrame) -> None:
        """Write a diagnostic table and log a warning if it is not empty."""
        if row_count := self.write(table_name, df).count():
            log.warning(
                "the audit is incomplete: see the %d rows of %s in %s",
                row_count,
                table_name,
                self.destination,
            )


def refresh(
    audit: Audit,
    destination: Destination,
    mode: str = "overwrite",
    run_id: str | None = None,
) -> None:
    """Write all five audit tables, including empty ones.

    An interrupted refresh is safe to rerun. An append with the same options as an unfinished one is treated
    as a retry and writes no duplicates; a scheduler can control this explicitly by passing a ``run_id``.
    """
    for table_names in iter_refresh_steps(audit, destination, mode, run_id):
        log.info("refreshed %s in %s", ", ".join(table_names), destination)


def iter_refresh_steps(
    audit: Audit,
    destination: Destination,
    mode: str = "overwrite",
    run_id: str | None = None,
) -> Iterator[list[str]]:
    """Run the refresh step by step, yielding the names of the audit tables written; the others are untouched."""
    audit.sources.verify(
        CATALOG_TABLES if audit.maps else [*CATALOG_TABLES, *DIRECTORY_TABLES]
    )
    run = RefreshRun(
        destination,
        mode,
        (
            (run_id or _next_append_run_id(audit, destination))
            if mode == "append"
            else None
        ),
    )
    run_concurrently(
        audit.spark,
        *(
            partial(write_direct_table, audit, level, run, packed=True)
            for level in DIRECT_TABLE_NAMES
        ),
        partial(report_omissions, audit, run),
        lambda: audit.expanded,
        lambda: audit.itemised,
    )
    yield list(DIRECT_TABLE_NAMES.values())
    write_access_tables(audit, run, audit.itemised)
    if run.run_id:
        completion_marker_df = audit.spark.range(0, 1, 1, 1).select(
            F.lit(run.run_id).alias("run_id"), F.now().alias("finished_at")
        )
        run.write(FINISHED_APPENDS_TABLE, completion_marker_df)
    yield list(ACCESS_TABLE_NAMES)


def write_direct_table(
    audit: Audit, level: str, run: RefreshRun, packed: bool = False
) -> DataFrame:
    """Write the direct grants for one level and return the table; see ``Audit.direct_grants``."""
    return run.write(DIRECT_TABLE_NAMES[level], audit.direct_grants(level, packed))


def write_access_tables(
    audit: Audit, run: RefreshRun, table_bitmaps: TableBitmaps | None = None
) -> DataFrame:
    """Compute effective access once, write the read and write access tables, and return their union."""
    if run.mode == "overwrite":
        read_access_df = new_rows_df = run.write(
            READ_TABLE_NAME, audit.read_access(table_bitmaps)
        )
    else:
        new_rows_df = checkpoint(audit.read_access(table_bitmaps))
        read_access_df = run.write(READ_TABLE_NAME, new_rows_df)
    return read_access_df.unionByName(
        run.write(WRITE_TABLE_NAME, filter_write_rows(new_rows_df))
    )


def report_omissions(audit: Audit, run: RefreshRun) -> None:
    """Write diagnostic tables for unresolved grantees, per catalog, and groups truncated at the member limit."""
    member_limit = None if audit.maps else audit.options.member_limit
    run_concurrently(
        audit.spark,
        lambda: run.warn_of("unresolved_grantees", unresolved(audit, CATALOG_KEY)),
        lambda: run.warn_of(
            "truncated_groups", find_truncated_groups(audit.sources, member_limit)
        ),
    )


def _next_append_run_id(audit: Audit, destination: Destination) -> str:
    """Return a run id that is stable for these options until an append using it completes."""
    options_hash = hashlib.sha256(repr(audit.options).encode()).hexdigest()[:16]
    finished_count = 0
    if destination.exists(FINISHED_APPENDS_TABLE):
        finished_count = (
            destination.read(FINISHED_APPENDS_TABLE)
            .filter(F.col("run_id").startswith(options_hash))
            .count()
        )
    return f"{options_hash}-{finished_count}"


def summary(destination: Destination) -> DataFrame:
    """Return the current row, principal and privilege counts per audit table and catalog."""
    privilege_count_exprs = dict.fromkeys(
        DIRECT_TABLE_NAMES.values(), "int(privilege_type IS NOT NULL)"
    )
    privilege_count_exprs |= dict.fromkeys(ACCESS_TABLE_NAMES, "size(table_privilege)")
    # Aggregate each table before the union to avoid hashing and shuffling the table name for every row.
    principal_stats_df = union_all(
        destination.read(table_name)
        .groupBy("catalog_name", *PRINCIPAL_KEY)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"sum({count_expr}) AS privilege_count"),
        )
        .withColumn("audit_table", F.lit(table_name))
        for table_name, count_expr in privilege_count_exprs.items()
    )
    return principal_stats_df.groupBy("audit_table", "catalog_name").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr(f"count({', '.join(PRINCIPAL_KEY)}) AS principal_count"),
        F.expr("sum(privilege_count) AS privilege_count"),
    )
