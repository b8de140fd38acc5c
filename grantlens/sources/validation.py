"""Data quality checks on the six catalog sources: null keys, duplicates and dangling references."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.model import LEVELS, OBJECT_KEY, SOURCE_TABLE_KEY, TABLE_KEY
from grantlens.operators.joins import union_all
from grantlens.operators.sieve import bloom_filtered_join
from grantlens.operators.staging import run_concurrently, stage
from grantlens.sinks import Destination
from grantlens.sources.schemas import CATALOG_TABLES, OBJECT_TABLES, PRIVILEGE_TABLES
from grantlens.sources.tables import Sources

FINDINGS_TABLE = "grant_source_findings"

# Maps each failure reason to the summary column that counts its rows.
_COUNTED_REASONS = {
    "null_grantee": "null_grantees",
    "null_schema": "null_schemas",
    "null_privilege": "null_privileges",
    "dangling": "dangling_rows",
}


def validate(sources: Sources, destination: Destination) -> DataFrame:
    """Validate the schemas, write invalid rows with their failure reasons, and return counts per source."""
    sources.verify(CATALOG_TABLES)
    findings_df = destination.write(FINDINGS_TABLE, findings(sources))
    row_counts_df = union_all(
        sources[name].selectExpr(f"'{name}' AS source_table", "count(*) AS row_count")
        for name in CATALOG_TABLES
    )
    failure_counts_df = findings_df.groupBy("source_table").agg(
        *(
            F.expr(
                f"sum(IF(array_contains(reasons, '{reason}'), copies, 0)) AS {column}"
            )
            for reason, column in _COUNTED_REASONS.items()
        ),
        F.expr("sum(copies - 1) AS repeated_rows"),
    )
    return row_counts_df.join(failure_counts_df, "source_table", "left").fillna(0)


def findings(sources: Sources) -> DataFrame:
    """Return each distinct invalid row with its number of ``copies`` and all its failure ``reasons``."""
    parent_levels = dict(zip(LEVELS, (None, *LEVELS)))
    checks = [
        partial(
            _validate_source, sources, OBJECT_TABLES[level], level, parent_levels[level]
        )
        for level in LEVELS
    ]
    checks += [
        partial(_validate_source, sources, PRIVILEGE_TABLES[level], level, level)
        for level in LEVELS
    ]
    return union_all(run_concurrently(sources.spark, *checks)).filter(
        "size(reasons) > 0"
    )


def _validate_source(
    sources: Sources, name: str, level: str, listed_at: str | None
) -> DataFrame:
    """Return the distinct rows of one source with their failure reasons.

    If ``listed_at`` is set, each row must reference an existing object at that level.
    """
    source_df = (
        _with_audit_names(sources[name])
        .withColumnRenamed(f"{level}_owner", "grantee")
        .drop("grantor")
    )
    distinct_df = source_df.groupBy(*source_df.columns).agg(
        F.expr("count(*) AS copies")
    )
    conditions = {"null_grantee": "grantee IS NULL"}
    if "schema_name" in source_df.columns:
        conditions["null_schema"] = "schema_name IS NULL"
    if "privilege_type" in source_df.columns:
        conditions["null_privilege"] = "privilege_type IS NULL"
    if listed_at:
        join_key = OBJECT_KEY[listed_at]
        objects_df = _with_audit_names(sources[OBJECT_TABLES[listed_at]])
        # Look up each distinct key once, so only rows that reference missing objects are shuffled again.
        missing_keys = stage(
            source_df.select(*join_key)
            .distinct()
            .join(objects_df, join_key, "anti")
            .selectExpr("*", "true AS missing")
        )
        distinct_df = bloom_filtered_join(distinct_df, missing_keys, join_key, "left")
        conditions["dangling"] = " OR ".join(
            ["missing", *(f"{column} IS NULL" for column in join_key)]
        )
    conditions["repeated"] = "copies > 1"
    reasons_sql = ", ".join(
        f"IF({condition}, '{reason}', '')" for reason, condition in conditions.items()
    )
    return distinct_df.selectExpr(
        f"'{name}' AS source_table",
        *(
            column if column in source_df.columns else f"string(NULL) AS {column}"
            for column in ["grantee", *TABLE_KEY, "privilege_type"]
        ),
        "copies",
        f"array_remove(array({reasons_sql}), '') AS reasons",
    )


def _with_audit_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(dict(zip(SOURCE_TABLE_KEY, TABLE_KEY)))
