"""Exports and samples for periodic access recertification reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.model import ACCESS_KEY, OBJECT_KEY, PRINCIPAL_KEY, TABLE_KEY
from grantlens.operators.sampling import stratified_sample
from grantlens.operators.staging import run_concurrently
from grantlens.plans.access import ACCESS_LEVEL
from grantlens.plans.audit import Audit
from grantlens.plans.bitmaps import (
    ANY_PRIVILEGE,
    BLOCK_KEY,
    TableBitmaps,
    is_table_in_bitmap,
)
from grantlens.sinks.sheets import read_sheets, write_sheets


def assign_reviewers(audit: Audit, table_bitmaps: TableBitmaps) -> DataFrame:
    """Add ``reviewers`` to each block: per table, the first resolvable owner of the table, schema or catalog.

    ``table_bitmaps.words`` must have a boolean ``owns`` column that flags ownership rows.
    """
    owner_bitmaps = audit.flat.attach(
        table_bitmaps.words.filter("owns").select("grantee", *BLOCK_KEY, ANY_PRIVILEGE),
        "semi",
    )
    block_owners = owner_bitmaps.groupBy(*BLOCK_KEY).agg(
        F.expr(f"collect_list(struct(grantee, {ANY_PRIVILEGE} AS word)) AS owners")
    )
    blocks = table_bitmaps.blocks.join(block_owners, BLOCK_KEY, "left")
    for level in ("schema", "catalog"):
        owners = audit.flat.attach(audit.grants.owners(level), "semi")
        join_key = OBJECT_KEY[level]
        blocks = blocks.join(
            owners.selectExpr(*join_key, f"grantee AS {level}_owner"), join_key, "left"
        )
    table_owner_expr = (
        "get(filter(owners, owner -> getbit(owner.word, slot) = 1), 0).grantee"
    )
    reviewers_expr = f"transform(table_names, (name, slot) -> coalesce({table_owner_expr}, schema_owner, catalog_owner))"
    return blocks.selectExpr(
        *table_bitmaps.blocks.columns, f"{reviewers_expr} AS reviewers"
    )


def export_sheets(audit: Audit, folder: str, compression: str = "gzip") -> DataFrame:
    """Write every access with its nearest owner to ``<folder>/owner_reviews`` as CSV, and read it back.

    The output is highly repetitive, so it is compressed unless ``compression`` is "none".
    """
    owners = audit.grants.owners("table")
    explicit_grants = audit.grants.explicit("table")
    grants = owners.selectExpr("*", "true AS owns").unionByName(
        explicit_grants.selectExpr("*", "false AS owns")
    )
    table_bitmaps, _ = run_concurrently(
        audit.spark,
        lambda: TableBitmaps(grants, ["owns"], audit.grants.hot_schemas()),
        lambda: audit.expanded,
    )
    access_with_reviewers = table_bitmaps.unfold(
        audit.access_blocks(table_bitmaps),
        "readable",
        assign_reviewers(audit, table_bitmaps),
    )
    reviews = access_with_reviewers.withColumn(
        "can_write", is_table_in_bitmap("writable")
    ).selectExpr(
        *TABLE_KEY,
        "reviewers[slot] AS reviewer",
        *PRINCIPAL_KEY,
        "principal",
        "principal_display_name",
        ACCESS_LEVEL,
    )
    output_path = f"{folder}/owner_reviews"
    write_sheets(
        reviews,
        output_path,
        split_by="catalog_name",
        label="catalog",
        compression=compression,
    )
    return read_sheets(audit.spark, output_path, reviews.schema)


def sample_access(
    effective: DataFrame, seed: int, sampling_ratio: int = 100, min_rows: int = 25
) -> DataFrame:
    """Sample 1 in ``sampling_ratio`` rows per catalog and principal type, and at least ``min_rows`` where available."""

    def get_sample_size(stratum_size: Column) -> Column:
        return F.greatest(F.ceil(stratum_size / sampling_ratio), F.lit(min_rows))

    access_df = effective.select(*PRINCIPAL_KEY, "principal", *TABLE_KEY)
    return stratified_sample(
        access_df, ["catalog_name", "principal_type"], ACCESS_KEY, get_sample_size, seed
    )
