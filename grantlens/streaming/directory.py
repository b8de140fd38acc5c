"""Streaming ingestion of directory pages into a table of directory records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.directory.pages import rejected, sightings
from grantlens.streaming.runtime import (
    StreamJob,
    create_append_flow,
    create_upsert_flow,
)


def first_sightings(pages: DataFrame, folder: str) -> StreamJob:
    """Keep the earliest record for each endpoint and id, even if pages arrive out of order.

    Redelivered pages are deduplicated per record after parsing, so page bodies are never shuffled.
    """
    parsed_df = sightings(pages, "id string, displayName string")
    dedup_key = ["page_id", "position"]
    records_df = (
        parsed_df.filter("reason IS NULL")
        .dropDuplicates(dedup_key)
        .groupBy("endpoint", F.col("record.id").alias("id"))
        .agg(
            F.expr(
                "min(struct(page_id, position, record.displayName AS display_name)) AS first"
            ),
            F.expr("count(*) AS sightings"),
        )
        .select("endpoint", "id", "first.display_name", "first.page_id", "sightings")
    )
    ingest_flow, table = create_upsert_flow(
        folder, "directory_records", records_df, ["endpoint", "id"]
    )
    quarantine_flow, quarantine = create_append_flow(
        folder,
        "rejected_directory_input",
        rejected(parsed_df).dropDuplicates(dedup_key),
    )
    return StreamJob(folder, [ingest_flow, quarantine_flow], table, quarantine)
