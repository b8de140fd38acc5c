"""Parse the raw, paginated JSON responses of a directory service. Supports batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators.staging import checkpoint
from grantlens.sinks import Destination

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Parse records as strings first, so that one malformed record does not invalidate the rest of its page.
_ENVELOPE_SCHEMA = "array<struct<Resources: array<string>, _end: string>>"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``resources``, the JSON string of each record, and ``reason``, which is null for a valid page.

    A valid body is exactly one JSON object. Spark's parser stops after the first value, so each body
    is wrapped in an array with a sentinel, which is the second element only if there is no trailing content.
    """
    sentinel = "string(xxhash64(body))"
    wrapped_body = F.expr(f"""concat('[', body, ',{{"_end":"', {sentinel}, '"}}]')""")
    return pages.select(
        "*",
        F.from_json(wrapped_body, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS).alias(
            "_list"
        ),
    ).selectExpr(
        *pages.columns,
        f"""CASE WHEN array_size(_list) = 2 AND get(_list, 0) IS NOT NULL AND get(_list, 1)._end = {sentinel} THEN NULL
                 WHEN body IS NULL THEN 'no_body'
                 ELSE 'not_a_json_object' END AS reason""",
        "IF(reason IS NULL, coalesce(get(_list, 0).Resources, array()), NULL) AS resources",
    )


def sightings(pages: DataFrame, record_schema: str) -> DataFrame:
    """Explode pages into one row per ``record``, with its ``position`` on the page, and one row per invalid page.

    ``reason`` is null for valid records. Invalid rows keep their original text in ``raw``.
    """
    exploded_df = parse_pages(pages).selectExpr(
        "endpoint",
        "page_id",
        "reason AS page_reason",
        "posexplode(coalesce(resources, array(body))) AS (place, text)",
    )
    record = F.from_json(
        F.expr("IF(page_reason IS NULL, text, NULL)"),
        record_schema,
        _STRICT_JSON_OPTIONS,
    )
    # Wrap in explode so that predicate pushdown cannot make Spark parse a record twice.
    return exploded_df.select(
        "*", F.explode(F.array(record)).alias("record")
    ).selectExpr(
        "endpoint",
        "page_id",
        "IF(page_reason IS NULL, place, NULL) AS position",
        "record",
        "coalesce(page_reason, IF(record.id IS NULL, 'record_without_id', NULL)) AS reason",
        "IF(record.id IS NULL, text, NULL) AS raw",
    )


def rejected(parsed_records: DataFrame) -> DataFrame:
    """Return the invalid pages and records from the output of ``sightings``, in the quarantine schema."""
    return parsed_records.filter("reason IS NOT NULL").select(
        "endpoint", "page_id", "position", "reason", "raw"
    )


def check_listing_completeness(pages: DataFrame, destination: Destination) -> DataFrame:
    """Check whether each listing was captured from its first page to its last.

    A page is expected at index 1 and immediately after every non-empty page. A listing is complete if
    every expected index has a valid page. Invalid pages are written to ``rejected_pages``.
    """
    listing_key = ["endpoint", "listing_id"]
    parsed_pages = checkpoint(
        parse_pages(pages)
        .selectExpr(
            *listing_key,
            "page_id",
            "start_index",
            "array_size(resources) AS size",
            "reason",
            "IF(reason IS NULL, NULL, body) AS body",
        )
        .distinct()
    )
    destination.write(
        "rejected_pages", parsed_pages.filter("reason IS NOT NULL").drop("size")
    )
    received_pages = parsed_pages.selectExpr(
        *listing_key, "start_index", "false AS called", "reason IS NULL AS good", "size"
    )
    expected_pages = parsed_pages.selectExpr(
        *listing_key,
        "explode(array(1L, IF(size > 0, try_add(start_index, size), 1L))) AS start_index",
        "true AS called",
    )
    return (
        received_pages.unionByName(expected_pages, allowMissingColumns=True)
        .groupBy(*listing_key, "start_index")
        .agg(
            F.expr("count_if(good) AS good"),
            F.expr("count_if(NOT good) AS bad"),
            F.expr("coalesce(sum(size), 0) AS records"),
            F.expr("bool_or(called) AS called"),
        )
        .groupBy(*listing_key)
        .agg(
            F.expr("sum(good) AS good_pages"),
            F.expr("sum(bad) AS bad_pages"),
            F.expr("sum(records) AS record_count"),
            F.expr("bool_and(good > 0 OR NOT called) AS is_complete"),
        )
    )
