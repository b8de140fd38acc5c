"""Helpers for keying the documents of a corpus and joining results back while preserving other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators.staging import Staged, checkpoint
from grantlens.session import set_defaults

# ``doc`` orders the documents; ``variant`` is a text hash that distinguishes different texts with the same id.
DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc long, variant long"
NULL_DOC_ID = 2**63 - 1

# A span is a half-open interval within a document, measured in words, lines or bytes.
SPAN_COLUMNS = [*DOC_KEY, "start", "end"]
SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, end long"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python by bytes as well as rows, unless the session already sets a byte limit."""
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"})


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its upstream shuffle files without waiting for garbage collection."""
    checkpointed = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def split_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, derived from a document's id and text."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_DOC_ID)).alias("doc"),
        F.xxhash64(text_or_empty()).alias("variant"),
    ]


def select_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and the UTF-8 ``text`` of each document, ready to be sent to Python workers."""
    limit_arrow_batch_bytes(docs.sparkSession)
    return docs.select(*key_columns(), text_bytes().alias("text"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` or its lambdas reference it."""
    return F.transform(F.array(value), func)[0]


def merge_span_array(spans: Column) -> Column:
    """Sort an array of half-open (``start``, ``end``) spans and merge those that overlap or are adjacent."""

    def merge_endpoints(endpoints: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        return F.zip_with(
            F.filter(
                starts,
                lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True)),
            ),
            F.filter(
                ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
            ),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    endpoints = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return bind_once(endpoints, merge_endpoints)


def collect_document_spans(spans: DataFrame) -> DataFrame:
    """Aggregate ``SPAN_COLUMNS`` rows into one row per ``DOC_KEY`` with an array of merged ``spans``."""
    grouped = spans.groupBy(DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return grouped.withColumn("spans", merge_span_array(F.col("spans")))


def complement_spans(spans: Column, size: Column) -> Column:
    """Return the non-empty gaps in [0, ``size``) not covered by ``spans``, which must be sorted and disjoint."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.concat(spans["start"], F.array(size))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def covered_by(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def find_unused_prefix(docs: DataFrame) -> str:
    """Return a prefix for temporary columns that no column of ``docs`` starts with."""
    prefix = "_work_"
    while any(name.lower().startswith(prefix) for name in docs.columns):
        prefix += "_"
    return prefix


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``docs`` as a column, overwriting any column of the same name."""
    temp_name = find_unused_prefix(docs)
    with_struct = docs.withColumn(temp_name, struct_col)
    return with_struct.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def with_derived_columns(
    docs: DataFrame, results: DataFrame, derive: Callable[..., Column]
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the fields of the struct returned by ``derive``.

    ``derive`` receives the non-key columns of ``results`` as keyword arguments; they are null for
    unmatched documents. ``results`` must have at most one row per ``DOC_KEY``.
    """
    prefix = find_unused_prefix(docs)
    joined = _join_on_key(docs, results, prefix, "left")
    struct_col = derive(
        **{
            name: F.col(prefix + name)
            for name in results.columns
            if name not in DOC_KEY
        }
    )
    return with_struct_fields(joined, struct_col).drop(
        *(prefix + name for name in results.columns)
    )


def exclude_documents(docs: DataFrame, excluded_keys: Staged) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``excluded_keys``.

    No text is shuffled if the measured size of ``excluded_keys`` is small enough to broadcast.
    """
    return (
        _join_on_key(docs, excluded_keys.hinted, find_unused_prefix(docs), "anti")
        if excluded_keys.rows
        else docs
    )


def _join_on_key(docs: DataFrame, right: DataFrame, prefix: str, how: str) -> DataFrame:
    doc, variant = key_columns()
    join_condition = (doc == F.col(f"{prefix}doc")) & (
        variant == F.col(f"{prefix}variant")
    )
    return docs.join(
        right.toDF(*(prefix + name for name in right.columns)), join_condition, how
    )
