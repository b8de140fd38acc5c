"""Deduplicate lines and runs of lines by winnowing over line hashes.

The smallest k-gram hash in each sliding window is selected as a fingerprint (Schleimer, Wilkerson
and Aiken, 2003), so two identical runs of the minimum length are guaranteed to share one. Positions are joined
on their fingerprint, and those with a duplicate fingerprint are expanded to every minimum-length window
around them. A window that also occurs earlier is deleted; overlapping windows merge into whole runs.
Each occurrence is compared only with the first occurrence, never pairwise.

By default every line is its own run, however short. When the caller requires longer runs, a long line counts
as several and produces that many independent hashes, because many corpora store a paragraph on one line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.corpus import (
    DOC_KEY,
    covered_by,
    complement_spans,
    key_columns,
    bind_once,
    collect_document_spans,
    text_or_empty,
    with_derived_columns,
)
from grantlens.operators.joins import skew_aware_join
from grantlens.operators.staging import checkpoint, stage

# A line counts as ceil(bytes / LINE_BYTES) lines. This is roughly the width of wrapped text.
LINE_BYTES = 100


def _hashes_per_gram(min_lines: int) -> int:
    """Return the number of line hashes in a window.

    With fewer than two, distinct lines in a large corpus would collide, and no window would span the
    blank lines inside a run.
    """
    return max(min_lines, 2)


def winnow_fingerprints(
    docs: DataFrame, min_lines: int, gram_lines: int, line_bytes: int = LINE_BYTES
) -> DataFrame:
    """Return each selected ``fingerprint`` with its ``DOC_KEY`` and the ``lines`` it can be extended over.

    ``lines`` holds the number and hash of each non-blank line in the windows that selected the fingerprint.
    """
    window_size = _hashes_per_gram(min_lines)
    grams_per_window = window_size - gram_lines + 1

    def hash_line(line: Column, line_number: Column) -> Column:
        def hash_with_seed(seed: Column) -> Column:
            return F.struct(
                line_number.alias("number"), F.xxhash64(seed, line).alias("hash")
            )

        # A line that counts as ``min_lines`` or more is a run by itself, so it fills exactly one window.
        line_weight = F.ceil(F.octet_length(line) / line_bytes)
        n_hashes = F.when(line_weight >= min_lines, window_size).otherwise(line_weight)
        return F.when(
            line.rlike(r"\S"),
            F.transform(F.sequence(F.lit(1), n_hashes), hash_with_seed),
        )

    def compute_fingerprints(lines: Column) -> Column:
        def hash_gram(start: Column) -> Column:
            return F.xxhash64(
                *(lines[start + step]["hash"] for step in range(gram_lines))
            )

        def find_window_minima(grams: Column) -> Column:
            def find_leftmost_minimum(window_start: Column) -> Column:
                indices = [window_start + step for step in range(grams_per_window)]
                return F.array_min(
                    F.array(
                        *(
                            F.struct(grams[i].alias("hash"), i.alias("at"))
                            for i in indices
                        )
                    )
                )

            return F.transform(
                F.sequence(F.lit(0), F.size(lines) - window_size), find_leftmost_minimum
            )

        def build_records(minima: Column) -> Column:
            def build_record(minimum: Column, window_start: Column) -> Column:
                n_windows = sum(
                    minimum.eqNullSafe(F.get(minima, window_start + step)).cast("int")
                    for step in range(grams_per_window)
                )
                covered_lines = F.transform(
                    F.sequence(
                        window_start, window_start + n_windows + window_size - 2
                    ),
                    lambda i: lines[i],
                )
                record = F.struct(
                    minimum["hash"].alias("fingerprint"), covered_lines.alias("lines")
                )
                return F.when(
                    ~minimum.eqNullSafe(F.get(minima, window_start - 1)), record
                )

            return F.array_compact(F.transform(minima, build_record))

        grams = F.transform(F.sequence(F.lit(0), F.size(lines) - gram_lines), hash_gram)
        return F.when(
            F.size(lines) >= window_size,
            bind_once(bind_once(grams, find_window_minima), build_records),
        )

    lines = F.flatten(
        F.array_compact(F.transform(F.split(text_or_empty(), "\n"), hash_line))
    )
    fingerprints = docs.select(
        *key_columns(), bind_once(lines, compute_fingerprints).alias("selected")
    )
    # Use inline_outer: with a plain inline, Spark would evaluate each array twice more to check that it is non-empty.
    return fingerprints.select(*DOC_KEY, F.inline_outer("selected")).filter(
        "fingerprint IS NOT NULL"
    )


def find_repeated_line_spans(
    docs: DataFrame,
    min_lines: int = 1,
    gram_lines: int = 1,
    line_bytes: int = LINE_BYTES,
) -> DataFrame:
    """Return ``DOC_KEY`` and the line range ``start`` to ``end`` (exclusive) of each window that also occurs earlier."""
    if not 1 <= gram_lines <= min_lines:
        raise ValueError(
            "a fingerprint covers at least one line and at most the shortest run"
        )
    if line_bytes < 1:
        raise ValueError("a line is at least one byte wide")
    fingerprints = checkpoint(
        winnow_fingerprints(docs, min_lines, gram_lines, line_bytes)
    )
    duplicate_fingerprints = stage(
        fingerprints.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    lines = F.col("lines")
    offset = F.col("offset")
    window_size = _hashes_per_gram(min_lines)
    windows = checkpoint(
        skew_aware_join(fingerprints, duplicate_fingerprints, ["fingerprint"])
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.size(lines) - window_size))
        )
        .select(
            F.slice(lines["hash"], offset + 1, window_size).alias("hashes"),
            *DOC_KEY,
            lines[offset]["number"].alias("start"),
            (lines[offset + window_size - 1]["number"] + 1).alias("end"),
        )
    )
    position = F.struct("doc", "start")
    occurrence_bounds = windows.groupBy("hashes").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    duplicates = stage(occurrence_bounds.filter("first != last").drop("last"))
    return (
        skew_aware_join(windows, duplicates, ["hashes"])
        .filter(position > F.col("first"))
        .select(*DOC_KEY, "start", "end")
    )


def delete_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    gram_lines: int = 1,
    line_bytes: int = LINE_BYTES,
) -> DataFrame:
    """Remove later occurrences of repeated line runs from ``text``, and add ``n_lines`` and ``n_removed``.

    A run is a sequence of consecutive lines, split on line feeds, that counts as ``min_lines`` or more, so by
    default every later duplicate of a line is removed. A line counts as ``ceil(bytes / line_bytes)`` lines.
    Lines are compared whole, and runs by two or more 64-bit hashes. Blank lines neither count nor break a run,
    and are removed only from inside one. Occurrences are ordered by ``doc_id``, then line number, and all are
    evaluated against the original input.

    Texts with nothing to remove, including null, are unchanged. ``n_lines`` is the input line count, which is
    zero for null or empty text. Null ids sort last. Rows with the same id tie, so duplicate rows do not remove
    each other's lines. An empty table produces no rows, and existing ``n_lines`` and ``n_removed`` are overwritten.
    """

    def remove_spans(spans: Column) -> Column:
        def build_output(lines: Column) -> Column:
            retained_spans = complement_spans(spans, F.size(lines))
            line_numbers = F.flatten(
                F.transform(
                    retained_spans, lambda span: F.sequence(span.start, span.end - 1)
                )
            )
            deduplicated_text = F.array_join(
                F.transform(line_numbers, lambda i: lines[i]), "\n"
            )
            return F.struct(
                F.when(spans.isNull(), F.col("text"))
                .otherwise(deduplicated_text)
                .alias("text"),
                F.when(text_or_empty() == "", 0)
                .otherwise(F.size(lines))
                .cast("long")
                .alias("n_lines"),
                F.coalesce(covered_by(spans), F.lit(0)).alias("n_removed"),
            )

        return bind_once(F.split(text_or_empty(), "\n"), build_output)

    repeated_spans = find_repeated_line_spans(docs, min_lines, gram_lines, line_bytes)
    return with_derived_columns(
        docs, collect_document_spans(repeated_spans), remove_spans
    )
