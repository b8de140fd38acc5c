"""Queries that run each corpus operator, with production settings, on the ``documents`` table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.corpus import read_table, text_bytes
from grantlens.llm.decontamination import find_contamination
from grantlens.llm.line_dedup import delete_repeated_lines
from grantlens.llm.mixing import default_marginals, mix
from grantlens.llm.personal_data import RECOGNIZERS, find_personal_data
from grantlens.llm.quality_classifier import score_quality
from grantlens.llm.quality_rules import assess_quality
from grantlens.llm.simhash import near_duplicate_groups
from grantlens.llm.substring_dedup import remove_repeated_passages
from grantlens.llm.suffix_dedup import remove_repeated_strings
from grantlens.llm.token_counts import count_tokens

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, the items it matches, and its longest match."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce("longest.n_words", F.lit(0)).alias("longest_match"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams seen in an earlier document, and hash the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome for a balanced mix of half the tokens."""
    mixed_df = mix(read_table(spark, data_dir, "documents"), default_marginals())
    return mixed_df.select(
        "doc_id",
        "source",
        "lang",
        F.col("cell")[0].alias("topic"),
        "probability",
        "sampled",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a context window of ``limit`` tokens."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_bytes", F.length(text_bytes()).cast("long")
    )
    return count_tokens(docs, tokenizer_file).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document."""
    deduplicated_df = delete_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "n_lines", "n_removed", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data: counts and a hash for the base kinds, plus all spans."""
    spans = F.col("spans")

    def serialize_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.base
        ),
        F.sha2(serialize_spans(F.filter(spans, lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(spans).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, its posterior probability of being good, and whether it is kept."""
    return assess_quality(read_table(spark, data_dir, "documents")).verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 400-byte substrings, and hash the remaining bytes."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    return score_quality(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
