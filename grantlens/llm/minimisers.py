"""Partition text windows by minimiser, so identical windows are co-located and adjacent ones are shuffled together."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.arrays import SpanHasher, find_run_starts, split_batches
from grantlens.llm.corpus import DOC_KEY
from grantlens.operators.staging import stage
from grantlens.session import shuffle_partitions

# A key is hot if it alone would fill this fraction of an average shuffle partition.
_HOT_KEY_PARTITION_FRACTION = 0.25
_MIN_HOT_KEY_SAMPLES = 8
_STRINGS_PER_PARTITION = 800_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values, computed in log2(width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


@dataclass(frozen=True)
class LoadEstimate:
    """The number of shuffle ``partitions`` required, and the sorted ``hot`` keys that would skew a partition."""

    partitions: int
    hot: np.ndarray


def estimate_load(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array, SpanHasher], Iterable[tuple]],
    fraction: float,
) -> LoadEstimate:
    """Estimate the shuffle load of all ``texts`` from a sampled ``fraction`` of them.

    ``extract_keys`` yields the keys and content hashes of the strings. Duplicates count once, as they are combined
    before any shuffle. The estimate only affects partitioning: every window is still compared, and results do not
    depend on it. By definition, there are at most four hot keys per partition.
    """

    def extract_partition_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in split_batches(batches):
            for keys, content_hashes in extract_keys(batch["text"], hasher):
                yield pa.record_batch({"key": keys, "content": content_hashes})

    sampled_keys = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(extract_partition_keys, "key long, content long")
    )
    # Aggregate the long tail of rare keys under a single null key.
    key_counts = stage(
        sampled_keys.groupBy("key")
        .agg(F.count_distinct("content").alias("seen"))
        .groupBy(
            F.when(F.col("seen") >= _MIN_HOT_KEY_SAMPLES, F.col("key")).alias("key")
        )
        .agg(F.sum("seen").alias("seen")),
        seen=F.coalesce(F.sum("seen"), F.lit(0)),
    )
    sample_size = key_counts.metrics["seen"]
    required_partitions = (
        math.ceil(sample_size / fraction / _STRINGS_PER_PARTITION) if sample_size else 0
    )
    partitions = max(required_partitions, shuffle_partitions(texts.sparkSession))
    hot_threshold = _HOT_KEY_PARTITION_FRACTION * sample_size / partitions
    hot_keys = [
        row.key
        for row in key_counts.frame.dropna()
        .filter(F.col("seen") >= hot_threshold)
        .collect()
    ]
    return LoadEstimate(partitions, np.sort(np.array(hot_keys, np.int64)))


def with_deterministic_order(texts: DataFrame) -> DataFrame:
    """Sort ``texts`` within partitions so a retried task sees the same batches and resolves the same duplicates."""
    return texts.sortWithinPartitions(*DOC_KEY)


def isin_sorted(keys: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """Return a mask of the ``keys`` found in the sorted array ``hot``. Fast when equal keys are consecutive."""
    if not len(hot):
        return np.zeros(len(keys), bool)
    run_starts = find_run_starts(keys)
    is_hot = hot[np.searchsorted(hot[:-1], keys[run_starts])] == keys[run_starts]
    return np.repeat(is_hot, np.diff(run_starts, append=len(keys)))
