"""Exact-size sampling that is deterministic for given data and seed, regardless of row order or partitioning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.operators.staging import stage

_HASH_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame,
    stratum_cols: Sequence[str],
    key_cols: Sequence[str],
    sample_size: Callable[[Column], Column],
    seed: int,
) -> DataFrame:
    """Sample ``sample_size(n)`` rows from each stratum of n rows, and add n as ``stratum_rows``.

    Selects the rows with the lowest seeded hash of ``key_cols``, which must be a unique key. Rows are
    bucketed by the leading bits of the hash and counted, so buckets past the cutoff are dropped without
    sorting and a large stratum is ranked per bucket. ``df`` is read twice.
    """
    hashed = df.selectExpr(
        "*",
        f"xxhash64({int(seed)}, {', '.join(key_cols)}) AS _ticket",
        f"shiftright(_ticket, {64 - _HASH_BUCKET_BITS}) AS _lot",
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    selected_buckets = stage(
        hashed.groupBy(*stratum_cols, "_lot")
        .count()
        .select(
            *stratum_cols,
            "_lot",
            F.sum("count").over(stratum_window).alias("stratum_rows"),
            (
                F.sum("count").over(stratum_window.orderBy("_lot")) - F.col("count")
            ).alias("_earlier"),
        )
        .withColumn("_places", sample_size(F.col("stratum_rows")) - F.col("_earlier"))
        .filter("_places > 0")
    )
    bucket_window = Window.partitionBy(*stratum_cols, "_lot").orderBy(
        "_ticket", *key_cols
    )
    return (
        hashed.join(selected_buckets.hinted, [*stratum_cols, "_lot"])
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter("_place <= _places")
        .select(*df.columns, "stratum_rows")
    )
