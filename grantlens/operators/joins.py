"""Skew-aware equi-joins for cases where a few hot keys produce most of the output.

Adaptive query execution (AQE) splits partitions whose *input* is large. It cannot detect output skew,
such as a modest number of grants multiplied by a modest number of members, so these joins estimate
the output rows for each key and salt the hot ones.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantlens.operators.staging import Staged, stage
from grantlens.session import shuffle_partitions

# Use several slices (salt buckets) per shuffle partition so that hashing distributes them evenly.
_SLICES_PER_PARTITION = 4

# Keys with fewer rows than this are not worth salting, regardless of their share of the output.
MIN_SLICE_SETTING = "spark.grantlens.minSliceRows"
_DEFAULT_MIN_SLICE = 20_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never salted."""
    return int(spark.conf.get(MIN_SLICE_SETTING, str(_DEFAULT_MIN_SLICE)))


def find_hot_keys(
    left: DataFrame,
    on: Sequence[str],
    right: DataFrame | None = None,
    copies: str = "1",
) -> Staged:
    """Return the hot keys of ``left``, or of its join with ``right``, with their slice count and side to split.

    A hot key fills more than one slice, so the fixed total number of slices bounds the number of hot keys.
    If ``left`` is pre-aggregated, the SQL expression ``copies`` gives the row count each of its rows represents.
    """
    num_slices = _SLICES_PER_PARTITION * shuffle_partitions(left.sparkSession)
    threshold = get_hot_key_threshold(left.sparkSession)
    keys = left.selectExpr(*on, f"{copies} AS _left", "0 AS _right")
    if right is not None:
        keys = keys.unionByName(right.selectExpr(*on, "0 AS _left", "1 AS _right"))
    key_stats = keys.groupBy(*on).agg(
        F.expr("double(sum(_left)) * greatest(sum(_right), 1) AS _output"),
        F.expr("sum(_left) >= sum(_right) AS _cut_left"),
    )
    observation = Observation()
    candidates = stage(
        key_stats.observe(observation, F.expr("sum(_output) AS output")).filter(
            f"_output > {threshold}"
        )
    )
    rows_per_slice = (
        max(observation.get["output"] / num_slices, threshold / _SLICES_PER_PARTITION)
        if candidates.rows
        else 1
    )
    slice_counts = candidates.narrowed(
        *on, "_cut_left", f"ceil(_output / {rows_per_slice}D) AS _slices"
    )
    return (
        stage(slice_counts.frame.filter("_slices > 1"))
        if slice_counts.rows
        else slice_counts
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot: Staged,
    how: str = "inner",
) -> DataFrame:
    """Join with salting, splitting the larger side of each hot key into slices and replicating the smaller side.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    Join types other than ``inner`` require ``right`` to be unique on the join key.
    """
    if not hot.rows:
        return left.join(right, list(on), how)

    def add_salt(df: DataFrame, split_condition: str) -> DataFrame:
        # Spark cannot hash map columns, so cast them to strings first.
        hashable_cols = (
            f"string(`{name}`)" if "map<" in dtype else f"`{name}`"
            for name, dtype in df.dtypes
        )
        row_hash = f"xxhash64({', '.join(hashable_cols)})"
        salts = F.expr(
            f"""CASE WHEN {" OR ".join(f"{key} IS NULL" for key in on)} THEN array({row_hash})
                     WHEN _slices IS NULL THEN array(0L)
                     WHEN {split_condition} THEN array(pmod({row_hash}, _slices))
                     ELSE sequence(0L, _slices - 1) END"""
        )
        # The number of hot keys is bounded by the slice count, so always broadcast them to avoid a shuffle.
        annotated = df.join(F.broadcast(hot.frame), list(on), "left")
        return annotated.select(*df.columns, F.explode(salts).alias("_salt"))

    # An explicit partition count stops AQE from coalescing partitions with small input but large output.
    salted_left = add_salt(left, "_cut_left").repartition(
        shuffle_partitions(left.sparkSession), *on, "_salt"
    )
    return salted_left.join(add_salt(right, "NOT _cut_left"), [*on, "_salt"], how).drop(
        "_salt"
    )


def make_reusable_join(
    right: Staged, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins with ``right``, for iterative searches. Hot keys are detected only once."""
    if right.is_small:
        return lambda left: left.join(right.hinted, list(on))
    return partial(
        salted_join,
        right=right.frame,
        on=on,
        hot=find_hot_keys(right.frame, on, right.frame),
    )


def skew_aware_join(
    left: DataFrame, right: Staged, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``right`` is small enough, otherwise a shuffle join with hot keys salted.

    Hot key detection reads the key columns of ``left`` an extra time, so pass a scan or a checkpoint.
    """
    if right.is_small:
        return left.join(right.hinted, list(on), how)
    return salted_join(left, right.frame, on, find_hot_keys(left, on, right.frame), how)
