"""Computing a relation once, keeping it safe from executor loss, and knowing how large it is."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import wraps
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from grantlens.session import broadcast_threshold, prepare_shared_folder

# Offset, length and padding of one field in Spark's row format.
_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class Staged:
    """A checkpointed relation with the figures taken while it was written."""

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the measured bytes are within the session's broadcast threshold."""
        return self.size <= broadcast_threshold(self.frame.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The relation as one side of a join: broadcast if it is small, otherwise left to Spark."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def narrowed(self, *columns: str, where: str = "true") -> Staged:
        """Some columns of some rows. The figures are kept, and are now upper bounds."""
        return replace(self, frame=self.frame.filter(where).selectExpr(*columns))

    def remeasured(self) -> Staged:
        """The same relation with its true size as Spark's estimate.

        A checkpoint inherits the estimate of the plan behind it, and every self-join squares that
        number. Long loops must reset it, or planning ends up multiplying millions of digits.
        """
        cached = self.frame.persist()
        try:
            cached.count()
            return replace(self, frame=checkpoint(cached.select("*")))
        finally:
            cached.unpersist()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder and continue from there."""
    prepare_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, **metrics: Column) -> Staged:
    """Checkpoint ``frame`` and, in the same job, measure it and evaluate the aggregates ``metrics``."""
    observation = Observation()
    observed = frame.observe(
        observation,
        F.expr("count(*) AS _rows"),
        F.expr(f"coalesce(sum({_row_size_expr(frame.schema)}), 0) AS _size"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    saved = checkpoint(observed)
    figures = dict(observation.get)
    return Staged(saved, figures.pop("_rows"), figures.pop("_size"), figures)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions at the same time, so that short stages share the cluster."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [action.result() for action in running]


def computed_once(method: Callable[[Any], Any]) -> property:
    """A cached property that threads wait for, rather than each running its Spark jobs again."""

    @wraps(method)
    def get(instance: Any) -> Any:
        state = vars(instance)
        name = f"_computed_{method.__name__}"
        with state.setdefault(f"{name}_lock", Lock()):
            if name not in state:
                state[name] = method(instance)
        return state[name]

    return property(get)


def _row_size_expr(schema: StructType) -> str:
    terms = [f"{_BYTES_PER_FIELD * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            terms.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
        if isinstance(field.dataType, ArrayType | MapType):
            terms.append(f"greatest(size(`{field.name}`), 0) * {_BYTES_PER_FIELD}L")
    return " + ".join(terms)
