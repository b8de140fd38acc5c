"""Sample a corpus to target mixture weights by iterative proportional fitting, using only DataFrame functions.

Token counts are aggregated per cell, a combination of source, language and topic. Raking (Deming and Stephan,
1940) rescales the cell weights for one marginal at a time, until the expected sample has the target share
of tokens in every source, language and topic simultaneously. Each document is then sampled with its cell's
weight as the probability. The cells remain a DataFrame regardless of their cardinality.
"""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.corpus import (
    key_columns,
    find_unused_prefix,
    text_or_empty,
    split_words,
)
from grantlens.operators.joins import skew_aware_join
from grantlens.operators.staging import Staged, stage

_LOG = logging.getLogger(__name__)

_BYTES_PER_PARTITION = 32 << 20
# The weight of a cell with too few tokens for its target grows on every iteration; this cap keeps it finite.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class Marginal:
    """A dimension to stratify the corpus by, and the target weight of each of its values.

    ``targets`` maps values (strings or None) to relative weights; unlisted values are not
    sampled. Without ``targets``, a value's weight is its token count raised to ``exponent``, so 1
    preserves the natural distribution and 0 makes it uniform.
    """

    value: Column
    targets: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.targets or {}).values()):
            raise ValueError("target weights cannot be negative")

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the relative target weight of ``value`` given its token count, or zero if it has no tokens."""
        if self.targets is None:
            return F.when(tokens > 0, F.pow(tokens, self.exponent)).otherwise(0.0)
        non_null_targets = {
            name: float(weight)
            for name, weight in self.targets.items()
            if name is not None
        }
        lookup = F.from_json(F.lit(json.dumps(non_null_targets)), "map<string,double>")
        target_weight = F.when(
            value.isNull(), float(self.targets.get(None, 0))
        ).otherwise(F.try_element_at(lookup, value))
        return F.coalesce(F.when(tokens > 0, target_weight), F.lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """The fitted ``cells``, each with its ``values``, ``tokens`` and sampling ``probability``.

    ``miss`` is the residual error of the worst-fitting marginal, as a fraction of the token budget.
    """

    cells: Staged
    miss: float


def minhash_topic(text: Column, num_topics: int = 8) -> Column:
    """Derive a pseudo-topic from a MinHash of the text's long words, for corpora without topic labels.

    Texts that share more long words are more likely to get the same topic. Null if there are no long words.
    """
    long_words = F.filter(split_words(text), lambda word: F.octet_length(word) >= 8)
    return F.pmod(
        F.array_min(F.transform(long_words, lambda word: F.xxhash64(word))),
        F.lit(num_topics),
    )


def default_marginals(topic: Column | None = None) -> list[Marginal]:
    """Return marginals that slightly flatten topics and languages, and weight sources by the square root of their size."""
    return [
        Marginal(
            minhash_topic(text_or_empty()) if topic is None else topic, exponent=0.9
        ),
        Marginal(F.col("lang"), exponent=0.8),
        Marginal(F.col("source"), exponent=0.5),
    ]


def rake(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens: Column,
    token_share: float,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> Mixture:
    """Fit probabilities so the expected sample has ``token_share`` of all ``tokens`` and matches all ``marginals``.

    Probabilities are capped at 1, and the other cells compensate for the capped ones. For infeasible targets,
    fitting stops once an iteration no longer improves; the residual error is logged and reported as ``miss``.
    """
    if not marginals or not 0 < token_share <= 1:
        raise ValueError("give at least one marginal, and a token share in (0, 1]")
    initial_cells = stage(
        docs.select(
            _values(marginals).alias("values"),
            F.greatest(tokens, F.lit(0)).alias("tokens"),
        )
        .groupBy("values")
        .agg(
            F.sum("tokens").alias("tokens"), F.lit(float(token_share)).alias("weight")
        ),
        tokens=F.coalesce(F.sum("tokens"), F.lit(0)),
    )
    token_budget = token_share * initial_cells.metrics["tokens"]
    partitions = max(math.ceil(initial_cells.size / _BYTES_PER_PARTITION), 1)
    cells = initial_cells
    error = math.inf if token_budget else 0.0
    for _ in range(max_iterations if token_budget else 0):
        previous_error, marginal_errors = error, []
        for index, marginal in enumerate(marginals):
            cells = _fit_marginal(
                cells.frame.coalesce(partitions), index, marginal, token_budget
            )
            marginal_errors.append(cells.metrics["off"] / token_budget)
        cells = cells.remeasured()
        error = max(marginal_errors)
        if error <= tolerance or abs(previous_error - error) <= tolerance / 10:
            break
    if error > 10 * tolerance:
        _LOG.warning(
            "the corpus cannot meet the target weights: %.1f%% of the token budget is off",
            100 * error,
        )
    fitted_cells = cells.frame.select(
        "values", "tokens", F.least("weight", F.lit(1.0)).alias("probability")
    )
    return Mixture(replace(cells, frame=fitted_cells), error)


def _fit_marginal(
    cells: DataFrame, index: int, marginal: Marginal, token_budget: float
) -> Staged:
    """Rescale the weights to one marginal's targets. The ``off`` metric is the absolute adjustment, in tokens."""
    # Keep the value in a one-element array so that the join key is null-safe.
    cells = cells.withColumn("value", F.slice("values", index + 1, 1))
    totals = stage(
        cells.groupBy("value").agg(
            F.sum(F.col("tokens") * F.least("weight", F.lit(1.0))).alias("drawn"),
            marginal.weight(F.col("value")[0], F.sum("tokens")).alias("target"),
        ),
        targets=F.sum("target"),
    )
    target_tokens = F.col("target") * (token_budget / (totals.metrics["targets"] or 1))
    scale_factor = F.coalesce(F.try_divide(target_tokens, "drawn"), F.lit(0.0))
    scaled_cells = skew_aware_join(cells, totals, ["value"]).select(
        "values",
        "tokens",
        F.least(F.col("weight") * scale_factor, F.lit(_MAX_WEIGHT)).alias("weight"),
        (
            F.col("tokens") * F.least("weight", F.lit(1.0)) * F.abs(scale_factor - 1)
        ).alias("off"),
    )
    return stage(scaled_cells, off=F.sum("off"))


def mix(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float = 0.5,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``docs`` with each row's ``cell`` of marginal values, its ``probability``, and a ``sampled`` flag.

    ``tokens`` is the document size, by default its word count; null counts as zero. Sampling uses a hash of
    seed, id and text, so it is deterministic across reruns and task retries. Duplicate rows get the same result,
    while rows with null ids are still sampled independently. Null is treated as a regular marginal value. A
    document without tokens uses its cell's probability, and is never sampled if one of its values has no tokens
    at all. An empty table produces no rows, and input columns with the same names as the outputs are overwritten.
    """
    mixture = rake(
        docs,
        marginals,
        F.size(split_words(text_or_empty())) if tokens is None else tokens,
        token_share,
    )
    prefix = find_unused_prefix(docs)
    cell_col = f"{prefix}cell"
    probability_col = f"{prefix}chance"
    probabilities = mixture.cells.narrowed(
        f"`values` AS {cell_col}", f"probability AS {probability_col}"
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns()), 11) / 2.0**53
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _values(marginals).alias(cell_col)
    )
    joined = skew_aware_join(keyed_docs, probabilities, [cell_col], "left").select(
        "row.*", cell_col, probability_col
    )
    output_columns = {
        "cell": F.col(cell_col),
        "probability": F.col(probability_col),
        "sampled": uniform_hash < F.col(probability_col),
    }
    return joined.withColumns(output_columns).drop(cell_col, probability_col)


def _values(marginals: Sequence[Marginal]) -> Column:
    return F.array(*(marginal.value.cast("string") for marginal in marginals))
