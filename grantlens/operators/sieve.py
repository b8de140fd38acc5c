"""Selective joins that filter out non-matching rows before the shuffle.

Key sets too large to broadcast are summarised in a Bloom filter of bounded size. The filter only selects
candidates for the exact join, so a false positive adds a little shuffle but does not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.operators.staging import Staged, stage

# Each key sets a few bits in one 64-bit word. The filter is capped at 8 MB; beyond that, false positives increase.
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 4
_MOST_WORDS = 2**20


def split_by_bloom_filter(
    rows: DataFrame, keys: Staged, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that might match ``keys`` and those that definitely do not."""
    hash_expr = f"xxhash64({', '.join(f'string({name})' for name in on)}) AS _hash"
    word_index = f"pmod(shiftright(_hash, {6 * _BITS_PER_KEY}), {min(keys.rows // _KEYS_PER_WORD + 1, _MOST_WORDS)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bloom_filter = (
        keys.frame.selectExpr(hash_expr)
        .groupBy(F.expr(f"{word_index} AS _at"))
        .agg(F.expr(f"bit_or({bitmask}) AS _word"))
    )
    probed = rows.selectExpr("*", hash_expr).join(
        F.broadcast(bloom_filter), F.expr(f"{word_index} = _at"), "left"
    )
    might_match = F.expr(f"(({bitmask}) & ~nvl(_word, 0)) = 0")
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def bloom_filtered_join(
    rows: DataFrame, keys: Staged, on: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, semi, left or anti join. The last two read ``rows`` twice, so it should be cheap to scan."""
    if keys.is_small:
        return rows.join(keys.hinted, list(on), how)
    candidates, unmatched = split_by_bloom_filter(rows, keys, on)
    joined = candidates.join(keys.frame, list(on), how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def semi_join_by_keys(rows: DataFrame, keys: Staged, on: Sequence[str]) -> DataFrame:
    """Run a semi join optimised for many ``rows`` per key. It shuffles the keys but very few of the rows."""
    if keys.is_small:
        return rows.join(keys.hinted, list(on), "semi")
    candidates = prefilter_by_keys(rows.dropna(subset=list(on)), keys, on)
    false_positives = stage(
        candidates.select(*on).distinct().join(keys.frame, list(on), "anti")
    )
    return bloom_filtered_join(candidates, false_positives, on, "anti")


def prefilter_by_keys(rows: DataFrame, keys: Staged, on: Sequence[str]) -> DataFrame:
    """Return all ``rows`` that match ``keys``, plus possible false positives, without shuffling the rows."""
    return (
        rows.join(keys.hinted, list(on), "semi")
        if keys.is_small
        else split_by_bloom_filter(rows, keys, on)[0]
    )


def split_by_prefilter(
    rows: DataFrame, keys: Staged, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass ``prefilter_by_keys`` and those that do not."""
    if keys.is_small:
        return rows.join(keys.hinted, list(on), "semi"), rows.join(
            keys.hinted, list(on), "anti"
        )
    return split_by_bloom_filter(rows, keys, on)
