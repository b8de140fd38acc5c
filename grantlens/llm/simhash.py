"""Near-duplicate detection on SimHash fingerprints, using meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r exactly when their Hamming balls of half that radius intersect.
Each distinct fingerprint therefore emits every variant in its half-radius ball as a shuffle key. There are
no hot keys: a variant is emitted only by fingerprints in its own half-radius ball, at most 65 for r = 2.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.arrays import (
    Words,
    owners,
    iter_row_slices,
    concat_ranges,
    build_translation_table,
)
from grantlens.llm.corpus import (
    DOC_KEY,
    NULL_DOC_ID,
    limit_arrow_batch_bytes,
    key_columns,
    text_bytes,
    exclude_documents,
)
from grantlens.operators.graph import connected_components
from grantlens.operators.joins import skew_aware_join
from grantlens.operators.staging import checkpoint, stage

_SEED = 42
# Each fingerprint explodes into 2,081 variants at distance 4, and would explode into 43,745 at distance 5.
MAX_DISTANCE = 4


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of the full text, as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of over half the shingles, including duplicates. Text with fewer than ``shingle_words`` words
    is a single shingle, and null or empty text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    limit_arrow_batch_bytes(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        _compute_fingerprints(texts[rows], shingle_words)
                        for rows in iter_row_slices(texts)
                    ]
                )
            )

    return docs.withColumn("fingerprint", fingerprint(text_bytes()))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(texts, build_translation_table(lower_case=True))
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    doc_idx = owners(n_shingles)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], n_shingles),
        np.minimum(words.counts, shingle_words)[doc_idx],
    )
    hashes = map(
        xxhash.xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)
    # Deriving bit counts from per-byte histograms takes 8 passes over the hashes instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    histograms = (
        np.bincount(doc_idx * 256 + byte_values, minlength=len(texts) * 256)
        for byte_values in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return enough ``source``, ``target`` edges within ``max_distance`` bits to preserve connected components.

    ``fingerprints_df`` must be unique on ``fingerprint``. Fingerprints sharing a variant are linked to the
    one nearest that variant rather than pairwise. Two fingerprints within range always share a variant
    whose nearest fingerprint is within range of both, so connectivity is the same as with all pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_bits in range(radius + 1)
        for bits in combinations(range(64), n_bits)
    ]
    masks = F.split(
        F.lit(",".join(map(str, np.array(flip_masks, np.uint64).view(np.int64)))), ","
    ).cast("array<long>")
    source = F.col("source")
    variant = F.col("variant")
    distance_window = Window.partitionBy(variant).orderBy(
        F.bit_count(source.bitwiseXOR(variant)), source
    )
    return (
        fingerprints_df.select(
            F.col("fingerprint").alias("source"), F.explode(masks).alias("mask")
        )
        .select(source, source.bitwiseXOR(F.col("mask")).alias("variant"))
        .select(
            source,
            F.first(source)
            .over(distance_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("target"),
        )
        .filter("source != target")
        .selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
        .distinct()
        .filter(f"bit_count(source ^ target) <= {max_distance}")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``DOC_KEY`` columns, ``fingerprint`` and near-duplicate group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id``
    is the smallest id in the connected component, and ``is_first`` flags that document; ties on id are
    broken by the text. Identical fingerprints are aggregated before the search.

    Null and empty texts all have fingerprint zero and form one group. ``component_id`` is null only if every
    id in the group is null. Duplicate rows get the same result, empty input returns no rows, and only the
    ``doc_id`` and ``text`` columns are read.
    """
    keyed_df = docs.select("doc_id", *key_columns(), "text")
    fingerprints_df = checkpoint(
        with_fingerprints(keyed_df, shingle_words).drop("text")
    )
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY)).alias("first"), F.count("*").alias("copies")
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates_df = checkpoint(
        distinct_df.join(components_df, "fingerprint", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_df = stage(
        duplicates_df.groupBy("component").agg(F.min("first").alias("leader"))
    )
    canonical_lookup_df = stage(
        skew_aware_join(duplicates_df, canonical_df, ["component"]).select(
            "fingerprint", "leader"
        )
    )
    canonical_key = F.coalesce("leader", F.struct(*DOC_KEY))
    return skew_aware_join(
        fingerprints_df, canonical_lookup_df, ["fingerprint"], "left"
    ).select(
        "doc_id",
        *DOC_KEY,
        "fingerprint",
        F.nullif(canonical_key["doc"], F.lit(NULL_DOC_ID)).alias("component_id"),
        (canonical_key == F.struct(*DOC_KEY)).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first document in each group from ``near_duplicate_groups``, preserving all columns.

    Rows with the same id and text count as one document, and are kept or dropped together.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(
        docs, stage(groups_df.filter("NOT is_first").select(DOC_KEY))
    )
