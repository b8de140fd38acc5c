"""Quality classifier using regularised quadratic discriminant analysis (QDA) on document statistics.

Each class is modelled as a Gaussian over transformed text statistics. Its covariance is shrunk towards the
pooled covariance and then towards the diagonal (Friedman, 1989), which keeps it invertible for rare
classes and constant features. The score is the sigmoid of the difference between the two log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.arrays import (
    SpanHasher,
    Words,
    owners,
    iter_row_slices,
    concat_ranges,
    build_translation_table,
)
from grantlens.llm.corpus import limit_arrow_batch_bytes, text_bytes
from grantlens.operators.staging import checkpoint

_BYTE_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "stops": b".?",
    "commas": b",;:",
    "exclamations": b"!",
    "symbols": b"#*$%&|<>{}[]^~=_\\",
}
FEATURES = (
    "words",
    "word_length",
    "word_length_spread",
    "short_words",
    "stutters",
    "distinct_words",
    "repeated_phrases",
    *_BYTE_CLASSES,
)

# Variance floor for features that are nearly constant in the training data.
_MIN_VARIANCE = 0.01


def _extract_features(texts: pa.Array, hasher: SpanHasher) -> np.ndarray:
    """Return one row of ``FEATURES`` per text: log-transformed sizes and arcsine-square-root-transformed ratios."""
    words = Words.of(texts, build_translation_table())
    hasher.load(words.data)
    n_words = words.counts
    word_doc_idx = owners(words.counts)
    lengths = np.diff(words.starts) - 1
    hashes = hasher(words.starts[:-1], words.starts[1:])

    def mean_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_doc_idx, values, len(texts)) / np.maximum(n_words, 1)

    def count_distinct(values: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
        keys = np.sort(doc_idx << 40 | values & (2**40 - 1))
        return np.bincount(
            keys[np.diff(keys, prepend=-1) != 0] >> 40, minlength=len(texts)
        )

    equals_previous = np.zeros(len(words), bool)
    equals_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        word_doc_idx[1:] == word_doc_idx[:-1]
    )
    n_trigrams = np.maximum(n_words - 2, 0)
    start_idx = concat_ranges(words.bounds[:-1], n_trigrams)
    n_repeated = n_trigrams - count_distinct(
        hasher(words.starts[start_idx], words.starts[start_idx + 3]),
        word_doc_idx[start_idx],
    )

    mean_length = mean_per_doc(lengths)
    std_length = np.sqrt(np.maximum(mean_per_doc(lengths**2) - mean_length**2, 0))
    ratios = [
        mean_per_doc((lengths == 2) | (lengths == 3)),
        mean_per_doc(equals_previous),
        count_distinct(hashes, word_doc_idx) / np.maximum(n_words, 1),
        n_repeated / np.maximum(n_trigrams, 1),
        *(_count_byte_classes(words).T / np.maximum(mean_length * n_words, 1)),
    ]
    return np.column_stack(
        [
            *np.log1p([n_words, mean_length, std_length]),
            *np.arcsin(np.sqrt(np.clip(ratios, 0, 1))),
        ]
    )


def _count_byte_classes(words: Words) -> np.ndarray:
    lookup_table = bytearray(256)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        for byte in class_bytes:
            lookup_table[byte] = class_id
    class_ids = np.frombuffer(words.data.tobytes().translate(lookup_table), np.uint8)
    positions = np.flatnonzero(class_ids > 0)
    row_offsets = owners(
        np.diff(np.searchsorted(positions, words.starts[words.bounds]))
    ) * len(_BYTE_CLASSES)
    counts = np.bincount(
        row_offsets + class_ids[positions] - 1,
        minlength=len(words.counts) * len(_BYTE_CLASSES),
    )
    return counts.reshape(-1, len(_BYTE_CLASSES))


def with_features(docs: DataFrame) -> DataFrame:
    """Add ``features``, the array of ``FEATURES`` computed on the full text. Null or empty text gives all zeros."""
    limit_arrow_batch_bytes(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = SpanHasher()
        for texts in batches:
            values = np.concatenate(
                [
                    _extract_features(texts[rows], hasher).ravel()
                    for rows in iter_row_slices(texts)
                ]
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), values
            )

    return docs.withColumn("features", features(text_bytes()))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), len(FEATURES))


@dataclass(frozen=True)
class Gaussian:
    """Distribution of one class. ``whitener`` is the inverse Cholesky factor of its covariance, computed at fit time."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            (feature_matrix - self.mean) @ self.whitener.T
        ).sum(axis=1)
        return (
            self.log_prior
            + np.log(np.diag(self.whitener)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Binary QDA model with one Gaussian for label 0 (``bad``) and one for label 1 (``good``)."""

    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls, train_df: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
    ) -> QuadraticDiscriminant:
        """Fit on the ``features`` and ``label`` of all rows, collecting only the summed moments to the driver.

        Each class covariance is blended with the pooled covariance (weight ``pooling``), then with the
        diagonal of the overall variances (weight ``shrinkage``). If either class has no examples, features
        are ignored and every score is the smoothed proportion of label 1.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        moments = _class_moments(train_df)
        class_counts = moments[:, 0, 0]
        log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
        if not class_counts.all():
            return cls(
                *(
                    Gaussian(np.zeros(len(FEATURES)), np.eye(len(FEATURES)), prior)
                    for prior in log_priors
                )
            )
        means, covariances = zip(*map(_mean_and_covariance, moments))
        pooled_cov = np.average(covariances, axis=0, weights=class_counts)
        diagonal_cov = np.diag(
            np.maximum(
                np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), _MIN_VARIANCE
            )
        )
        shrunk_covs = [
            (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled_cov)
            + shrinkage * diagonal_cov
            for cov in covariances
        ]
        return cls(
            *map(
                Gaussian,
                means,
                np.linalg.inv(np.linalg.cholesky(shrunk_covs)),
                log_priors,
            )
        )

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of features."""
        return np.exp(
            -np.logaddexp(
                0,
                self.bad.log_density(feature_matrix)
                - self.good.log_density(feature_matrix),
            )
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``score`` column by applying ``probabilities`` to ``features``."""

        @F.arrow_udf("double")
        def probability(features: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_feature_matrix(features)))

        return features_df.withColumn("score", probability("features"))


def _class_moments(train_df: DataFrame) -> np.ndarray:
    """Return the Gram matrix of (1, features) per label, which holds the count, sums and cross-products."""
    shape = (2, len(FEATURES) + 1, len(FEATURES) + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            design_matrix = np.column_stack(
                [np.ones(len(batch)), _to_feature_matrix(batch["features"])]
            )
            for label in (0, 1):
                class_rows = design_matrix[batch["label"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums_df = train_df.select("label", "features").mapInArrow(
        aggregate_partition, "cell long, value double"
    )
    moments = np.zeros(shape)
    for flat_idx, value in partial_sums_df.groupBy("cell").sum("value").collect():
        moments.flat[flat_idx] = value
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
) -> DataFrame:
    """Train on ``labels(doc_id, label)`` and return ``doc_id`` and a ``score`` in [0, 1] for every row of ``docs``.

    Scores depend only on the full text, which is read once. Null text is scored as empty text. Rows with
    a null id are scored but excluded from training, and duplicate rows each count. Labels other than 0
    and 1, and ids with conflicting labels, are ignored. Without labels every score is 0.5.
    """
    features_df = checkpoint(with_features(docs.select("doc_id", "text")).drop("text"))
    valid_labels_df = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    model = QuadraticDiscriminant.fit(
        features_df.join(valid_labels_df, "doc_id"), pooling, shrinkage
    )
    return model.score(features_df).drop("features")
