"""Cross-document passage deduplication using super-k-mer partitioning.

The minimiser of a word window is the smallest hash of its short phrases, and determines its bucket.
Consecutive windows that share a minimiser are shuffled as one string, a super-k-mer, so each word is
shuffled about three times instead of once per window. Identical windows land in the same bucket, where
they are sorted by hash and compared byte for byte, so the result is exact.

Three techniques limit skew from frequent text. Windows with a hot minimiser are partitioned by their own
hash instead; duplicate super-k-mers within a batch are detected before the shuffle; and each bucket is
compacted incrementally, retaining only the strings that still contain the first occurrence of a window.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.arrays import (
    PIECE_BYTES,
    SpanHasher,
    Words,
    offsets,
    owners,
    iter_row_slices,
    concat_ranges,
    find_run_starts,
    slice_bytes,
    split_batches,
    build_translation_table,
)
from grantlens.llm.corpus import (
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    checkpoint_and_release,
    covered_by,
    select_keyed_bytes,
    collect_document_spans,
    text_bytes,
    with_derived_columns,
)
from grantlens.llm.minimisers import (
    estimate_load,
    with_deterministic_order,
    isin_sorted,
    sliding_minimum,
)

_BUCKETS_PER_PARTITION = 8
# Bytes of super-k-mers to buffer before packing them for the shuffle, and before compacting a bucket.
_PACK_BYTES = 24 << 20
_FOLD_BYTES = 24 << 20

_NUMERIC_FIELDS = ("doc", "variant", "start", "windows")


@dataclass(frozen=True)
class _Partitioner:
    """Splits texts into super-k-mers and packs them by bucket.

    A super-k-mer consists of ``DOC_KEY``, its starting word index, its window count and its ``text``.
    Known duplicates are shuffled without their text.
    """

    window: int
    phrase: int
    buckets: int = 1
    hot: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def cut(
        self, words: Words, hasher: SpanHasher
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the partition key, first word index and window count of each super-k-mer."""
        hasher.load(words.data)
        n_windows = np.maximum(words.counts - self.window + 1, 0)
        first_words = concat_ranges(words.bounds[:-1], n_windows)
        phrase_hashes = hasher(
            words.starts[: -self.phrase], words.starts[self.phrase :]
        )
        keys = sliding_minimum(phrase_hashes, self.window - self.phrase + 1)[
            first_words
        ]
        is_hot = isin_sorted(keys, self.hot)
        keys[is_hot] = hasher(
            words.starts[first_words[is_hot]],
            words.starts[first_words[is_hot] + self.window],
        )
        run_starts = find_run_starts(keys, owners(n_windows))
        return (
            keys[run_starts],
            first_words[run_starts],
            np.diff(run_starts, append=len(first_words)),
        )

    def sightings(
        self, texts: pa.Array, hasher: SpanHasher
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the partition key and content hash of each super-k-mer, for load estimation."""
        words = Words.of(texts, build_translation_table())
        keys, first_words, n_windows = self.cut(words, hasher)
        yield keys, hasher(
            words.starts[first_words],
            words.starts[first_words + n_windows + self.window - 1],
        )

    def parcels(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield shuffle payloads, each a bucket id with the compressed metadata and texts of some of its super-k-mers."""
        hasher, pending = SpanHasher(), []
        for batch in split_batches(batches):
            pending.append(self._super_kmers(batch, hasher))
            if sum(part.nbytes for part in pending) >= _PACK_BYTES:
                yield self._packed(pending)
        if pending:
            yield self._packed(pending)

    def _super_kmers(self, batch: pa.RecordBatch, hasher: SpanHasher) -> pa.RecordBatch:
        words = Words.of(batch["text"], build_translation_table())
        keys, first_words, n_windows = self.cut(words, hasher)
        rows = np.searchsorted(words.bounds, first_words, "right") - 1
        return pa.record_batch(
            {
                "bucket": keys % self.buckets,
                "doc": batch["doc"].take(rows),
                "variant": batch["variant"].take(rows),
                "start": first_words - words.bounds[rows],
                "windows": n_windows,
                "text": slice_bytes(
                    words.data,
                    words.starts[first_words],
                    words.starts[first_words + n_windows + self.window - 1],
                ),
            }
        )

    def _packed(self, pending: list[pa.RecordBatch]) -> pa.RecordBatch:
        """Drain ``pending`` into one compressed payload per bucket."""
        kmers = pa.concat_batches(pending)
        pending.clear()
        metadata = np.stack([kmers[name].to_numpy() for name in _NUMERIC_FIELDS])
        texts = kmers["text"]
        is_duplicate = _duplicate_mask(texts, metadata[0])
        # Known duplicates can go to any bucket, so distribute them by document key instead of by minimiser.
        buckets = np.where(
            is_duplicate,
            (metadata[0] ^ metadata[1]) % self.buckets,
            kmers["bucket"].to_numpy(),
        )
        order = np.argsort(buckets, kind="stable")
        run_starts = find_run_starts(buckets[order])
        compress = zstandard.ZstdCompressor().compress
        payloads = [
            [
                compress(part.tobytes())
                for part in _pack_super_kmers(
                    metadata[:, rows],
                    texts.take(pa.array(rows, mask=is_duplicate[rows])),
                )
            ]
            for rows in np.split(order, run_starts)[1:]
        ]
        columns = (
            pa.array([payload[i] for payload in payloads], pa.binary())
            for i in range(2)
        )
        return pa.record_batch(
            [buckets[order[run_starts]], *columns], ["bucket", "numbers", "texts"]
        )


def _duplicate_mask(strings: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the ``strings`` that are byte-identical to one from a document with a smaller id."""
    codes = strings.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(strings), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _pack_super_kmers(
    metadata: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``metadata`` (the ``_NUMERIC_FIELDS``) with an extra row of text lengths, and the concatenated texts."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return np.vstack([metadata, lengths]), np.frombuffer(
        texts.buffers()[2], np.uint8, lengths.sum()
    )


def _iter_packed_payloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Decompress each payload and yield its bucket id with the arrays built by ``_pack_super_kmers``."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for bucket, compressed_metadata, compressed_texts in zip(
            *batch.to_pydict().values()
        ):
            metadata = np.frombuffer(decompress(compressed_metadata), np.int64).reshape(
                len(_NUMERIC_FIELDS) + 1, -1
            )
            yield bucket, metadata, np.frombuffer(
                decompress(compressed_texts), np.uint8
            )


class _Bucket:
    """Buffers the super-k-mers of one bucket until they are known to be duplicates or the bucket is complete."""

    def __init__(self, window: int, hasher: SpanHasher) -> None:
        self._window, self._hasher = window, hasher
        self._parts = []
        self._size = 0
        self._limit = _FOLD_BYTES

    def add(self, metadata: np.ndarray, data: np.ndarray) -> Iterator[pa.RecordBatch]:
        if self._size > self._limit:
            yield self.fold()
        self._parts.append((metadata, data))
        self._size += metadata.nbytes + data.nbytes

    def fold(self, final: bool = False) -> pa.RecordBatch:
        """Compact the buffer and return the word spans now known to duplicate an earlier document."""
        metadata = np.hstack([metadata for metadata, _ in self._parts])
        data = np.concatenate([data for _, data in self._parts])
        self._parts.clear()
        doc, variant, start, n_windows, lengths = metadata
        text_offsets = offsets(lengths)
        kmer_ids = owners(n_windows)
        is_duplicate = (lengths == 0)[kmer_ids]
        with_text = np.flatnonzero(~is_duplicate)
        byte_starts, byte_ends, hashes = np.hstack(
            list(self._windows(data, text_offsets))
        )
        order = np.argsort(hashes)
        hash_ties = np.flatnonzero(np.diff(hashes[order]) == 0)
        candidates = order[np.union1d(hash_ties, hash_ties + 1)]
        is_duplicate[with_text[candidates]] = _duplicate_mask(
            slice_bytes(data, byte_starts[candidates], byte_ends[candidates]),
            doc[kmer_ids[with_text[candidates]]],
        )

        if not final:
            retained = np.unique(kmer_ids[~is_duplicate])
            self._parts.append(
                _pack_super_kmers(
                    metadata[:-1, retained],
                    slice_bytes(
                        data, text_offsets[retained], text_offsets[retained + 1]
                    ),
                )
            )
            self._size = sum(part.nbytes for part in self._parts[0])
            self._limit = max(self._limit, 2 * self._size)

        run_starts = find_run_starts(kmer_ids, is_duplicate)
        run_lengths = np.diff(run_starts, append=len(kmer_ids))[
            is_duplicate[run_starts]
        ]
        run_starts = run_starts[is_duplicate[run_starts]]
        rows = kmer_ids[run_starts]
        first_words = start[rows] + run_starts - offsets(n_windows)[rows]
        return pa.record_batch(
            [
                doc[rows],
                variant[rows],
                first_words,
                first_words + run_lengths + self._window - 1,
            ],
            SPAN_COLUMNS,
        )

    def _windows(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the start offset, end offset and hash of each window, in cache-sized chunks."""
        chunk_bounds = np.append(
            find_run_starts(text_offsets[:-1] // PIECE_BYTES), len(text_offsets) - 1
        )
        for low, high in zip(chunk_bounds, chunk_bounds[1:]):
            words = Words.of_spaced(
                data[text_offsets[low] : text_offsets[high]],
                text_offsets[low : high + 1] - text_offsets[low],
            )
            self._hasher.load(words.data)
            first_words = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - self._window + 1, 0)
            )
            byte_starts = words.starts[first_words]
            byte_ends = words.starts[first_words + self._window]
            yield np.stack(
                [
                    byte_starts + text_offsets[low],
                    byte_ends + text_offsets[low],
                    self._hasher(byte_starts, byte_ends),
                ]
            )


def find_repeated_passages(
    docs: DataFrame, window: int = 13, phrase_length: int = 4, skew_sample: float = 0.02
) -> DataFrame:
    """Return ``DOC_KEY`` and the word ``spans`` covered by a window that also occurs in a document with a smaller id.

    Minimisers are chosen among phrases of ``phrase_length`` words. Hot minimisers and the bucket count are
    estimated from a ``skew_sample`` fraction of the documents. Both parameters affect only shuffle balance.
    """
    if not 1 <= phrase_length <= window:
        raise ValueError("a minimiser covers at least one word and at most a window")
    texts = select_keyed_bytes(docs)
    load = estimate_load(
        texts, _Partitioner(window, phrase_length).sightings, skew_sample
    )
    partitioner = _Partitioner(
        window, phrase_length, _BUCKETS_PER_PARTITION * load.partitions, load.hot
    )

    def find_duplicate_spans(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for _, payloads in groupby(
            _iter_packed_payloads(batches), key=lambda payload: payload[0]
        ):
            bucket = _Bucket(window, hasher)
            for _, metadata, data in payloads:
                yield from bucket.add(metadata, data)
            yield bucket.fold(final=True)

    spans = (
        with_deterministic_order(texts)
        .mapInArrow(partitioner.parcels, "bucket long, numbers binary, texts binary")
        .repartitionById(load.partitions, F.col("bucket").cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(find_duplicate_spans, SPAN_SCHEMA)
    )
    return checkpoint_and_release(collect_document_spans(spans))


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, phrase_length: int = 4, skew_sample: float = 0.02
) -> DataFrame:
    """Remove the ``find_repeated_passages`` spans from ``text``, and add ``n_words``, ``n_removed`` and ``spans``.

    Words are split on ASCII whitespace and compared without normalisation; windows are matched against the
    original input. The remaining words are joined by single spaces, so a null text becomes an empty string.

    Null ids sort last. Rows with the same id are not deduplicated against each other, and repeats within a
    document are kept. Empty input returns no rows, and input columns named like the outputs are replaced.
    """

    @F.arrow_udf("text binary, n_words long")
    def remove_spans(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        cleaned_texts, word_counts = [], []
        for rows in iter_row_slices(texts):
            words = Words.of(texts[rows], build_translation_table())
            word_counts.append(words.counts)
            for first_word, end_word, spans in zip(
                words.bounds, words.bounds[1:], all_spans[rows].to_pylist()
            ):
                retained_bounds = words.starts[
                    [
                        first_word,
                        *(
                            first_word + span[key]
                            for span in spans
                            for key in ("start", "end")
                        ),
                        end_word,
                    ]
                ]
                cleaned_texts.append(
                    b"".join(
                        words.data[start:end]
                        for start, end in retained_bounds.reshape(-1, 2)
                    )[:-1]
                )
        return pa.StructArray.from_arrays(
            [pa.array(cleaned_texts, pa.binary()), np.concatenate(word_counts)],
            ["text", "n_words"],
        )

    def build_output_struct(spans: Column) -> Column:
        spans = F.coalesce(spans, F.array())
        result = remove_spans(text_bytes(), spans)
        return F.struct(
            result["text"].cast("string").alias("text"),
            result["n_words"].alias("n_words"),
            covered_by(spans).alias("n_removed"),
            spans.alias("spans"),
        )

    return with_derived_columns(
        docs,
        find_repeated_passages(docs, window, phrase_length, skew_sample),
        build_output_struct,
    )
