"""Removal of long repeated byte strings, using suffix arrays built by external induced sorting.

A suffix array only finds repeats within its shard, so identical strings must be co-located. Texts are split
into overlapping fragments, each a run of consecutive windows that share an anchor (their minimiser), and an
anchor is never split across shards. Within a shard, a string repeats exactly where a suffix has a long enough
longest common prefix (LCP) with its neighbour in the suffix array.

The first shuffle carries only a digest of each fragment. This prunes fragments that need no sorting: those
that are the only one for their anchor, and all but one of each set of identical fragments. To limit skew from
common passages, windows with a hot anchor fall back to a longer anchor, and ultimately to the whole window.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.arrays import (
    PIECE_BYTES,
    SpanHasher,
    merge_spans,
    offsets,
    find_run_starts,
    split_batches,
)
from grantlens.llm.corpus import (
    DOC_KEY,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    checkpoint_and_release,
    covered_by,
    complement_spans,
    select_keyed_bytes,
    bind_once,
    collect_document_spans,
    text_bytes,
    merge_span_array,
    with_derived_columns,
)
from grantlens.llm.induced_sorting import rebatch, sort_suffixes
from grantlens.llm.minimisers import (
    estimate_load,
    with_deterministic_order,
    isin_sorted,
    sliding_minimum,
)
from grantlens.llm.spill import open_spill_file, spillable_zeros
from grantlens.session import shuffle_partitions

SHARD_BYTES = 3 << 20

_FRAGMENT_COLUMNS = [*SPAN_COLUMNS, "anchor", "digest", "copied", "recurs"]
_FRAGMENT_SCHEMA = (
    f"{SPAN_SCHEMA}, anchor long, digest binary, copied boolean, recurs boolean"
)
_WINDOWS_PER_SHARD_KEY = 5
_FRAGMENTS_PER_SHARED_ANCHOR = 6
_BLOCK_SIZE = 1 << 17


@dataclass(frozen=True)
class _Fragmenter:
    """Splits texts into fragments. Anchors in ``hot[i]`` are replaced by minimisers of ``grams[i + 1]`` bytes."""

    length: int
    hot: tuple[np.ndarray, ...] = ()

    @property
    def grams(self) -> tuple[int, ...]:
        return max(self.length // 6, 1), self.length - self.length // 25, self.length

    def cut(
        self, data: bytes, bounds: np.ndarray, hasher: SpanHasher
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start and end of each fragment of the texts delimited by ``bounds``."""
        hasher.load(np.frombuffer(data, np.uint8))

        def compute_minimisers(gram_size: int) -> np.ndarray:
            hashes = hasher(
                slice(0, max(len(data) - gram_size + 1, 0)), slice(gram_size, None)
            )
            return sliding_minimum(hashes, self.length - gram_size + 1)

        anchors = compute_minimisers(self.grams[0])
        for hot_anchors, gram_size in zip(self.hot, self.grams[1:]):
            if (is_hot := isin_sorted(anchors, hot_anchors)).any():
                anchors = np.where(is_hot, compute_minimisers(gram_size), anchors)
        past_last_window = np.maximum(bounds[1:] - self.length + 1, bounds[:-1])
        split_points = np.unique(
            np.concatenate([find_run_starts(anchors), bounds, past_last_window])
        )
        in_bounds = (
            split_points[:-1]
            < past_last_window[np.searchsorted(bounds, split_points[:-1], "right") - 1]
        )
        return (
            anchors[split_points[:-1][in_bounds]],
            split_points[:-1][in_bounds],
            split_points[1:][in_bounds] + self.length - 1,
        )

    def sightings(
        self, texts: pa.Array, hasher: SpanHasher
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the anchor and content hash of each fragment, for load estimation."""
        for _, data, bounds in self._sections(texts):
            anchors, starts, ends = self.cut(data, bounds, hasher)
            yield anchors, hasher(starts, ends)

    def fragments(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of ``_FRAGMENT_SCHEMA``. Duplicates within a batch are emitted without anchor or digest."""
        hasher = SpanHasher()
        for batch in split_batches(batches):
            for offset, data, bounds in self._sections(batch["text"]):
                anchors, starts, ends = self.cut(data, bounds, hasher)
                rows = np.searchsorted(bounds, starts, "right") - 1
                spans = list(zip(starts.tolist(), ends.tolist()))
                digests = pa.array(
                    (
                        blake2b(data[slice(*span)], digest_size=16).digest()
                        for span in spans
                    ),
                    pa.binary(),
                )
                _, first_indices, counts = np.unique(
                    digests.dictionary_encode().indices,
                    return_index=True,
                    return_counts=True,
                )
                may_self_repeat = np.array(
                    [self._may_repeat_itself(data, *spans[i]) for i in first_indices],
                    bool,
                )
                span_columns = _build_span_columns(
                    batch,
                    bounds - offset,
                    rows[first_indices],
                    starts[first_indices],
                    ends[first_indices],
                )
                yield pa.record_batch(
                    [
                        *span_columns,
                        anchors[first_indices],
                        digests.take(first_indices),
                        counts > 1,
                        may_self_repeat,
                    ],
                    _FRAGMENT_COLUMNS,
                )
                yield _build_duplicate_span_batch(
                    batch,
                    bounds - offset,
                    *(
                        np.delete(values, first_indices)
                        for values in (rows, starts, ends)
                    ),
                )

    def _sections(self, texts: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray]]:
        """Yield a byte offset, the concatenated texts and their bounds. A single text is split into overlapping sections."""
        data, bounds = _concat_texts(texts)
        if len(texts) > 1:
            yield 0, data, bounds
            return
        for offset in range(0, len(data), PIECE_BYTES):
            section = data[offset : offset + PIECE_BYTES + self.length - 1]
            yield offset, section, np.array([0, len(section)])

    def _may_repeat_itself(self, data: bytes, start: int, end: int) -> bool:
        """Check whether the bytes shared by all windows of a fragment recur, as they must if two windows are equal."""
        last_window = end - self.length
        return (
            data.find(data[last_window : start + self.length], last_window + 1, end)
            >= 0
        )


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    return b"".join(texts.to_pylist()), offsets(pc.binary_length(texts).to_numpy())


def _build_span_columns(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list:
    """Build the ``SPAN_COLUMNS`` for spans in ``rows`` of a batch whose texts start at ``bounds``."""
    return [
        batch["doc"].take(rows),
        batch["variant"].take(rows),
        starts - bounds[rows],
        ends - bounds[rows],
    ]


def _build_duplicate_span_batch(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Merge known duplicate fragments, given in ascending order, into spans with a null anchor and digest."""
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
    span_columns = _build_span_columns(
        batch,
        bounds,
        rows[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )
    is_duplicate = is_span_start[is_span_start]
    return pa.record_batch(
        [
            *span_columns,
            pa.nulls(len(is_duplicate), pa.int64()),
            pa.nulls(len(is_duplicate), pa.binary()),
            is_duplicate,
            ~is_duplicate,
        ],
        _FRAGMENT_COLUMNS,
    )


def _assign_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign shard ids to fragments sorted by the shard key ``home``, never splitting a key across shards."""
    shard_id, shard_size, last_key = 0, 0, None
    for batch in split_batches(batches, max(shard_bytes // 8, 1)):
        shard_keys = batch["home"].to_numpy()
        split_index = (
            int(np.count_nonzero(shard_keys == last_key))
            if shard_size >= shard_bytes
            else len(batch)
        )
        if split_index:
            yield shard_id, batch[:split_index]
        if split_index < len(batch):
            shard_id, shard_size = shard_id + 1, 0
            yield shard_id, batch[split_index:]
        shard_size = shard_size + batch["text"].nbytes
        last_key = shard_keys[-1]


def _find_repeats_in_shard(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the document spans covered by a string of ``length`` bytes that occurs more than once in the shard."""
    origins, sizes = [], []
    with open_spill_file() as file:
        for batch in batches:
            data, bounds = _concat_texts(batch["text"])
            # Add two to each byte value, reserving 1 as the fragment separator and 0 as the final sentinel.
            file.write(
                np.insert(
                    np.frombuffer(data, np.uint8) + np.uint16(2), bounds[1:], 1
                ).tobytes()
            )
            origins.append(
                np.stack([batch[name].to_numpy() for name in (*DOC_KEY, "start")])
            )
            sizes.append(np.diff(bounds) + 1)
        file.write(bytes(2))
        file.flush()
        text = np.memmap(file, np.uint16, "r").view(np.ndarray)
    (doc, variant, start), bounds = np.hstack(origins), offsets(np.concatenate(sizes))

    is_repeated = spillable_zeros(len(text), bool, 32 * _BLOCK_SIZE)
    previous_position = 0
    for positions, lcp in rebatch(sort_suffixes(text, _BLOCK_SIZE), _BLOCK_SIZE):
        is_repeated[positions[lcp >= length]] = True
        is_repeated[np.append(previous_position, positions[:-1])[lcp >= length]] = True
        previous_position = positions[-1]

    for block_start in range(0, len(text), 8 * _BLOCK_SIZE):
        starts = block_start + np.flatnonzero(
            is_repeated[block_start : block_start + 8 * _BLOCK_SIZE]
        )
        starts = starts[
            starts + length < bounds[np.searchsorted(bounds, starts, "right")]
        ]
        starts, ends = merge_spans(starts, starts + length)
        rows = np.searchsorted(bounds, starts, "right") - 1
        shift = start[rows] - bounds[rows]
        yield pa.record_batch(
            [doc[rows], variant[rows], starts + shift, ends + shift], SPAN_COLUMNS
        )


def find_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = SHARD_BYTES,
    skew_sample: float = 0.02,
) -> DataFrame:
    """Return ``DOC_KEY`` and the maximal byte ``spans`` covered by a repeated string of ``length`` bytes.

    ``shard_bytes`` is the target shard size, and may far exceed a task's memory. Hot anchors are estimated
    from a ``skew_sample`` fraction of the documents. Neither parameter affects the result.
    """
    if length < 1:
        raise ValueError("a repeated string has at least one byte")
    texts = select_keyed_bytes(docs)
    fragmenter = _Fragmenter(length)
    for _ in fragmenter.grams[1:]:
        if not len(
            hot_anchors := estimate_load(texts, fragmenter.sightings, skew_sample).hot
        ):
            break
        fragmenter = replace(fragmenter, hot=(*fragmenter.hot, hot_anchors))

    fragment_digests = with_deterministic_order(texts).mapInArrow(
        fragmenter.fragments, _FRAGMENT_SCHEMA
    )
    fragments = checkpoint_and_release(
        _select_candidate_fragments(fragment_digests, length)
    )

    def find_repeats_in_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _assign_shards(batches, shard_bytes), key=itemgetter(0)
        ):
            yield from _find_repeats_in_shard(map(itemgetter(1), shard_batches), length)

    suffix_match_spans = (
        _with_fragment_text(fragments.filter("to_sort"), texts, length)
        .repartition(shuffle_partitions(docs.sparkSession), "home")
        .sortWithinPartitions("home")
        .mapInArrow(find_repeats_in_partition, SPAN_SCHEMA)
    )
    digest_match_spans = fragments.filter("copied").select(SPAN_COLUMNS)
    return checkpoint_and_release(
        collect_document_spans(suffix_match_spans.unionByName(digest_match_spans))
    )


def _select_candidate_fragments(fragments: DataFrame, length: int) -> DataFrame:
    """Select exact duplicates (``copied``) and fragments to suffix-sort (``to_sort``), with their shard key ``home``.

    An anchor with only a few sizeable fragments is keyed by the region where it first occurs, to co-locate
    neighbouring anchors of similar texts. Any other anchor is its own shard key, which keeps each key small.
    """
    digest_window = Window.partitionBy("anchor", "digest").orderBy(*SPAN_COLUMNS)
    anchor_window = Window.partitionBy("anchor")
    region = F.struct(*DOC_KEY, F.expr(f"start DIV {_WINDOWS_PER_SHARD_KEY * length}"))
    n_fragments = F.count("*").over(anchor_window)
    max_fragment_length = F.max(F.col("end") - F.col("start")).over(anchor_window)
    use_region_key = (n_fragments <= _FRAGMENTS_PER_SHARED_ANCHOR) & (
        max_fragment_length > 1.1 * length
    )
    return (
        fragments.withColumn("anchor", F.coalesce("anchor", F.xxhash64(*SPAN_COLUMNS)))
        .repartition("anchor")
        .withColumns(
            {
                "is_first": F.lag("start").over(digest_window).isNull(),
                "is_last": F.lead("start").over(digest_window).isNull(),
            }
        )
        .withColumn("copied", F.expr("copied OR NOT (is_first AND is_last)"))
        .withColumns(
            {
                "all_copied": F.min("copied").over(anchor_window),
                "company": n_fragments > 1,
                "home": F.when(
                    use_region_key, F.xxhash64(F.min(region).over(anchor_window))
                ).otherwise(F.col("anchor")),
            }
        )
        .withColumn(
            "to_sort",
            F.expr(
                "is_first AND digest IS NOT NULL AND NOT all_copied AND (company OR recurs)"
            ),
        )
        .filter("copied OR to_sort")
        .select(*SPAN_COLUMNS, "home", "copied", "to_sort")
    )


def _with_fragment_text(
    fragments: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Return ``DOC_KEY``, ``home``, ``start`` and ``text``, merging consecutive fragments with the same shard key."""

    def extract_fragments(text: Column) -> Column:
        return F.transform(
            "cuts",
            lambda span: span.withField(
                "text", _substring_bytes(text, span.start, span.end + length - 1)
            ),
        )

    window_range = F.struct("start", (F.col("end") - length + 1).alias("end"))
    spans_by_doc = (
        fragments.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY, "home")
        .agg(F.collect_list(window_range).alias("windows"))
        .select(*DOC_KEY, "home", F.inline(merge_span_array(F.col("windows"))))
        .groupBy(DOC_KEY)
        .agg(F.collect_list(F.struct("home", "start", "end")).alias("cuts"))
    )
    return (
        texts.join(spans_by_doc, DOC_KEY)
        .select(*DOC_KEY, F.inline(bind_once(F.col("text"), extract_fragments)))
        .drop("end")
    )


def _substring_bytes(text: Column, start: Column, end: Column) -> Column:
    return text.substr(start + 1, end - start)


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = SHARD_BYTES,
    skew_sample: float = 0.02,
) -> DataFrame:
    """Add ``n_bytes``, the ``spans`` from ``find_repeated_strings``, their size ``n_removed``, and the remainder ``kept``.

    Texts are treated as UTF-8 bytes, and ``kept`` is binary because a span may end inside a character. Every
    occurrence is removed, including the first. Matches may overlap or lie within one document, but never cross
    a document boundary, and are all computed on the original input. Identical fragments are detected by a
    128-bit BLAKE2 digest.

    A null text is treated as empty. Ids, null or not, are ignored: every row is a document, so duplicate rows
    match each other. Empty input returns no rows, and input columns named like the outputs are replaced.
    """

    def build_output_struct(spans: Column) -> Column:
        spans, n_bytes = F.coalesce(spans, F.array()), F.length(text_bytes())

        def extract_retained_segments(text: Column) -> Column:
            return F.transform(
                complement_spans(spans, n_bytes),
                lambda gap: _substring_bytes(text, gap.start, gap.end).cast("string"),
            )

        return F.struct(
            n_bytes.cast("long").alias("n_bytes"),
            spans.alias("spans"),
            covered_by(spans).alias("n_removed"),
            F.array_join(bind_once(text_bytes(), extract_retained_segments), "")
            .cast("binary")
            .alias("kept"),
        )

    return with_derived_columns(
        docs,
        find_repeated_strings(docs, length, shard_bytes, skew_sample),
        build_output_struct,
    )
