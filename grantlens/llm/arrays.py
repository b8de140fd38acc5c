"""Vectorised NumPy and Arrow helpers that operators use to process batches of text on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_BYTES = b" \t\n\v\f\r"
_SPACE = ord(" ")

# Intermediate arrays are tens of times larger than the input text; this limit keeps them close to CPU cache size.
PIECE_BYTES = 1 << 20


def iter_row_slices(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        consumed_bytes = end_offsets[start - 1] if start else 0
        stop = max(
            int(np.searchsorted(end_offsets, consumed_bytes + max_bytes, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into smaller batches based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def build_translation_table(
    separators: Iterable[int] = WHITESPACE_BYTES, lower_case: bool = False
) -> bytes:
    """Build a ``bytes.translate`` table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    separator_set = set(separators)
    table = bytes(_SPACE if byte in separator_set else byte for byte in range(256))
    return table.lower() if lower_case else table


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with all words concatenated in ``data`` and each followed by one space.

    Word i begins at byte offset ``starts[i]``, and text t contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenise binary ``texts``, splitting on the bytes that ``translation_table`` maps to a space."""
        raw = np.frombuffer(
            b" ".join([*texts.to_pylist(), b""]).translate(translation_table), np.uint8
        )
        is_extra_space = raw == _SPACE
        is_extra_space[1:] &= raw[:-1] == _SPACE
        data = raw[~is_extra_space]
        text_starts = offsets(pc.binary_length(texts).to_numpy() + 1)
        text_starts -= np.searchsorted(np.flatnonzero(is_extra_space), text_starts)
        return cls.of_spaced(data, text_starts)

    @classmethod
    def of_spaced(cls, data: np.ndarray, text_starts: np.ndarray) -> "Words":
        """Index ``data`` in which every word is already followed by exactly one space."""
        starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        return cls(data, starts, np.searchsorted(starts, text_starts))

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def phrases(self, start_indices: np.ndarray, length: np.ndarray | int) -> pa.Array:
        """Return the space-separated n-gram of ``length`` words starting at each word in ``start_indices``."""
        return slice_bytes(
            self.data,
            self.starts[start_indices],
            self.starts[start_indices + length] - 1,
        )

    def each(self) -> pa.Array:
        """Return an array with one element per word."""
        return slice_bytes(self.data, self.starts[:-1], self.starts[1:] - 1)


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the byte string ``data[start:end]`` for each span. Spans may overlap."""
    # The odd-indexed elements are the requested slices. The even-indexed ones are placeholders and are never read.
    value_offsets = np.empty(2 * len(starts) + 2, np.int64)
    (
        value_offsets[0],
        value_offsets[1:-1:2],
        value_offsets[2:-1:2],
        value_offsets[-1],
    ) = (0, starts, ends, len(data))
    interleaved = pa.Array.from_buffers(
        pa.large_binary(),
        len(value_offsets) - 1,
        [None, pa.py_buffer(value_offsets), pa.py_buffer(data)],
    )
    return interleaved.take(np.arange(1, len(interleaved), 2))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    output_offsets = offsets(lengths)
    return np.repeat(starts - output_offsets[:-1], lengths) + np.arange(
        output_offsets[-1]
    )


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any of ``columns``."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gap_indices = np.flatnonzero(starts[1:] > max_ends[:-1])
    return starts[np.append(0, gap_indices + 1)], max_ends[np.append(gap_indices, -1)]


class SpanHasher:
    """Compute polynomial hashes of arbitrary spans of a byte array, in constant time per span.

    Identical spans have the same hash in any array. Collisions are possible, so the hashes are suitable
    for partitioning and grouping but do not prove equality.
    """

    _BASE = 0x9E3779B97F4A7C15
    _MIXER = np.uint64(0xD6E8FEB86659FD93)

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def load(self, data: np.ndarray) -> None:
        """Precompute prefix sums for ``data``, the array that subsequent calls hash spans of."""
        if len(data) >= len(self._powers):
            capacity = len(data) + len(data) // 4 + 1
            self._powers = np.cumprod(np.full(capacity, self._BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(capacity, pow(self._BASE, -1, 2**64), np.uint64)
            )
        self._sums = np.empty(len(data) + 1, np.uint64)
        self._sums[0], self._sums[1:] = 0, data
        self._sums[1:] *= self._powers[: len(data)]
        np.cumsum(self._sums, out=self._sums)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the signed 64-bit hash of ``data[start:end]`` for each span."""
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= self._inverses[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= self._MIXER
        return hashes.view(np.int64)
