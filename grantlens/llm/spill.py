"""Arrays and a priority queue that spill to the executor's local disk, like Spark's external sorters.

Spill files are anonymous and are deleted when the task ends. They are not needed to recover from executor loss.
"""

import os
import tempfile
from typing import BinaryIO

import numpy as np

from grantlens.llm.arrays import find_run_starts


def open_spill_file() -> BinaryIO:
    """Open an anonymous temporary file in the executor's Spark local directory."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def spillable_zeros(size: int, dtype: type, max_in_memory: int) -> np.ndarray:
    """Return an array of zeros, memory-mapped to a spill file if it exceeds ``max_in_memory`` elements."""
    if size <= max_in_memory:
        return np.zeros(size, dtype)
    with open_spill_file() as file:
        return np.memmap(file, dtype, "w+", shape=size).view(np.ndarray)


class DiskQueue:
    """A disk-backed monotone priority queue of integer tuples, keyed by distinct ranks in ``[0, size)``.

    Ranks are partitioned into pages. Only the current page is held in memory; tuples for later pages are
    buffered, appended to that page's region of the spill file, and loaded in one read when the page is reached.
    """

    def __init__(self, size: int, n_fields: int, dtype: type, page: int) -> None:
        self._size = size
        self._page_size = min(page, size)
        self._page = np.empty((n_fields, self._page_size), dtype)
        self._present = np.zeros(self._page_size + 1, bool)
        self._tuple_bytes = (n_fields + 1) * self._page.itemsize
        self._written = np.zeros(size // self._page_size + 1, np.int64)
        self._buffer, self._buffered = [], 0
        self._file = open_spill_file() if size > page else None
        self._base = self.popped = 0

    def __enter__(self) -> "DiskQueue":
        return self

    def __exit__(self, *_: object) -> None:
        if self._file:
            self._file.close()

    def __bool__(self) -> bool:
        return self.popped < self._size

    def push(self, ranks: np.ndarray, *fields: np.ndarray) -> None:
        """Add tuples to the queue. ``ranks`` must be sorted ascending and not already popped."""
        n_in_page = ranks.searchsorted(self._base + self._page_size)
        if n_in_page:
            self._place(ranks[:n_in_page], [field[:n_in_page] for field in fields])
        if n_in_page < len(ranks):
            self._buffer.append(
                np.array(
                    [ranks[n_in_page:], *(field[n_in_page:] for field in fields)],
                    self._page.dtype,
                )
            )
            self._buffered += len(ranks) - n_in_page
            if self._buffered >= self._page_size:
                self._flush()

    def pop(self) -> np.ndarray:
        """Pop the lowest-ranked tuples and return their fields, stopping at the first missing rank or the page end."""
        if self.popped == self._base + self._page_size:
            self._turn_page()
        start = self.popped - self._base
        count = int(self._present[start:].argmin())
        if not count:
            raise LookupError(f"rank {self.popped} was never pushed")
        self.popped += count
        return self._page[:, start : start + count].astype(np.int64)

    def _place(self, ranks: np.ndarray, fields: list[np.ndarray]) -> None:
        offsets = ranks - self._base
        self._present[offsets] = True
        for row, field in zip(self._page, fields):
            row[offsets] = field

    def _flush(self) -> None:
        if not self._buffer:
            return
        tuples = np.hstack(self._buffer)
        self._buffer, self._buffered = [], 0
        pages = (tuples[0] // self._page_size).astype(
            np.min_scalar_type(len(self._written))
        )
        order = np.argsort(pages, kind="stable")
        run_starts = find_run_starts(pages[order])
        rows_by_page = np.split(
            np.column_stack(tuples).take(order, axis=0), run_starts[1:]
        )
        for page, rows in zip(pages[order[run_starts]].tolist(), rows_by_page):
            self._file.seek(
                (page * self._page_size + self._written[page]) * self._tuple_bytes
            )
            self._file.write(rows.tobytes())
            self._written[page] += len(rows)

    def _turn_page(self) -> None:
        self._flush()
        self._base = self.popped
        self._present[:] = False
        self._file.seek(self._base * self._tuple_bytes)
        page_bytes = self._file.read(
            self._written[self._base // self._page_size] * self._tuple_bytes
        )
        ranks, *fields = (
            np.frombuffer(page_bytes, self._page.dtype)
            .reshape(-1, len(self._page) + 1)
            .T
        )
        self._place(ranks.astype(np.int64), fields)
