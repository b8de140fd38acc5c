"""External induced sorting: build a shard's suffix array and longest common prefix (LCP) values in bounded memory.

A suffix is S-type if it is smaller than the next one and L-type otherwise; an S-type suffix that follows an
L-type suffix is a seed (an LMS suffix in the literature). Once the seeds are sorted, an ascending pass induces
the order of all L-type suffixes, and a descending pass that of all S-type suffixes (Nong, Zhang and Chan, 2009).
The substrings between seeds are named by rank, and the string of names is sorted recursively to order the seeds.

As in eSAIS (Bingmann, Fischer and Osipov, 2013), each pass pops (suffix, LCP) tuples from a disk-backed
priority queue and pushes the tuples they induce, and a run of equal symbols is induced in a single step.
Arrays over the text are built one block at a time and are memory-mapped when they exceed a few blocks.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from grantlens.llm.arrays import offsets, concat_ranges, find_run_starts
from grantlens.llm.spill import DiskQueue, spillable_zeros

# Blocks of (suffix positions, LCP values) in sorted order. Each LCP is relative to the preceding suffix.
SortedSuffixBlocks = Iterator[tuple[np.ndarray, np.ndarray]]

_BLOCKS_IN_MEMORY = 32


def sort_suffixes(text: np.ndarray, block: int = 1 << 17) -> SortedSuffixBlocks:
    """Return all suffixes of ``text`` in descending order. Symbols must be positive, except for a final zero.

    ``text`` may be memory-mapped. Memory usage grows with ``block``, the number of tuples processed at a time.
    """
    if len(text) < 2 or text[-1]:
        raise ValueError("a text has at least one symbol before its final zero")
    level = _RecursionLevel(text, block)
    return level.induce(level.sorted_seeds())


class _RecursionLevel:
    """The string at one recursion level, and the per-position arrays needed for induced sorting.

    ``run`` is the number of consecutive equal symbols starting at a position. ``lead`` is the length of the
    run ending just before it, positive if that run is L-type and negative if it is S-type. ``bucket`` is the
    id of the position's (symbol, type, run length) class, numbered in suffix order.
    """

    def __init__(self, text: np.ndarray, block: int) -> None:
        self.text = text
        self.size = len(text)
        self.block = block
        self.index_type = np.int32 if 2 * self.size < 2**31 else np.int64
        self.run, self.lead, self.bucket = (self._table(self.size) for _ in range(3))
        self.is_s = self._table(self.size, bool)
        self._classify()
        self._number_buckets()
        self.seeds = self._table(sum(len(seeds) for seeds in self._find_seeds()))
        _fill_from_blocks(self.seeds, self._find_seeds())

    def _table(self, size: int, dtype: type | None = None) -> np.ndarray:
        return spillable_zeros(
            size, dtype or self.index_type, _BLOCKS_IN_MEMORY * self.block
        )

    def _blocks(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        ]

    def _classify(self) -> None:
        self.run[-1], self.is_s[-1] = 1, True
        for chunk in reversed(self._blocks(self.size - 1)):
            symbols = self.text[chunk.start : chunk.stop + 1]
            run_starts = find_run_starts(symbols[:-1])
            run_lengths = _run_lengths(run_starts, len(symbols) - 1)
            run_ends = chunk.start + run_starts + run_lengths
            if symbols[-2] == symbols[-1]:
                run_ends[-1] += self.run[chunk.stop]
            is_s = symbols[run_starts] < self.text[run_ends]
            self.run[chunk] = np.repeat(run_ends, run_lengths) - np.arange(
                chunk.start, chunk.stop
            )
            self.is_s[chunk] = np.repeat(is_s, run_lengths)
            # A run that starts in an earlier block is overwritten with its full length when that block is processed.
            self.lead[run_ends] = (run_ends - chunk.start - run_starts) * np.where(
                is_s, -1, 1
            )

    def _number_buckets(self) -> None:
        """Assign bucket ids per symbol: L-type by ascending run length, then S-type by descending run length."""
        max_run, symbol_offsets = (
            self._table(int(self.text.max()) + 1) for _ in range(2)
        )
        for chunk in self._blocks(self.size):
            np.maximum.at(max_run, self.text[chunk], self.run[chunk])
        self.n_buckets = 2 * self._sum_before(max_run, symbol_offsets)
        self.all_counts, self.rising_counts = (
            self._table(self.n_buckets) for _ in range(2)
        )
        for chunk in self._blocks(self.size):
            symbols = self.text[chunk].astype(np.int64)
            run = self.run[chunk]
            is_s = self.is_s[chunk]
            buckets = self.bucket[chunk] = 2 * symbol_offsets[symbols] + np.where(
                is_s, 2 * max_run[symbols] - run, run - 1
            )
            np.add.at(self.all_counts, buckets, self.index_type(1))
            np.add.at(
                self.rising_counts,
                buckets,
                (~is_s | (self.lead[chunk] > 0)).astype(self.index_type),
            )

    def _sum_before(self, values: np.ndarray, out: np.ndarray) -> int:
        """Write the exclusive prefix sums of ``values`` to ``out`` and return the total."""
        total = 0
        for chunk in self._blocks(len(values)):
            prefix_sums = total + offsets(values[chunk])
            out[chunk], total = prefix_sums[:-1], int(prefix_sums[-1])
        return total

    def _find_seeds(self) -> Iterator[np.ndarray]:
        for chunk in self._blocks(self.size):
            yield chunk.start + np.flatnonzero(
                self.is_s[chunk] & (self.lead[chunk] > 0)
            )

    def sorted_seeds(self) -> SortedSuffixBlocks:
        """Yield the seeds in ascending suffix order, with their LCP values."""
        count = len(self.seeds)
        names = self._seed_names()
        order = self._table(count)
        lcp_array = self._table(count + 1)
        if names.max() == count - 1:
            for chunk in self._blocks(count):
                order[names[chunk]] = np.arange(chunk.start, chunk.stop)
        else:
            _store_reversed(order, lcp_array, sort_suffixes(names, self.block))
        for chunk in self._blocks(count):
            current = order[chunk]
            previous = order[np.arange(chunk.start - 1, chunk.stop - 1)]
            lcp = lcp_array[chunk]
            seeds = self.seeds[current]
            mismatch_seeds = self.seeds[current + lcp]
            yield seeds, mismatch_seeds - seeds + self._common_prefix(
                mismatch_seeds, self.seeds[previous + lcp]
            )

    def _seed_names(self) -> np.ndarray:
        """Return the rank of each seed's substring, which extends through the first run of the next seed."""
        fits_memory = len(self.seeds) <= _BLOCKS_IN_MEMORY * self.block // 3
        return self._names_by_sorting() if fits_memory else self._names_by_induction()

    def _names_by_sorting(self) -> np.ndarray:
        """Rank the seed substrings in memory, breaking ties by comparing one more run per iteration."""
        positions = self.seeds.copy()
        ends = np.append(self.seeds[1:], 0)
        ranks = np.zeros(len(positions), np.int64)
        tied = np.arange(len(positions))
        while len(tied):
            tied = tied[
                np.argsort(ranks[tied] * self.n_buckets + self.bucket[positions[tied]])
            ]
            old_starts = find_run_starts(ranks[tied])
            new_starts = find_run_starts(ranks[tied], self.bucket[positions[tied]])
            group_sizes = _run_lengths(new_starts, len(tied))
            ranks[tied] += new_starts.repeat(group_sizes) - old_starts.repeat(
                _run_lengths(old_starts, len(tied))
            )
            tied = tied[
                (group_sizes > 1).repeat(group_sizes) & (positions[tied] < ends[tied])
            ]
            positions[tied] += self.run[positions[tied]]
        return (np.cumsum(np.bincount(ranks) > 0, dtype=self.index_type) - 1)[ranks]

    def _names_by_induction(self) -> np.ndarray:
        """Rank the seed substrings by inducing from unsorted seeds, which orders them by those substrings only."""

        def iter_unsorted_seeds() -> SortedSuffixBlocks:
            # Seeds in the same bucket are initially treated as equal, indicated by the maximum LCP value.
            for chunk in self._blocks(len(self.seeds)):
                seeds = self.seeds[chunk]
                yield seeds[np.argsort(self.bucket[seeds])], np.full(
                    len(seeds), self.size
                )

        names = self._table(len(self.seeds))
        n_classes = 0
        n_names = 0
        last_class = 0
        for positions, lcp in rebatch(self.induce(iter_unsorted_seeds()), self.block):
            classes = n_classes + np.cumsum(lcp < self.size)
            n_classes = classes[-1]
            is_seed = self.is_s[positions] & (self.lead[positions] > 0)
            if is_seed.any():
                descending_ranks = n_names + np.cumsum(
                    np.diff(classes[is_seed], prepend=last_class) > 0
                )
                names[
                    np.searchsorted(
                        self.seeds, positions[is_seed].astype(self.index_type)
                    )
                ] = descending_ranks
                n_names = descending_ranks[-1]
                last_class = classes[is_seed][-1]
        for chunk in self._blocks(len(names)):
            names[chunk] = n_names - names[chunk]
        return names

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute, one run at a time, the LCP of suffix pairs that diverge before the next seed's run ends."""
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(left != right)
        while len(active):
            active = active[
                self.text[left[active] + lengths[active]]
                == self.text[right[active] + lengths[active]]
            ]
            lengths[active] += np.minimum(
                *(self.run[side[active] + lengths[active]] for side in (left, right))
            )
        return lengths

    def induce(self, seeds: SortedSuffixBlocks) -> SortedSuffixBlocks:
        """Induce all suffixes in descending order from the seeds in ascending order."""
        count = int(self.rising_counts.sum())
        order = self._table(count)
        lcp_array = self._table(count + 1)
        _store_reversed(order, lcp_array, self._pass(seeds, rising=True))

        def iter_finalized_suffixes() -> SortedSuffixBlocks:
            for chunk in self._blocks(count):
                is_final = ~self.is_s[order[chunk]] | (order[chunk] == self.size - 1)
                yield order[chunk][is_final], lcp_array[chunk][is_final]

        return self._pass(iter_finalized_suffixes(), rising=False)

    def _pass(
        self, initial_suffixes: SortedSuffixBlocks, rising: bool
    ) -> SortedSuffixBlocks:
        """Pop suffixes in order, pushing the run before each one if it has the type that this pass sorts."""
        sign = 1 if rising else -1
        next_rank = self._table(self.n_buckets)
        last_inducer = self._table(self.n_buckets)
        total = self._sum_before(
            (self.rising_counts if rising else self.all_counts)[::sign],
            next_rank[::sign],
        )
        lcp_minima = _RunningMinima()
        previous = self.size - 1

        def push(
            buckets: np.ndarray,
            positions: np.ndarray,
            lcp: np.ndarray,
            bucket_starts: np.ndarray,
        ) -> None:
            sizes = _run_lengths(bucket_starts, len(buckets))
            bucket_ids = buckets[bucket_starts]
            queue.push(
                (next_rank[bucket_ids] - bucket_starts).repeat(sizes)
                + np.arange(len(buckets)),
                positions,
                lcp,
            )
            next_rank[bucket_ids] += sizes

        with DiskQueue(total, 2, self.index_type, self.block) as queue:
            for positions, lcp in initial_suffixes:
                buckets = self.bucket[positions]
                push(buckets, positions, lcp, find_run_starts(buckets))
            while queue:
                first_rank = queue.popped
                positions, lcp = queue.pop()
                self._mend_seams(previous, positions, lcp)
                previous = positions[-1]
                lcp_minima.extend(first_rank, lcp)
                yield positions, lcp

                run_lengths = self.lead[positions] * sign
                inducers = np.flatnonzero(run_lengths > 0)
                if not len(inducers):
                    continue
                distances = concat_ranges(1, run_lengths[inducers])
                inducers = np.repeat(inducers, run_lengths[inducers])
                induced = positions[inducers] - distances
                buckets = self.bucket[induced].astype(np.int64)
                order = np.argsort(buckets * (sign * len(positions)) + inducers)
                induced, distances, buckets = (
                    induced[order],
                    distances[order],
                    buckets[order],
                )
                ranks, bucket_starts = first_rank + inducers[order], find_run_starts(
                    buckets
                )
                # The LCP of adjacent suffixes in a bucket is their run length plus the LCP of their inducers.
                previous_ranks = np.concatenate([ranks[:1], ranks[:-1]])
                previous_ranks[bucket_starts] = last_inducer[buckets[bucket_starts]]
                last_inducer[buckets[bucket_starts - 1]] = ranks[bucket_starts - 1]
                push(
                    buckets,
                    induced,
                    np.minimum(
                        distances + lcp_minima.between(previous_ranks, ranks), self.size
                    ),
                    bucket_starts,
                )

    def _mend_seams(
        self, previous: int, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Set ``lcp`` in place at bucket boundaries, where a suffix shares at most one run with its predecessor."""
        with_previous = np.concatenate([[previous], positions])
        buckets = self.bucket[with_previous]
        boundaries = np.flatnonzero(buckets[1:] != buckets[:-1])
        left = with_previous[boundaries]
        right = positions[boundaries]
        lcp[boundaries] = np.minimum(self.run[left], self.run[right]) * (
            self.text[left] == self.text[right]
        )


class _RunningMinima:
    """Range minimum queries over the values popped so far. Old values are kept only if smaller than all later ones."""

    def __init__(self) -> None:
        self._ranks = self._values = np.zeros(0, np.int64)

    def extend(self, first_rank: int, values: np.ndarray) -> None:
        """Append ``values`` at consecutive ranks starting from ``first_rank``."""
        suffix_minima = np.minimum.accumulate(self._values[-2::-1])
        retained = len(suffix_minima) - 1 - find_run_starts(suffix_minima)[::-1]
        self._old, self._first = self._ranks[retained], first_rank
        self._ranks = np.concatenate(
            [self._old, np.arange(first_rank, first_rank + len(values))]
        )
        self._values = np.concatenate([self._values[retained], values, [0]])

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum over each rank range ``(low, high]``. ``high`` must be in the last appended batch."""
        bounds = np.empty(2 * len(low), np.int64)
        bounds[0::2] = self._old.searchsorted(low, "right") + np.maximum(
            low + 1 - self._first, 0
        )
        bounds[1::2] = high + (len(self._old) + 1 - self._first)
        return np.minimum.reduceat(self._values, bounds)[0::2]


def rebatch(blocks: SortedSuffixBlocks, min_size: int) -> SortedSuffixBlocks:
    """Combine ``blocks`` into blocks of at least ``min_size`` suffixes. The last one may be smaller."""
    pending, count = [], 0
    for block in blocks:
        pending.append(block)
        count += len(block[0])
        if count >= min_size:
            yield tuple(map(np.concatenate, zip(*pending)))
            pending, count = [], 0
    if pending:
        yield tuple(map(np.concatenate, zip(*pending)))


def _run_lengths(run_starts: np.ndarray, size: int) -> np.ndarray:
    return np.concatenate([run_starts, [size]])[1:] - run_starts


def _fill_from_blocks(target: np.ndarray, blocks: Iterable[np.ndarray]) -> None:
    for block in blocks:
        target[: len(block)], target = block, target[len(block) :]


def _store_reversed(
    order: np.ndarray, lcp_array: np.ndarray, blocks: SortedSuffixBlocks
) -> None:
    """Store sorted suffixes in reverse. ``lcp_array`` is one longer, as each LCP shifts to the other suffix of its pair."""
    order, lcp_array = order[::-1], lcp_array[::-1]
    for positions, lcp in blocks:
        count = len(positions)
        order[:count], lcp_array[:count] = positions, lcp
        order = order[count:]
        lcp_array = lcp_array[count:]
