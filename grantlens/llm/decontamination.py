"""Benchmark decontamination with suffix arrays of the training corpus.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches
it for every suffix of every benchmark item. This yields the longest exact matches and all their
locations. The corpus is never shuffled: the benchmark is broadcast in size-limited blocks instead.

Words are the runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.arrays import (
    Words,
    merge_spans,
    offsets,
    owners,
    concat_ranges,
    find_run_starts,
    split_batches,
    build_translation_table,
)
from grantlens.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    NULL_DOC_ID,
    covered_by,
    select_keyed_bytes,
    text_bytes,
    merge_span_array,
    text_or_empty,
    exclude_documents,
)
from grantlens.llm.suffix_array import iter_match_ranges, build_suffix_array
from grantlens.operators.joins import union_all
from grantlens.operators.staging import checkpoint, stage

_WORD_TRANSLATION_TABLE = build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)

# Bytes of benchmark text collected and broadcast at a time. A block's last item may exceed the limit.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 2 << 20

_HITS_SCHEMA = f"""{DOC_KEY_SCHEMA}, n_words long, spans array<struct<start:long, end:long>>, items array<string>,
            longest struct<n_words:long, start:long, item_id:string, item_start:long>"""


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items, concatenated with a separator after each item.

    Word i is ``vocabulary[codes[i]]``, at position ``starts[i]``. ``item`` and ``offset`` map each position to
    its item index and its offset within that item. ``ids`` and ``lengths`` have one entry per item.
    """

    ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Items":
        block = block.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = Words.of(block["text"].combine_chunks(), _WORD_TRANSLATION_TABLE)
        encoded = words.each().dictionary_encode()
        padded_lengths = words.counts + 1
        starts = np.arange(len(words)) + owners(words.counts)
        ids = block["item_id"].combine_chunks()
        codes = encoded.indices.to_numpy()
        return cls(
            ids,
            encoded.dictionary,
            codes,
            starts,
            owners(padded_lengths),
            concat_ranges(0, padded_lengths),
            words.counts,
        )


class _Shard:
    """A batch of whole documents as word ids, each terminated by a unique sentinel, and their suffix array."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(texts, _WORD_TRANSLATION_TABLE)
        encoded = words.each().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.n_words = words.counts
        self.bounds = offsets(words.counts + 1)
        sentinels = len(self.vocabulary) + np.arange(len(texts))
        self.symbols = np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], sentinels
        )
        self.suffixes = build_suffix_array(self.symbols)

    def search(
        self, items: _Items
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Run ``iter_match_ranges`` on every item suffix. Separators and out-of-vocabulary words never match."""
        patterns = np.full(len(items.item), -2)
        patterns[items.starts] = (
            pc.index_in(items.vocabulary, self.vocabulary)
            .fill_null(-2)
            .to_numpy()[items.codes]
        )
        return iter_match_ranges(
            self.symbols, self.suffixes, patterns, np.flatnonzero(patterns >= 0)
        )

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def _find_hits(
    batches: Iterable[pa.RecordBatch], items: _Items, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one ``_HITS_SCHEMA`` row per document."""
    # A match must be at least one window long; an item shorter than the window must match in full.
    min_lengths = np.minimum(items.lengths, window)[items.item]
    for batch in split_batches(batches, SHARD_BYTES):
        shard = _Shard(batch["text"])
        match_lengths, item_positions = np.zeros((2, len(shard.symbols)), np.int64)
        row_item_keys = [np.zeros(0, np.int64)]
        for length, starts, low, high in shard.search(items):
            eligible = np.flatnonzero(min_lengths[starts] <= length)
            # Identical phrases share a suffix array range; deduplicate to visit each location once per length.
            _, first_indices, phrase_ids = np.unique(
                low[eligible], return_index=True, return_inverse=True
            )
            sizes = (high - low)[eligible[first_indices]]
            locations = shard.suffixes[
                concat_ranges(low[eligible[first_indices]], sizes)
            ]
            match_lengths[locations], item_positions[locations] = length, np.repeat(
                starts[eligible[first_indices]], sizes
            )
            if (is_new := min_lengths[starts[eligible]] == length).any():
                matched_items = items.item[starts[eligible[is_new]]]
                rows, item_indices = _join_arrays_on_key(
                    owners(sizes),
                    shard.row_of(locations),
                    phrase_ids[is_new],
                    matched_items,
                )
                row_item_keys.append(rows * len(items.ids) + item_indices)
        rows, item_indices = np.divmod(
            np.unique(np.concatenate(row_item_keys)), len(items.ids)
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "variant": batch["variant"],
                "n_words": shard.n_words,
                "spans": _hit_spans(shard, match_lengths),
                "items": _group_by_row(shard, rows, items.ids.take(item_indices)),
                "longest": _longest_hits(shard, match_lengths, item_positions, items),
            }
        )


def _join_arrays_on_key(
    left_key: np.ndarray, left: np.ndarray, right_key: np.ndarray, right: np.ndarray
):
    """Inner-join ``left`` and ``right`` on their keys, after deduplicating each side's (key, value) pairs."""
    left_key, left = np.unique(np.stack([left_key, left]), axis=1)
    right_key, right = np.unique(np.stack([right_key, right]), axis=1)
    low, high = (
        np.searchsorted(left_key, right_key, side) for side in ("left", "right")
    )
    return left[concat_ranges(low, high - low)], np.repeat(right, high - low)


def _group_by_row(shard: _Shard, rows: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(shard.bounds))).astype(np.int32), values
    )


def _hit_spans(shard: _Shard, match_lengths: np.ndarray) -> pa.Array:
    locations = np.flatnonzero(match_lengths)
    starts, ends = merge_spans(locations, locations + match_lengths[locations])
    rows = shard.row_of(starts)
    spans = pa.StructArray.from_arrays(
        [starts - shard.bounds[rows], ends - shard.bounds[rows]], ["start", "end"]
    )
    return _group_by_row(shard, rows, spans)


def _longest_hits(
    shard: _Shard, match_lengths: np.ndarray, item_positions: np.ndarray, items: _Items
) -> pa.Array:
    locations = np.flatnonzero(match_lengths)
    rows = shard.row_of(locations)
    longest_per_row = np.lexsort((-match_lengths[locations], rows))[
        find_run_starts(rows)
    ]
    best = locations[longest_per_row]
    rows = rows[longest_per_row]
    best_item_positions = item_positions[best]
    fields = [
        match_lengths[best],
        best - shard.bounds[rows],
        items.ids.take(items.item[best_item_positions]),
        items.offset[best_item_positions],
    ]
    hits = pa.StructArray.from_arrays(
        fields, ["n_words", "start", "item_id", "item_start"]
    )
    return hits.take(pc.index_in(np.arange(len(shard.n_words)), pa.array(rows)))


def _longest_matches_in_partition(
    batches: Iterable[pa.RecordBatch], items: _Items
) -> Iterator[pa.RecordBatch]:
    """Yield the longest match in this partition for each matching benchmark suffix; ties go to the earliest."""
    best = np.zeros((3, len(items.item)), np.int64)
    for batch in split_batches(batches, SHARD_BYTES):
        batch = batch.sort_by("doc")
        shard = _Shard(batch["text"])
        lengths, locations = np.zeros((2, len(items.item)), np.int64)
        for length, starts, low, high in shard.search(items):
            unique_lows, first_indices, phrase_ids = np.unique(
                low, return_index=True, return_inverse=True
            )
            sizes = high[first_indices] - unique_lows
            earliest = np.minimum.reduceat(
                shard.suffixes[concat_ranges(unique_lows, sizes)], offsets(sizes)[:-1]
            )
            lengths[starts], locations[starts] = length, earliest[phrase_ids]
        rows = shard.row_of(locations)
        matches = np.stack(
            [lengths, batch["doc"].to_numpy()[rows], locations - shard.bounds[rows]]
        )
        best = np.where(
            (matches[0] > best[0]) | (matches[0] == best[0]) & (matches[1] < best[1]),
            matches,
            best,
        )
    matched = np.flatnonzero(best[0])
    column_names = ["item_id", "item_start", "n_words", "doc", "start"]
    yield pa.record_batch(
        [items.ids.take(items.item[matched]), items.offset[matched], *best[:, matched]],
        column_names,
    )


def _search_benchmark_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    search_fn: Callable,
    schema: str,
    block_bytes: int,
):
    """Apply ``search_fn(batches, items)`` to all documents; return one DataFrame per benchmark block (at least one)."""

    def search_partition(
        block: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return search_fn(batches, _Items.of(block.value))

    texts = select_keyed_bytes(docs)
    sc = docs.sparkSession.sparkContext
    return [
        texts.mapInArrow(partial(search_partition, sc.broadcast(block)), schema)
        for block in _blocks(benchmark, block_bytes)
    ]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect the distinct benchmark items to the driver, one block at a time."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = stage(
        benchmark.select(item_id.alias("item_id"), text_or_empty().alias("text"))
    )
    output_columns = ("item_id", text_bytes().alias("text"))
    if items.size <= block_bytes:
        yield items.frame.select(*output_columns).toArrow()
        return
    # Hash into buckets that are about 75% full; a running sum splits any bucket that still overflows.
    bucket = F.pmod(
        F.xxhash64("item_id", "text"), F.lit(4 * items.size // (3 * block_bytes) + 1)
    )
    item_bytes = F.octet_length("item_id") + F.octet_length("text")
    preceding_bytes = (
        F.sum(item_bytes).over(Window.partitionBy(bucket).orderBy("item_id", "text"))
        - item_bytes
    )
    block_id = F.concat_ws("-", bucket, F.floor(preceding_bytes / block_bytes))
    items_with_block = checkpoint(items.frame.distinct().withColumn("block", block_id))
    for (block,) in items_with_block.select("block").distinct().collect():
        yield items_with_block.filter(F.col("block") == block).select(
            *output_columns
        ).toArrow()


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest exact match in any document for each benchmark suffix (``item_id``, ``item_start``).

    The match is ``n_words`` words long and begins at word ``start`` of ``doc_id``; ties go to the
    earliest match. Suffixes whose first word is not in the corpus are omitted.
    """
    schema = "item_id string, item_start long, n_words long, doc long, start long"
    best_match = F.min(F.struct((-F.col("n_words")).alias("shortness"), "doc", "start"))
    return (
        union_all(
            _search_benchmark_blocks(
                docs, benchmark, _longest_matches_in_partition, schema, block_bytes
            )
        )
        .groupBy("item_id", "item_start")
        .agg(best_match.alias("best"))
        .selectExpr(
            "item_id",
            "item_start",
            "-best.shortness AS n_words",
            f"nullif(best.doc, {NULL_DOC_ID}) AS doc_id",
            "best.start",
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the overlap of each row of ``docs`` with ``benchmark(item_id, text)``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Besides ``doc_id``,
    ``DOC_KEY`` and ``n_words``, each row has ``n_hit`` (the number of words covered by a matching window), their
    merged ``spans`` (end exclusive), the sorted ids of the matching ``items``, the ``longest`` exact match or
    null, and ``contaminated``: true if ``n_hit`` is positive and at least ``min_percent`` percent of ``n_words``.

    Null and empty texts in either table have no words. A null ``item_id`` becomes the empty string, and items
    sharing an id are reported once. Null ids and duplicate rows in ``docs`` are processed normally, and its
    other columns are not read. An empty benchmark produces no hits; an empty corpus produces no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    hits, *other_hits = _search_benchmark_blocks(
        docs, benchmark, partial(_find_hits, window=window), _HITS_SCHEMA, block_bytes
    )
    if other_hits:
        hits = _merge_block_hits(
            hits, union_all(other_hits).filter("longest IS NOT NULL")
        )
    return hits.select(
        F.nullif("doc", F.lit(NULL_DOC_ID)).alias("doc_id"),
        *DOC_KEY,
        "n_words",
        covered_by(F.col("spans")).alias("n_hit"),
        "spans",
        F.array_sort(F.array_distinct("items")).alias("items"),
        "longest",
    ).withColumn(
        "contaminated",
        (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")),
    )


def _merge_block_hits(hits: DataFrame, other_hits: DataFrame) -> DataFrame:
    """Merge the first block's ``hits``, which have a row for every document, with those of the other blocks."""
    other_hits_by_doc = other_hits.groupBy(DOC_KEY).agg(
        F.collect_set(F.struct("spans", "items", "longest")).alias("others")
    )
    first_block_hits = F.array(F.struct("spans", "items", "longest"))
    all_hits = F.coalesce(F.concat(first_block_hits, "others"), first_block_hits)
    ranked_hits = F.transform(
        F.array_compact(all_hits["longest"]),
        lambda hit: F.struct((-hit.n_words).alias("order"), hit.alias("hit")),
    )
    return hits.join(other_hits_by_doc, DOC_KEY, "left").select(
        *DOC_KEY,
        "n_words",
        merge_span_array(F.flatten(all_hits["spans"])).alias("spans"),
        F.flatten(all_hits["items"]).alias("items"),
        F.array_min(ranked_hits)["hit"].alias("longest"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window, min_percent)
    return exclude_documents(
        docs, stage(contamination.filter("contaminated").select(DOC_KEY))
    )
