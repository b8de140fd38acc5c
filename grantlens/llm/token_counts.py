"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer needs a hundred or more bytes of memory per input byte, so very large documents are encoded
in overlapping chunks, with offsets. Both ends of a chunk may be tokenised incorrectly. Adjacent chunks
are therefore spliced only at a provably stable boundary: it is far enough from both chunk edges, both
chunks start a unit there, and both encode that entire unit identically.

A unit is a piece of text that the model encodes independently of its neighbours. With a pre-tokenizer it
is a pre-token: pattern matching restarts at every boundary, so two scans that share a boundary agree from
there on. For SentencePiece BPE it is a token, since a sequence is the BPE encoding of its text exactly
when each adjacent pair is. If the overlap has no stable boundary it is doubled, up to the end of the text.

Documents that fit in one chunk need no offsets. If the tokenizer provably never looks across whitespace,
each distinct word in those documents is encoded once and its token count is cached.
"""

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grantlens.llm.arrays import (
    PIECE_BYTES,
    Words,
    owners,
    iter_row_slices,
    build_translation_table,
)
from grantlens.llm.corpus import limit_arrow_batch_bytes, text_bytes

# Maximum distance, in characters, at which a chunk edge can affect normalisation or a pattern's look-ahead.
_LOOK_AHEAD = 8
_BYTES_PER_CALL = 1 << 17

# Limits of the per-task token count cache: number of words, and word length in bytes.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32

# Tokenizer steps that never look across whitespace: normalisers, and splitters that discard it.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class TokenizedChunk:
    """The token ids of ``text[start:end]``, with the first token index and character offset of each unit."""

    start: int
    end: int
    ids: Sequence[int]
    unit_tokens: np.ndarray
    unit_starts: np.ndarray

    def unit(self, index: int) -> tuple[int, Sequence[int]]:
        """Return the start offset of the next unit and the token ids of this one. Not valid for the last unit."""
        return (
            self.unit_starts[index + 1],
            self.ids[self.unit_tokens[index] : self.unit_tokens[index + 1]],
        )


class Encoder(Protocol):
    """Tokenizer interface. Token boundaries within ``margin`` characters of a chunk edge are unreliable."""

    margin: int

    def count(self, texts: pa.Array) -> Iterable[int]:
        """Return the token count of each text in a batch of short UTF-8 texts."""

    def chunk(self, text: str, start: int, end: int) -> TokenizedChunk:
        """Encode ``text[start:end]`` with offsets."""


class PreTokenEncoder:
    """Encoder backed by a ``tokenizers`` JSON file."""

    def __init__(self, content: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = _LOOK_AHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        self._known: dict[bytes, int] | None = (
            {} if _encodes_word_by_word(json.loads(content)) else None
        )

    def count(self, texts: pa.Array) -> Iterable[int]:
        if self._known is None:
            return self._encoded_lengths(texts)
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        words = Words.of(texts, build_translation_table())
        word_codes = words.each().dictionary_encode()
        distinct_words = word_codes.dictionary.to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(
            map(self._known.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(token_counts < 0)
        token_counts[cache_misses] = new_counts = list(
            self._encoded_lengths(word_codes.dictionary.take(cache_misses))
        )
        self._known.update(
            entry
            for entry in zip(distinct_words[cache_misses], new_counts)
            if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        return np.bincount(
            owners(words.counts),
            token_counts[word_codes.indices.to_numpy()],
            len(texts),
        ).astype(np.int64)

    def _encoded_lengths(self, texts: pa.Array) -> Iterator[int]:
        for batch in _decode_texts(texts):
            yield from map(
                len, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            )

    def chunk(self, text: str, start: int, end: int) -> TokenizedChunk:
        tokens = self._tokenizer.encode(text[start:end], add_special_tokens=False)
        spans = np.array(tokens.offsets, np.int64).reshape(-1, 2)
        word_ids = np.array(tokens.word_ids)
        # One character can be normalised into two pre-tokens; the text cannot be split between them.
        unit_tokens = (
            np.flatnonzero(
                (word_ids[1:] != word_ids[:-1]) & (spans[1:, 0] >= spans[:-1, 1])
            )
            + 1
        )
        return TokenizedChunk(
            start, end, tokens.ids, unit_tokens, start + spans[unit_tokens, 0]
        )


class SentencePieceEncoder:
    """Encoder backed by a SentencePiece BPE model."""

    margin = 4 * _LOOK_AHEAD

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)

    def count(self, texts: pa.Array) -> Iterable[int]:
        return [
            len(ids)
            for batch in _decode_texts(texts)
            for ids in self._processor.encode(batch, num_threads=1)
        ]

    def chunk(self, text: str, start: int, end: int) -> TokenizedChunk:
        tokens = self._processor.encode(text[start:end], return_type="offset_mapping")
        spans = np.array(tokens["offsets"], np.int64).reshape(-1, 2)
        # The byte-fallback tokens of an unknown character all share its start offset.
        unit_tokens = np.flatnonzero(spans[1:, 0] > spans[:-1, 0]) + 1
        return TokenizedChunk(
            start, end, tokens["ids"], unit_tokens, start + spans[unit_tokens, 0]
        )


ENCODERS = {".json": PreTokenEncoder, ".model": SentencePieceEncoder}


def _decode_texts(texts: pa.Array) -> Iterator[list[str]]:
    for rows in iter_row_slices(texts, _BYTES_PER_CALL):
        yield [
            text.decode(errors="replace")
            for text in texts[rows].to_numpy(zero_copy_only=False)
        ]


def _encodes_word_by_word(config: dict) -> bool:
    """Return whether the tokenizer config guarantees that each word is encoded independently."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    pre_tokenizers = get_steps(config.get("pre_tokenizer"), "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(config.get("normalizer"), "normalizers")
        )
        and any(step in _WORD_SPLITTERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(
            character.isspace()
            for token in config.get("added_tokens", [])
            for character in token["content"]
        )
    )


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[Sequence[int]]:
    """Yield the token ids of ``text`` chunk by chunk, exactly matching the result of encoding it in one call."""
    left = encoder.chunk(text, 0, chunk_chars)
    next_token = 0
    while left.end < len(text):
        overlap_start = left.end - overlap_chars
        overlap = overlap_chars
        while left.end < len(text):
            right = encoder.chunk(
                text, overlap_start, overlap_start + max(chunk_chars, 2 * overlap)
            )
            if boundary := _find_stable_boundary(left, right, encoder.margin):
                yield left.ids[next_token : boundary[0]]
                left, next_token = right, boundary[1]
                break
            overlap *= 2
            left = encoder.chunk(text, left.start, overlap_start + overlap)
    yield left.ids[next_token:]


def _find_stable_boundary(
    left: TokenizedChunk, right: TokenizedChunk, margin: int
) -> tuple[int, int] | None:
    """Return the token indices at which ``left`` and ``right`` can be spliced, or None if there are none."""
    common_starts, left_indices, right_indices = np.intersect1d(
        left.unit_starts[:-1], right.unit_starts[:-1], return_indices=True
    )
    outside_margins = (common_starts >= right.start + margin) & (
        left.unit_starts[left_indices + 1] <= left.end - margin
    )
    for left_index, right_index in zip(
        left_indices[outside_margins], right_indices[outside_margins]
    ):
        if left.unit(left_index) == right.unit(right_index):
            return left.unit_tokens[left_index], right.unit_tokens[right_index]
    return None


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add an ``n_tokens`` column to ``docs``, using a ``tokenizers`` .json or SentencePiece .model file.

    No BOS, EOS or padding tokens are added and nothing is truncated. The file is read on the driver and
    broadcast. Texts are encoded in chunks of ``chunk_chars`` characters.

    Rows are counted independently, so null ids and duplicate rows have no effect. A null or empty text has
    zero tokens, empty input returns no rows, and an existing ``n_tokens`` column is replaced.
    """
    path = Path(tokenizer_file)
    if path.suffix not in ENCODERS:
        raise ValueError(f"a tokenizer file ends in one of {', '.join(ENCODERS)}")
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and at most half a chunk")
    limit_arrow_batch_bytes(docs.sparkSession)
    encoder_cls = ENCODERS[path.suffix]
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    def count_batch_tokens(encoder: Encoder, texts: pa.Array) -> np.ndarray:
        is_long = pc.binary_length(texts).to_numpy() > chunk_chars
        token_counts = np.zeros(len(texts), np.int64)
        token_counts[~is_long] = list(encoder.count(texts.filter(~is_long)))
        token_counts[is_long] = [
            sum(map(len, encode_in_chunks(encoder, text, chunk_chars, overlap_chars)))
            for batch in _decode_texts(texts.filter(is_long))
            for text in batch
        ]
        return token_counts

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each task has one core; the library would otherwise start one thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = encoder_cls(tokenizer_broadcast.value)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        count_batch_tokens(encoder, texts[rows])
                        for rows in iter_row_slices(texts, 4 * PIECE_BYTES)
                    ]
                )
            )

    return docs.withColumn("n_tokens", n_tokens(text_bytes()))
