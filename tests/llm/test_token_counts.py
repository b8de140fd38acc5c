"""Test chunked tokenization against the tokenizer libraries run on whole texts."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grantlens.llm import queries
from grantlens.llm.token_counts import ENCODERS, count_tokens, encode_in_chunks
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    assert_same_rows,
    colliding_rows,
    frame,
    edge_case_rows,
    preserves_clashing_columns,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
EDGE_CASE_FRAGMENTS = [
    "the ",
    "'s",
    "'",
    "ll",
    "é",
    "é",
    "İ",
    "𝔘",
    "漢字",
    "\n\n",
    "12",
    "!?",
    "<|endoftext|>",
    "<|",
    " " * 90,
    "a" * 170,
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_text_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_encoding_matches_whole_text_encoding(name):
    path = Path(tokenizer_file(name))
    encode = whole_text_encoder(name)
    encoder = ENCODERS[path.suffix](path.read_bytes())
    texts = [
        text
        for _, text in colliding_rows(1, EDGE_CASE_FRAGMENTS, count=25, longest=200)
    ]
    texts += [
        text
        for _, text in colliding_rows(
            2, EDGE_CASE_FRAGMENTS[:-2], count=25, longest=600
        )
    ]
    for text in [*texts, "a" * 3000, " " * 3000 + "b", "a" + "̖" * 900 + "́ b c d"]:
        for chunk_chars, overlap_chars in ((16, 4), (200, 90)):
            chunks = encode_in_chunks(encoder, text, chunk_chars, overlap_chars)
            assert [token for chunk in chunks for token in chunk] == encode(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_word_cache_does_not_change_token_counts(name):
    path = Path(tokenizer_file(name))
    encode = whole_text_encoder(name)
    encoder = ENCODERS[path.suffix](path.read_bytes())
    for seed in range(3):
        texts = [
            text
            for _, text in colliding_rows(
                seed, [*EDGE_CASE_FRAGMENTS, *" \t\v\f\r\x1c\x85\xa0\u0301Σ"], count=300
            )
        ]
        assert list(encoder.count(pa.array(texts).cast(pa.binary()))) == [
            len(encode(text)) for text in texts
        ]


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_edge_case_rows_and_clashing_columns(spark, name):
    docs = frame(spark, edge_case_rows(), [*CLASHING_COLUMNS, "n_tokens"])
    encode = whole_text_encoder(name)
    result = count_tokens(docs, tokenizer_file(name), chunk_chars=2000).collect()
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in edge_case_rows()]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in result], expected)
    assert preserves_clashing_columns(result, CLASHING_COLUMNS)


def test_empty_table_and_unsupported_tokenizer_file(spark):
    assert (
        count_tokens(frame(spark, []), tokenizer_file(TOKENIZER_FILES[0])).collect()
        == []
    )
    with pytest.raises(ValueError, match="tokenizer file"):
        count_tokens(frame(spark, []), "ranks.txt")


def test_query_on_sample_corpus(spark, sample_dir, sample_rows):
    encode = whole_text_encoder(TOKENIZER_FILES[0])
    counts = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in sample_rows
    ]
    assert_same_rows(
        queries.token_counts(spark, sample_dir).collect(),
        [(*row, row[2] > 2048) for row in counts],
    )
