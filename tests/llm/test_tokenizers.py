"""Tests for token encoding, decoding and counting against public tokenizer libraries."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tiktoken

from shelfcast.llm.byte_bpe import SPLIT_PATTERN, ByteVocabulary, decode, encode
from shelfcast.llm.split_patterns import compile_split_pattern
from shelfcast.llm.token_counts import PieceVocabulary, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_doc_order,
    generate_words,
)


def generate_edge_case_texts(tokens: list[str]) -> list[str | None]:
    """Return edge cases, random sequences of tokens, whitespace and symbols, a very long text and a very long word."""
    rng = random.Random(2)
    symbols = [*"  \n\t\r'.,=-0aé中▁   　\x85\x1f", "'s", "'ll", "😀"]
    random_texts = [
        "".join(rng.choices(parts, k=60))
        for parts in (tokens, symbols)
        for _ in range(400)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " ".join(generate_words(rng, 60_000)),
        "".join(generate_words(rng, 3000)),
    ]


@pytest.mark.parametrize(
    "name, pattern",
    [
        ("byte_bpe_50k.tiktoken", SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", SPLIT_PATTERN),
        ("byte_bpe_50k.tiktoken", r"\S+\s*|\s+"),
    ],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, pattern):
    vocabulary = ByteVocabulary.load(name, pattern=pattern)
    reference = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    texts = generate_edge_case_texts(
        [token.decode(errors="ignore") for token in vocabulary.ranks]
    )
    decoded_df = decode(
        encode(make_documents_df(spark, texts), vocabulary, slab_bytes=200_000),
        vocabulary,
    )
    expected = [
        (reference.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert collect_in_doc_order(decoded_df, "token_ids", "decoded") == expected


@pytest.mark.parametrize("category", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_unicode_categories_match_tiktoken_for_all_code_points(category):
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "bytes", pat_str=category, mergeable_ranks=ranks, special_tokens={}
    )
    matches = compile_split_pattern(category, pa.array([text])).findall(text)
    assert not set(matches) ^ set(reference.decode(reference.encode_ordinary(text)))


def test_characters_unknown_to_tiktoken_are_treated_as_symbols(spark):
    vocabulary = ByteVocabulary.load()
    texts = ["a\u0558's", "\U000323b0'll do", "1\U00011de0't", "it's"]
    reference = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    assert collect_in_doc_order(
        encode(make_documents_df(spark, texts), vocabulary), "token_ids"
    ) == reference.encode_ordinary_batch(texts)


def test_null_or_unknown_token_ids_decode_to_null(spark):
    sequences = [[0], [], None, [0, None], [-1], [50_256], [127]]
    df = spark.createDataFrame(
        list(enumerate(sequences)), "doc_id long, token_ids array<int>"
    )
    assert collect_in_doc_order(decode(df, ByteVocabulary.load()), "decoded") == [
        b"!",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


def test_token_counts_match_reference_tokenizer(spark):
    vocabulary = PieceVocabulary.load()
    texts = generate_edge_case_texts(
        [piece.replace("▁", " ") for piece in vocabulary.ranks]
    )
    counts = collect_in_doc_order(
        count_tokens(make_documents_df(spark, texts), vocabulary), "n_tokens"
    )
    assert counts == [len(vocabulary.model.encode(text or "")) for text in texts]
