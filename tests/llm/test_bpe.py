"""Test BPE encoding against tiktoken, and decoding with round trips."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest
import tiktoken

from assayer.llm import bpe, queries
from assayer.llm.utf8 import Utf8StreamDecoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    make_corpus,
    in_order,
    sha256,
    stored,
    with_conflicting_columns,
)

ranks = cache(queries.vocabulary)


def make_reference_encoder(vocabulary: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("capacity", [2000, 400_000])
def test_encoding_matches_tiktoken_on_random_texts(capacity):
    rng = random.Random(1)
    encoder = bpe.Encoder(ranks(), capacity=capacity)
    reference_encode = make_reference_encoder(ranks())
    fragments = [
        *"aeinrst \n\t\r='0é中🙂\x1c\x85\xa0\u2028",
        "'s",
        "'LL",
        "tion",
        "  ",
        "<|endoftext|>",
        "-" * 70,
        "ÃÂ" * 9,
    ]
    for batch_size in (0, 1, 1, 5, 1500):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40)))
            for _ in range(batch_size)
        ]
        assert encoder.encode(texts).to_pylist() == list(map(reference_encode, texts))


def test_pretokenization_matches_tiktoken_across_unicode():
    # A symbol is grouped with the apostrophe, while a letter or number leaves the "'s" suffix intact.
    texts = [
        f"{chr(code_point)}'s"
        for code_point in [
            *range(0xD800),
            *range(0xE000, 0x20000),
            *range(0x20000, 0x110000, 97),
        ]
    ]
    assert bpe.Encoder(ranks()).encode(texts).to_pylist() == list(
        map(make_reference_encoder(ranks()), texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(25)
    )
    vocabulary = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    encoder = bpe.Encoder(vocabulary)
    reference_encode = make_reference_encoder(vocabulary)
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(400)]
    assert encoder.encode(texts).to_pylist() == list(map(reference_encode, texts))


@pytest.mark.parametrize("piece", [b"a" * 9000, b"=" * 9000, b"thetion" * 900])
def test_lookahead_is_bounded_for_long_pieces(piece):
    encoder = bpe.Encoder(ranks())
    state = b""
    max_token_length = max(map(len, ranks()))
    for byte in piece:
        _, state = encoder.step(state, byte)
        assert len(state) <= 2 * max_token_length


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.Encoder({b"a": 0})


def test_stream_decoder_emits_character_on_its_last_byte():
    token_batches = [[ranks()[bytes([byte])]] for byte in "a🙂é".encode()]
    assert list(bpe.Decoder(ranks()).stream(token_batches)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
        "",
    ]


def test_invalid_utf8_decoding_is_independent_of_chunk_boundaries():
    # Synthetic byte strings, most of them invalid UTF-8.
    rng = random.Random(2)
    alphabet = b"a\x80\x90\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff"
    for _ in range(5000):
        chunks = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(4)]
        decoder = Utf8StreamDecoder()
        assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
            chunks
        ).decode(errors="replace")


def test_edge_case_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "🙂中 " * 200_000]
    reference_encode = make_reference_encoder(ranks())
    rows = in_order(
        bpe.decode(
            bpe.encode(with_conflicting_columns(make_corpus(spark, texts)), ranks()),
            ranks(),
            stride=1001,
        )
    )
    assert [(row.token_ids, row.decoded) for row in rows] == [
        (reference_encode(text or ""), text or "") for text in texts
    ]
    assert conflicting_columns_preserved(rows)


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    tokens_df = spark.sql(
        "VALUES (0, array(64, -5, NULL, 99999)), (1, NULL), (2, array()) AS t(id, token_ids)"
    )
    assert [row.decoded for row in in_order(bpe.decode(tokens_df, ranks()))] == [
        "a\ufffd\ufffd\ufffd",
        "",
        "",
    ]


def test_token_digests_match_tiktoken(spark, medium_dir):
    reference_encode = make_reference_encoder(ranks())
    expected = [
        (
            doc["doc_id"],
            len(ids := reference_encode(doc["text"])),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(doc["text"]),
        )
        for doc in stored(medium_dir, "documents")
    ]
    assert in_order(queries.token_digests(spark, medium_dir)) == sorted(expected)
