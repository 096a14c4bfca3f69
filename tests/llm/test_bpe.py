"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import json
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import bpe, byte_level
from shelfcast.llm.byte_level import BYTE_TO_UNICODE, Vocabulary
from shelfcast.llm.queries import encoded_documents, table
from shelfcast.session import create_summary_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'sStx7².é字😀࢏\x00",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
    "aaaa",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)


@pytest.fixture(scope="module", params=[bpe.prefix_encoder, byte_level.library_encoder])
def encoder(request, vocabulary):
    return request.param(vocabulary)


def encode_all(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, max_size=5))
def test_encode_matches_reference_for_arbitrary_text(encoder, library, texts):
    assert encode_all(encoder, texts) == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encode_handles_rare_characters_long_words_and_full_cache(
    encoder, library, monkeypatch
):
    monkeypatch.setattr(byte_level, "MAX_CACHE_BYTES", 0)
    rare_text = "".join(
        f"a{chr(code)}'s {chr(code)}1"
        for code in range(0, 0x32000, 23)
        if not 0xD800 <= code < 0xE000
    )
    for texts in (
        [rare_text],
        ["a" * 50_001, "=" * 9_999, " " * 777],
        ["<|endof", "text|>"],
    ):
        assert encode_all(encoder, texts) == [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize("seed", range(20))
def test_encode_handles_random_merges_with_unreachable_tokens(vocabulary, seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    for _ in range(30):
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append([left, right])
    spec = {**json.loads(vocabulary.source), "added_tokens": []}
    spec["model"] |= {
        "vocab": {token: i for i, token in enumerate([*BYTE_TO_UNICODE, *tokens[2:]])},
        "merges": merges,
    }
    prefix_encoder = bpe.PrefixEncoder(Vocabulary(json.dumps(spec), {}))
    reference = Tokenizer.from_str(json.dumps(spec))
    for word in map("".join, product("ab", repeat=9)):
        assert prefix_encoder.encode_word(word) == reference.encode(word).ids


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, packed):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(50_000, 1, "bb")),
        *[(4, "a <|endoftext|>")] * 2,
        (None, "é"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    decoded_df = bpe.decode(
        bpe.encode(docs_df.withColumn("token_ids", docs_df.source), vocabulary, packed),
        vocabulary,
    )
    assert [(row.doc_id, row.decoded) for row in decoded_df.collect()] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert bpe.encode(docs_df.limit(0), vocabulary, packed).isEmpty()


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_by_id(
        bpe.encode(docs_df, vocabulary, read_back=True), "decoded"
    ) == {1: "a\ufffdb"}


def test_decode_matches_reference_for_invalid_token_sequences(
    spark, vocabulary, library
):
    rng = Random(0)
    sequences = [
        [rng.choice([*range(94, 256), 50_256, 60_000]) for _ in range(8)]
        for _ in range(300)
    ]
    tokens_df = create_summary_df(
        spark,
        enumerate([*sequences, None, [None, 64, -3]]),
        "doc_id long, token_ids array<int>",
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "a",
    ]
    assert collect_by_id(bpe.decode(tokens_df, vocabulary), "decoded") == dict(
        enumerate(expected)
    )


def test_rejects_unsupported_tokenizer(vocabulary, tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(
            {**json.loads(vocabulary.source), "normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(path))


def test_encode_matches_reference_on_sample_data(spark, sample_dir, library):
    expected = {}
    for doc_id, text in collect_by_id(
        table(spark, sample_dir, "documents"), "text"
    ).items():
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        expected[doc_id] = (
            len(ids),
            sha256(ids.tobytes()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
    assert (
        collect_by_id(
            encoded_documents(spark, sample_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
