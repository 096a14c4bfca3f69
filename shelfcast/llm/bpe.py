"""Exact byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

A token sequence is a valid BPE encoding if and only if every pair of adjacent tokens is one.
Each prefix of a word therefore has a unique last token: the only token ending at that position that is
compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds the tokens ending
at each position, so encoding takes time linear in the word length.
"""

from __future__ import annotations

import json

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    BatchFunction,
    with_computed_columns,
    sizes_to_offsets,
    cache_per_worker,
)
from shelfcast.llm.byte_level import (
    ID_TYPE,
    BYTE_TO_UNICODE,
    TextEncoder,
    Vocabulary,
    build_token_ids_array,
    token_ids_type,
)
from shelfcast.llm.frames import text_bytes

MAX_CACHED_PAIRS = 500_000


class PrefixEncoder:
    """Encodes single words. Each token must come from one merge of earlier tokens, as in trained vocabularies."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        model = json.loads(vocabulary.source)["model"]
        ids = model["vocab"]
        self.size = max(ids.values()) + 1
        self.rank = [-1] * self.size
        self.length = [1] * self.size
        self.parts: list[tuple[int, int] | None] = [None] * self.size
        self.merge_rank: dict[int, int] = {}
        self.verdicts: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for symbol in BYTE_TO_UNICODE:
            self.automaton.add_word(symbol, ids[symbol])
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token = ids[left + right]
            if self.parts[token] or any(
                len(part) > 1 and not self.parts[ids[part]] for part in (left, right)
            ):
                raise ValueError(
                    f"token {left + right!r} does not come from one merge of earlier tokens"
                )
            # Skip unreachable tokens: if a token's own bytes do not encode to it, it never appears in an encoding.
            if (
                left in self.automaton
                and right in self.automaton
                and self.compatible(ids[left], ids[right])
            ):
                self.automaton.add_word(left + right, token)
            self.rank[token], self.length[token], self.parts[token] = (
                rank,
                len(left + right),
                (ids[left], ids[right]),
            )
            self.merge_rank[ids[left] * self.size + ids[right]] = rank
        self.automaton.make_automaton()

    def compatible(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenated bytes of two tokens as the same two tokens.

        Merges are undone in reverse order. The check fails if the two tokens at the boundary would
        ever have merged before the merge just undone. Rank ties go to the leftmost merge.
        """
        rank_limit = self.size
        while self.merge_rank.get(left * self.size + right, rank_limit) >= rank_limit:
            if self.rank[left] > self.rank[right]:
                rank_limit = self.rank[left]
                left = self.parts[left][1]
            elif self.rank[right] >= 0:
                rank_limit = self.rank[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False

    def encode_word(self, word: str) -> list[int]:
        """Return the token ids of a word already mapped to the vocabulary's byte-level alphabet."""
        if len(self.verdicts) > MAX_CACHED_PAIRS:
            self.verdicts.clear()
        token_lengths = self.length
        pair_cache = self.verdicts
        vocab_size = self.size
        last_token = [-1] * len(word)
        for end, token in self.automaton.iter(word):
            if last_token[end] >= 0:
                continue
            prev_end = end - token_lengths[token]
            if prev_end >= 0:
                pair_key = last_token[prev_end] * vocab_size + token
                is_compatible = pair_cache.get(pair_key)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self.compatible(
                        last_token[prev_end], token
                    )
                if not is_compatible:
                    continue
            last_token[end] = token
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_token[end])
            end -= token_lengths[last_token[end]]
        return ids[::-1]


class Decoder:
    """Decodes token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        unicode_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(BYTE_TO_UNICODE)
        }
        tokens = {token: content for content, token in vocabulary.special.items()}
        for token_text, token in json.loads(vocabulary.source)["model"][
            "vocab"
        ].items():
            if token not in tokens:
                tokens[token] = token_text.translate(unicode_to_byte).encode("latin-1")
        self.unknown = max(tokens) + 1
        self.tokens = pa.array(
            [tokens.get(token, b"") for token in range(self.unknown + 1)],
            pa.large_binary(),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the unsigned ``ids`` into one string per pair of consecutive ``offsets``."""
        _, offset_buffer, data_buffer = self.tokens.take(
            np.minimum(ids, self.unknown)
        ).buffers()
        byte_offsets = np.frombuffer(offset_buffer, np.int64)[offsets].tolist()
        data = memoryview(data_buffer)
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]


def prefix_encoder(vocabulary: Vocabulary) -> TextEncoder:
    """Build a text encoder that uses ``PrefixEncoder`` for each word."""
    return TextEncoder(vocabulary, PrefixEncoder(vocabulary).encode_word)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    read_back: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text``, adding ``token_ids`` and ``n_tokens``. Null text produces no tokens.

    Special tokens are not added, but any that appear literally in the text map to their ids. ``packed``
    returns the ids as little-endian 32-bit integers instead of an array. ``read_back`` also adds
    ``decoded``, as ``decode`` would, in the same pass. Input columns with these names are replaced, and
    others pass through. Duplicate rows are each encoded, and empty input produces empty output.
    """

    def init_encoder() -> BatchFunction:
        encoder = prefix_encoder(vocabulary)
        decoder = Decoder(vocabulary) if read_back else None

        def encode_chunk(chunk: pa.Array) -> list:
            ids, offsets = encoder.encode(chunk.to_pylist())
            results = [build_token_ids_array(ids, offsets, packed), np.diff(offsets)]
            return [*results, decoder.decode(ids, offsets)] if decoder else results

        return encode_chunk

    schema_ddl = f"token_ids {token_ids_type(packed)}, n_tokens long" + (
        ", decoded string" if read_back else ""
    )
    return with_computed_columns(
        docs,
        text_bytes(),
        schema_ddl,
        cache_per_worker(docs.sparkSession, init_encoder),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` by decoding packed or array ``token_ids``, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    packed = dict(df.dtypes)["token_ids"] == "binary"

    def init_decoder() -> BatchFunction:
        decoder = Decoder(vocabulary)

        def decode_chunk(chunk: pa.Array) -> list:
            if packed:
                ids = np.frombuffer(b"".join(chunk.drop_null().to_pylist()), ID_TYPE)
                counts = (
                    pc.binary_length(chunk).fill_null(0).to_numpy() // ID_TYPE.itemsize
                )
            else:
                ids = chunk.flatten().fill_null(-1).to_numpy().astype(ID_TYPE)
                counts = pc.list_value_length(chunk).fill_null(0).to_numpy()
            return [decoder.decode(ids, sizes_to_offsets(counts))]

        return decode_chunk

    return with_computed_columns(df, F.col("token_ids"), "decoded string", init_decoder)
