"""Shared components of the byte-level BPE encoders: vocabulary, pre-tokenization and token ID cache."""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer, pre_tokenizers

from shelfcast.llm.batches import sizes_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 80 << 20
CACHE_ENTRY_BYTES = 120

# Pre-tokenization pattern for byte-level BPE. Tokens never cross these word boundaries.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Vocabulary files map visible bytes to themselves and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
# Possible lead bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

_ALPHANUMERIC_MASK = bytes(bytes([byte]).isalnum() for byte in range(256))
_NON_WHITESPACE_MASK = bytes(byte not in WHITESPACE_LEAD_BYTES for byte in range(256))


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a byte-level BPE file in ``tokenizers`` format, shipped to executors in the task closure."""

    source: str
    special: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

        Truncation and padding settings are ignored. Raises ``ValueError`` if the file configures any
        other normalization or splitting beyond plain byte-level BPE.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
            encoding="utf-8",
        ) as file:
            source = file.read()
        config = json.loads(source)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        return cls(
            source, {token["content"].encode(): token["id"] for token in added_tokens}
        )


class TextEncoder:
    """Batch encoder built on ``encode_word``, which encodes one word in its ``BYTE_TO_UNICODE`` form.

    Most words in a corpus repeat, so texts are first split at guaranteed word boundaries using
    vectorized operations, and ``encode_word`` is only called on cache misses.
    """

    def __init__(
        self, vocabulary: Vocabulary, encode_word: Callable[[str], list[int]]
    ) -> None:
        self.encode_word = encode_word
        self.special = vocabulary.special
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self.word_pattern = regex.compile(WORD_PATTERN)
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.cache: dict[bytes, bytes] = {}
        self.cache_bytes = 0

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return their concatenated token IDs and per-text offsets."""
        joined = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        if not joined:
            return np.zeros(0, ID_TYPE), text_offsets
        split_offsets = self._cuts(joined, text_offsets)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(joined)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        ).dictionary_encode()
        # Evict the newest entries first, since frequent words tend to be cached early.
        if self.cache_bytes > MAX_CACHE_BYTES:
            while self.cache_bytes > MAX_CACHE_BYTES * 3 // 4:
                self.cache_bytes -= (
                    sum(map(len, self.cache.popitem())) + CACHE_ENTRY_BYTES
                )
        cache_get = self.cache.get
        encode_piece = self._encode_piece
        encoded = [
            cache_get(piece) or encode_piece(piece)
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        _, offsets_buffer, data = (
            pa.array(encoded, pa.large_binary()).take(pieces.indices).buffers()
        )
        id_offsets = (
            np.frombuffer(offsets_buffer, np.int64)[
                np.searchsorted(split_offsets, text_offsets)
            ]
            // ID_TYPE.itemsize
        )
        return (
            np.frombuffer(data, np.uint32, id_offsets[-1]).astype(ID_TYPE, copy=False),
            id_offsets,
        )

    def _cuts(self, joined: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: before a word's leading space, after ASCII words, and around texts and special tokens."""
        data = np.frombuffer(joined, np.uint8)
        is_alphanumeric = np.frombuffer(joined.translate(_ALPHANUMERIC_MASK), bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & np.frombuffer(
            joined.translate(_NON_WHITESPACE_MASK), bool
        )[1:]
        is_boundary[1:-1] |= (
            is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
        )
        is_boundary[text_offsets] = True
        for start, end in zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist()):
            for match in self.special_pattern.finditer(joined, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[list(match.span())] = True
        return np.flatnonzero(is_boundary)

    def _encode_piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        if piece in self.special:
            token_ids = [self.special[piece]]
        elif text.removeprefix(" ").isalpha():
            token_ids = self.encode_word(
                charmap_decode(piece, None, BYTE_TO_UNICODE)[0]
            )
        else:
            return self._remember(
                piece, b"".join(map(self._encode_inner_word, self._words(text)))
            )
        return self._remember(piece, array("I", token_ids).tobytes())

    def _encode_inner_word(self, word: bytes) -> bytes:
        if cached := self.cache.get(word):
            return cached
        return self._remember(
            word,
            array(
                "I", self.encode_word(charmap_decode(word, None, BYTE_TO_UNICODE)[0])
            ).tobytes(),
        )

    def _remember(self, piece: bytes, encoded: bytes) -> bytes:
        if piece not in self.cache:
            self.cache[piece] = encoded
            self.cache_bytes += len(piece) + len(encoded) + CACHE_ENTRY_BYTES
        return encoded

    def _words(self, text: str) -> list[bytes]:
        if text.replace("\n", "").isprintable():
            return [word.encode() for word in self.word_pattern.findall(text)]
        # Regex engines disagree on recently added Unicode characters, which Python treats as non-printable.
        return [
            text[start:end].encode()
            for _, (start, end) in self.splitter.pre_tokenize_str(text)
        ]


def library_encoder(vocabulary: Vocabulary) -> TextEncoder:
    """Create an encoder that delegates word encoding to the ``tokenizers`` library."""
    model = Tokenizer.from_str(vocabulary.source).model
    return TextEncoder(
        vocabulary, lambda word: [token.id for token in model.tokenize(word)]
    )


def token_ids_type(packed: bool) -> str:
    """Return the Spark type of a token ID column: binary (little-endian uint32) if packed, otherwise an array."""
    return "binary" if packed else "array<int>"


def build_token_ids_array(
    token_ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    """Build an Arrow array with one ``token_ids_type(packed)`` value per pair of consecutive ``offsets``."""
    if not packed:
        return pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32))
    buffers = [None, pa.py_buffer(offsets * ID_TYPE.itemsize), pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
