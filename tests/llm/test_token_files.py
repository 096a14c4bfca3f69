"""Tests for patched frame-of-reference (PFOR) block encoding and the token files built on it."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.patched_blocks import (
    BLOCK_SIZE,
    HEADER_DTYPE,
    pack_blocks,
    unpack_blocks,
)
from shelfcast.llm.queries import table, token_file_contents
from shelfcast.llm.token_files import (
    TokenFile,
    TokenFormat,
    read_token_files,
    read_token_manifest,
    write_token_files,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_packing_round_trips_all_bit_widths(percentile):
    rng = np.random.default_rng(0)
    for bit_width in range(33):
        values = rng.integers(
            1 << bit_width, size=rng.choice([0, 1, BLOCK_SIZE, 1000]), dtype=np.uint32
        )
        values[3::97] = rng.choice([0, 70_000, 2**32 - 1])
        data, offsets = pack_blocks(values, percentile)
        assert np.array_equal(unpack_blocks(data, offsets[:-1])[: len(values)], values)


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = 1000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 4
    values[9] = 1000 + (300 << 2) + 1
    data, _ = pack_blocks(values, 90)
    assert data[: HEADER_DTYPE.itemsize].view(HEADER_DTYPE).item() == (1000, 2, 1, 2)
    assert bytes(data[HEADER_DTYPE.itemsize :]) == bytes([0b11100100]) * 64 + bytes(
        [9]
    ) + (300).to_bytes(2, "little")


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, vocabulary, library, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    long_text = generate_text(200, 1) * 1_000
    rows = [
        (-4, "x <|endoftext|>"),
        (0, None),
        (1, ""),
        (2, long_text),
        (3, "a"),
        (3, "a"),
        (3, "b"),
    ]
    rows += [*((n, generate_text(30, n)) for n in range(10, 40)), (None, "last")]
    output_dir = str(tmp_path / "token files")
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_files(
        docs_df, output_dir, vocabulary, TokenFormat(end_id=7, file_tokens=1_000)
    )
    (tmp_path / "token files" / "part-000000-of-a-lost-attempt.pfor").write_bytes(
        b"PFORIDS1 cut short"
    )

    token_stream, expected = [], []
    for doc_id, text in rows:
        token_ids = [*library.encode(text or "", add_special_tokens=False).ids, 7]
        expected.append((doc_id, len(token_stream), len(token_ids), token_ids))
        token_stream += token_ids
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )
    manifest = read_token_manifest(spark, output_dir).orderBy("n_tokens").collect()
    assert len(manifest) > 4
    largest_file = TokenFile(pa.OSFile(f"{output_dir}/{manifest[-1].file}"))
    assert (
        largest_file.ids(1_000, 1_300).tolist()
        == token_stream[manifest[-1].start :][1_000:1_300]
    )


def test_empty_table_round_trips_and_truncated_file_raises(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(b"PFORIDS1" + bytes(100)))


def test_sample_token_files_match_reference_tokenizer(spark, sample_dir, library):
    start, expected = 0, {}
    for doc_id, text in sorted(
        collect_by_id(table(spark, sample_dir, "documents"), "text").items()
    ):
        token_ids = np.array(
            [*library.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected[doc_id] = (start, len(token_ids), crc32(token_ids.tobytes()))
        start += len(token_ids)
    assert (
        collect_by_id(
            token_file_contents(spark, sample_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
