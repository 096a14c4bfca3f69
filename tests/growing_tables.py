"""Simulate incremental file arrival for the streaming sources in a copy of the retail dataset."""

from __future__ import annotations

import shutil
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow.parquet as pq

STREAMED_TABLES = (
    "daily_sales.parquet",
    "landing_lines.parquet",
    "model_scores.parquet",
)


def copy_tables_incrementally(
    source_dir: str, target_dir: Path, file_counts: Sequence[int]
) -> Iterator[str]:
    """Yield ``target_dir`` as the streamed tables reach each cumulative file count. The last step has all rows."""
    shutil.copytree(
        source_dir, target_dir, ignore=shutil.ignore_patterns(*STREAMED_TABLES)
    )
    for previous_count, count in zip([0, *file_counts], file_counts):
        for name in STREAMED_TABLES:
            table = pq.read_table(Path(source_dir, name))
            (target_dir / name).mkdir(exist_ok=True)
            for file_index in range(previous_count, count):
                pq.write_table(
                    table[file_index :: file_counts[-1]],
                    target_dir / name / f"{file_index}.parquet",
                )
        yield str(target_dir)
