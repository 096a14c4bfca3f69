"""End-to-end pipeline tests on a synthetic corpus with injected test cases. The email address is also synthetic."""

from __future__ import annotations

from hashlib import sha256

import corpus_pipeline
from shelfcast.scratch import stage
from shelfcast.session import create_summary_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def store(spark, output_dir, docs_df, benchmark_texts):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    create_summary_df(
        spark, enumerate(benchmark_texts), "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(25, "item")
    clean_rows = [
        (n, generate_text(150, n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    injected_rows = [
        (100, None, None),
        (101, "12 34", "aa"),
        (102, generate_text(100, 1, "cc"), None),
        (110, clean_rows[0][1], "aa"),
        (111, clean_rows[1][1] + " berg", "bb"),
        (120, f"{generate_text(80, 120)} {benchmark_text}", "aa"),
        (130, f"{generate_text(80, 130)} kim@example.org", "aa"),
        (None, generate_text(20_000, 140), None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, clean_rows[2], *injected_rows])
    )
    store(spark, tmp_path, docs_df, [benchmark_text])
    expected = {doc_id: text for doc_id, text, _ in clean_rows + injected_rows}
    removed_ids_by_stage = {
        "language_id": {100, 101, 102},
        "near_dedup": {110, 111},
        "decontamination": {120},
        "pii": set(),
    }
    expected_dtypes = docs_df.dtypes
    for stage_name, run_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(run_stage(spark, docs_df, str(tmp_path)))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids_by_stage[stage_name]
        }
        if stage_name == "pii":
            expected[130] = f"{generate_text(80, 130)} [EMAIL]"
        assert (
            docs_df.dtypes == expected_dtypes
            and collect_by_id(docs_df, "text") == expected
        )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert encoded_df.count() == len(expected)
    assert collect_by_id(encoded_df, "decoded_sha256") == {
        n: sha256(text.encode()).hexdigest() for n, text in expected.items()
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    store(spark, tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
