"""Helpers for building small test corpora. All text and languages are synthetic."""

from __future__ import annotations

from random import Random

from shelfcast.session import create_summary_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi tu ne sa ri po va he".split(),
    "bb": "schü berg ung keit zwi rö äch dorf tz qua".split(),
    "cc": "жа ло ми ру ще да ны ко ве ст".split(),
}
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "draw",
    "group",
    "count",
    "seed",
    "words",
    "file",
    "_spare0_",
    "_metadata",
    "a.b c",
)


def words(num_words, seed, lang="aa"):
    rng = Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words, seed, lang="aa"):
    return " ".join(words(num_words, seed, lang))


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    records = [
        (doc_id, text, (*rest, None)[0], "web", None if text is None else len(text))
        for doc_id, text, *rest in rows
    ]
    return create_summary_df(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: df[df.columns[0]]
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def collect_by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
