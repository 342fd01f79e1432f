"""Test the quality rules against a pure-Python reference, hand-written lines and labelled documents."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from tapeline.llm import jobs
from tapeline.llm.quality import assess, detect_line_issue
from tests.llm.made_up import to_multiset, create_documents_df, generate_text

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic web page lines, each mapped to its expected issue.
LINE_CASES = {
    "A plain sentence.": None,
    'She asked, "Why not?" ': None,
    "It costs $5 & up.": None,
    "These are needed:": None,
    "これは文です。": None,
    "A long and finished sentence, and then an address. 10.0.0.1": None,
    "Home.": None,
    " \t": None,
    "A heading without an end": "punctuation",
    "Fine. But then it runs on and on and on and on": "punctuation",
    "BUY!! NOW!! CHEAP!! PILLS!!": "punctuation",
    "win*** big### now$$$ today.": "punctuation",
    "Home | Shop | About us | Contact.": "navigation",
    "Start » Books » Poetry": "navigation",
    "  Read more >": "navigation",
    "© 2031 Example Ltd.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "The court read the firm's privacy policy closely, " * 5 + "and it ruled.": None,
}


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("corpus", ["odd", "sample", "empty"])
def test_metrics_match_reference(spark, corpora, corpus):
    result_df = assess(create_documents_df(spark, corpora[corpus])).select(
        "doc_id", *METRIC_COLUMNS, expr("kept AND base_failed"), "row"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *reference_metrics(text), False, "theirs")
        for doc_id, text in corpora[corpus]
    )


def test_detects_line_issues(spark):
    lines_df = spark.createDataFrame(zip(LINE_CASES), "line string")
    assert (
        dict(lines_df.select("line", detect_line_issue(col("line"))).collect())
        == LINE_CASES
    )


def test_rejects_document_when_cleaning_removes_over_half_its_characters(spark):
    clean_text = f"{generate_text(1, 40)}\n\n{generate_text(2, 40)}"
    rows = [
        (extra_chars, f"{'x' * (len(clean_text) - 1 + extra_chars)}\n{clean_text}")
        for extra_chars in (0, 1)
    ]
    result_df = assess(create_documents_df(spark, rows)).select(
        "doc_id", "clean_text", "n_punctuation_lines", "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, clean_text, 1, True), (1, clean_text, 1, False)]
    )


def test_filter_on_long_text_computes_metrics_once(spark):
    filtered_df = (
        assess(
            create_documents_df(
                spark, [(1, generate_text(1, 300_000, vocabulary=10**7))]
            )
        )
        .where("kept")
        .select("n_words")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("flatten(") == 1 and not re.search("Python|Arrow|Pandas", plan)
    assert to_multiset(filtered_df) == to_multiset([(300_000,)])


def test_quality_job_agrees_with_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = [
        row
        for row in jobs.assess_quality(spark, sample_dir).collect()
        if row.doc_id in labels
    ]
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in rows if not row.base_failed
    )
    assert (
        confusion_matrix[1, True] + confusion_matrix[0, False]
        > 0.95 * confusion_matrix.total()
        and confusion_matrix[0, False] > 0
    )
