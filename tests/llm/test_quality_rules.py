import random
import re
from collections import Counter

import pytest

from evenkeel.llm import queries
from evenkeel.llm.quality_rules import Rule, assess, filter_passing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_column_by_key,
)
from tests.support import bag, get_executed_plan, run_duckdb_query

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    counts = (
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return len(words), *counts, len(repeated_positions), failed


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "é*\r\n", "\n "]
    repetitive = [
        "".join(rng.choices(fragments, k=rng.randint(5, 90))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive,
        "a " * 8,
        "a " * 9,
        prose(0, 60_000) * 2,
        "x\n" * 100_000,
    ]
    actual = collect_sorted_by_id(
        assess(documents(spark, texts)).select(*BASE_METRIC_COLUMNS, "doc_id")
    )
    assert [row[:-1] for row in actual] == [
        reference_metrics(text or "") for text in texts
    ]


def test_each_rule_rejects_violating_text(spark):
    words = prose(1, 100).split()
    # Synthetic texts, each corrupted to fail exactly one rule.
    failing_texts = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words[:84] + words[:16]),
        "word_length": " ".join(word * 4 if len(word) > 3 else word for word in words),
        "symbols": "#" * 11 + " ".join(words),
        "stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": " ".join(words) + "\nagain" * 4,
        "bullet_lines": "\n• ".join(["", *words]),
        "ellipsis_lines": " ... \r\n".join(words),
    }
    boundary_cases = [words[:20], words[:85] + words[:15], ["#" * 10, *words[1:]]]
    docs = documents(spark, [*failing_texts.values(), *map(" ".join, boundary_cases)])
    rows = collect_sorted_by_id(assess(docs))
    assert [row.failed_rules for row in rows] == [[name] for name in failing_texts] + [
        []
    ] * 3
    assert [row.kept for row in rows] == [False] * len(failing_texts) + [True] * 3
    assert (
        collect_sorted_by_id(filter_passing(docs))
        == collect_sorted_by_id(docs)[len(failing_texts) :]
    )


def test_ratio_rules_skip_docs_with_too_few_words_or_lines(spark):
    content_words = [word for word in prose(1, 100).split() if len(word) > 3]
    docs = documents(spark, ["• " + " ".join(content_words[:48]) + "..."])
    assert assess(docs).first().failed_rules == []


def test_base_rules_still_apply_with_custom_rules(spark):
    docs = documents(spark, [prose(0, num_words) for num_words in (10, 30, 50)])
    passing_docs = filter_passing(
        docs, [Rule("too_long", "n_words", most=40)], stop_words=[]
    )
    assert [row.doc_id for row in passing_docs.collect()] == [1]
    with pytest.raises(ValueError, match="n_vowels"):
        Rule("vowels", "n_vowels", least=1)


def test_quality_report_matches_reference_sql_and_labels(spark, given_dir):
    report = queries.quality_report(spark, given_dir)
    labels = read_column_by_key(given_dir, "labels", "quality")
    columns, expected = run_duckdb_query(given_dir, queries.BASE_MEASURES_SQL)
    assert (
        report.columns[: len(columns)] == columns
        and bag(report.select(*columns)) == expected
    )
    eval_rows = [
        row for row in report.collect() if row.doc_id in labels and not row.base_failed
    ]
    assert (
        sum(row.kept != labels[row.doc_id] for row in eval_rows) <= len(eval_rows) / 100
    )
    assert not re.search("Python|Arrow|Exchange|Generate", get_executed_plan(report))
