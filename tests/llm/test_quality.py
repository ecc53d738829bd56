"""Tests for the quality rules, checked against reference counts computed in plain Python."""

from collections import Counter
from random import Random

from ovenroute.llm import quality
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference(spark):
    rng = Random(1)
    random_texts = ["".join(rng.choices("aab#😀  \n\r ", k=n)) for n in range(200)]
    rows = [*enumerate([*random_texts, "ha " * 50_000]), *make_edge_case_rows()]
    counts_df = quality.evaluate_quality(make_documents_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert Counter(counts_df.collect()) == Counter(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_only_violating_documents(spark):
    rng = Random(2)
    lines = [f"the {generate_text(rng, 9)}" for _ in range(8)]
    cases = {
        "": "\n".join(lines[:5]),
        "word_count": generate_text(rng, 49),
        "repeated_words": " ".join(lines[:3] * 2),
        "word_length": " ".join(f"of {'x' * 30}{n}" for n in range(30)),
        "symbols": " ## ".join(lines),
        "stop_words": " ".join(f"word{n}" for n in range(60)),
        "duplicate_lines": "\n".join([generate_text(rng, 200)] + lines[:1] * 4),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
        "short_lines": " ".join(lines).replace(" ", "\n"),
    }
    df = make_documents_df(spark, list(enumerate(cases.values())))
    result = quality.evaluate_quality(df).orderBy("doc_id").collect()
    assert [",".join(row.failed_rules) for row in result] == list(cases)
    assert quality.filter_by_quality(df).collect() == df.filter("doc_id = 0").collect()
    custom_rules = [quality.Rule("it's long", "n_words", most=49)]
    assert [
        row.doc_id for row in quality.filter_by_quality(df, custom_rules).collect()
    ] == [1]


def test_rules_run_without_python_udfs_or_shuffle(spark):
    result_df = quality.evaluate_quality(make_documents_df(spark, [(1, "a")]))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator for operator in ("Exchange", "Python", "InArrow") if operator in plan
    ]
