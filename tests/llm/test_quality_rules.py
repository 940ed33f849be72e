import random
from collections import Counter

import numpy as np
import pytest

from tablesieve.llm.quality_rules import (
    QUALITY_METRICS,
    BetaPrior,
    drop_low_quality,
    evaluate_documents,
)
from tablesieve.sources.readers import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, prose, table, split_words


def measure(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "#\t", " \n", "😀\r\n"]
    rows = [
        (i, "".join(rng.choices(fragments, [9, 9, 2, 1, 1, 1], k=i)))
        for i in range(150)
    ] + EDGE_CASE_ROWS
    actual = (
        evaluate_documents(table(spark, rows))
        .select("doc_id", *QUALITY_METRICS, "base_failed", "kept")
        .collect()
    )
    assert sort_rows(row[:-1] for row in actual) == sort_rows(
        (row[0], *measure(row[1])) for row in rows
    )
    assert not any(row.base_failed and row.kept for row in actual)


def test_blocks_large_spam_host_but_not_host_with_few_samples(spark, join_strategy):
    host_counts = {f"site{i}": (60, i) for i in range(14)} | {
        "spam": (60, 48),
        "unlucky": (3, 2),
        None: (20, 18),
    }
    texts = [
        (prose(f"{host}{i}", 5 if i < n_failed else 30), host)
        for host, (n_docs, n_failed) in host_counts.items()
        for i in range(n_docs)
    ]
    actual = evaluate_documents(
        table(spark, [(i, text, "en", host) for i, (text, host) in enumerate(texts)])
    ).collect()
    kept_counts = Counter(row.host for row in actual if row.kept)
    assert kept_counts == {
        host: n_docs - n_failed
        for host, (n_docs, n_failed) in host_counts.items()
        if host != "spam"
    }
    rates = {row.host: row.host_rate for row in actual}
    assert (
        0 < rates["site0"] < rates["unlucky"] < 0.5 < rates["spam"] < 0.8
        and rates[None] is None
    )


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    failures = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    hosts_df = create_local_dataframe(
        spark,
        list(zip(doc_counts.tolist(), failures.tolist(), strict=True)),
        "n_docs int, n_failed int",
    )
    prior = BetaPrior.fit(hosts_df)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.1)


def test_reports_name_of_failed_rule(spark):
    text_by_rule = {
        None: prose(0, 20),
        "too_short": prose(1, 19),
        "repeated_words": f"{prose(2, 8)} {prose(3, 37)} {prose(2, 8)}",
        "symbols": prose(4, 30).replace(" ", " | "),
        "repeated_lines": "".join(
            f"{prose(i, 9)}\nhome\nhome\nhome\n" for i in range(3)
        ),
        "word_length": prose(5, 30).replace(" ", "x" * 20 + " "),
    }
    actual = (
        evaluate_documents(table(spark, list(enumerate(text_by_rule.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rule for row in actual] == list(text_by_rule)


def test_filter_preserves_columns_and_values(spark):
    docs_df = table(spark, EDGE_CASE_ROWS)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.collect()) == sort_rows(
        row for row in docs_df.collect() if not measure(row.text)[-1]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(table(spark, [])).collect() == []
