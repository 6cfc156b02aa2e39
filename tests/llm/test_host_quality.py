"""Tests for document quality metrics and host-level filtering."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from feedhouse.llm import queries
from feedhouse.llm.host_quality import (
    QUALITY_METRICS,
    fit_beta_prior,
    extract_host,
    judge_quality,
)
from tests.comparison import collect_row_counts
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    sliding_windows,
    split_words,
)
from tests.samples import make_dataframe


def measured_by_hand(text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        num_duplicate_lines,
        len(repeated_positions),
        len(lines),
    )


def test_quality_metrics_match_reference_implementation(spark):
    generator = TextGenerator()
    random_texts = [
        "".join(generator.random.choices("ab#é \n\r", k=size))
        for size in range(0, 400, 7)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "x y",
        "z x y z",
        generator.words(200_000),
    ]
    result_df = judge_quality(documents(spark, texts))
    assert collect_by_id(result_df, *QUALITY_METRICS) == list(
        map(measured_by_hand, texts)
    )


def test_quality_rules_at_thresholds(spark):
    generator = TextGenerator()
    repeated_passage = generator.words(15)
    cases = {
        generator.words(50): [],
        generator.words(49): ["too_short"],
        f"{repeated_passage} {generator.words(30)} {repeated_passage}": [],
        f"{repeated_passage} {generator.words(29)} {repeated_passage}": [
            "repeated_words"
        ],
        generator.words(100) + "#" * 30: [],
        generator.words(100) + "#" * 31: ["symbols"],
        generator.words(100) + "\nmenu" * 3: [],
        generator.words(100) + "\nmenu" * 4: ["repeated_lines"],
        generator.words(60) + "x" * 1200: ["word_length"],
    }
    result_df = judge_quality(documents(spark, list(cases)))
    assert collect_by_id(result_df, "failed_rules") == list(cases.values())


def test_drops_passing_documents_from_large_but_not_small_low_quality_hosts(
    spark, any_size
):
    passing_text = TextGenerator().words(60)
    host_counts = {f"fine{i}": (20 - i % 4, i % 4) for i in range(60)}
    host_counts |= {"spam": (4, 16), "unlucky": (1, 2), None: (1, 30)}
    rows = [
        (text, host)
        for host, (num_passing, num_failing) in host_counts.items()
        for text in [passing_text] * num_passing + ["x"] * num_failing
    ]
    docs_df = make_dataframe(
        spark, DOCUMENTS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    kept_counts = collect_row_counts(judge_quality(docs_df).filter("kept"), "source")
    assert kept_counts == {
        (host,): num_passing
        for host, (num_passing, _) in host_counts.items()
        if host != "spam"
    }


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    host_counts = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    prior = fit_beta_prior(
        make_dataframe(spark, "documents long, failures long", host_counts)
    )
    assert prior == pytest.approx((2, 8), rel=0.1)


def test_extracts_host_from_urls_and_source_names(spark):
    sources = [
        "https://me@WWW.Example.org:8080/a?b",
        "example.org/a",
        " Crawl 7",
        "",
        None,
    ]
    hosts_df = documents(spark, sources).withColumn("host", extract_host(col("text")))
    assert collect_by_id(hosts_df, "host") == [
        "example.org",
        "example.org",
        "crawl 7",
        None,
        None,
    ]


def test_query_agrees_with_quality_labels(spark, large_data_dir):
    result_df = queries.host_quality(spark, large_data_dir)
    rows = result_df.join(
        queries.load(spark, large_data_dir, "labels"), "doc_id"
    ).collect()
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        > 0.99
    )
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.2
