"""Document-level and host-level quality filtering.

If most of a host's documents fail a rule, all of its documents are rejected. Failure rates of small
hosts are noisy, so each rate is smoothed with a beta prior fitted across all hosts.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    trim,
    when,
)

from feedhouse.llm import arrays
from feedhouse.llm.batches import map_column
from feedhouse.llm.corpus import Corpus, steps, unpack_doc_columns, sanitize_text
from feedhouse.operators.joins import lookup_join
from feedhouse.sources.workspace import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3
# Lower and upper bounds on the prior's weight, as an equivalent number of documents.
_PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds and the maximum smoothed failure rate allowed for a host."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 30
    max_dup_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the metric columns."""
        words, chars, symbols, dup_lines, repeat_words, lines = map(
            col, QUALITY_METRICS
        )
        min_length, max_length = self.mean_word_length
        return {
            "too_short": words < self.min_words,
            "repeated_words": 100 * repeat_words > self.max_repeat_word_percent * words,
            "symbols": 100 * symbols > self.max_symbols_per_100_words * words,
            "repeated_lines": 100 * dup_lines > self.max_dup_line_percent * lines,
            "word_length": ~chars.between(min_length * words, max_length * words),
        }


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """Add :data:`QUALITY_METRICS`, ``failed_rules``, ``host``, ``host_failure_rate`` and ``kept``.

    A document is kept if it passes every rule and its host is accepted. ``origin`` names a column
    holding a URL or any other source name. A document without an origin has no host, so only the
    document rules apply. Null and empty texts have all-zero metrics and fail as too short. Duplicate
    rows each count towards their host's rate. See :mod:`feedhouse.llm.corpus` for other edge cases.
    """
    corpus = Corpus(docs)
    fields = ", ".join(f"{name}: long" for name in QUALITY_METRICS)
    metrics = corpus.rows.select(
        "row",
        extract_host(col("doc")[origin]).alias("host"),
        map_column(sanitize_text(), measure, f"struct<{fields}>").alias("measures"),
    ).select("row", "host", "measures.*")
    failed_rules = (
        when(condition, name) for name, condition in rules.failures().items()
    )
    has_failures = size("failed_rules") > 0

    with steps(corpus.spark) as checkpoint:
        evaluated = materialize(
            metrics.withColumn("failed_rules", array_compact(array(*failed_rules)))
        )
        count_aggs = count("*").alias("documents"), count_if(has_failures).alias(
            "failures"
        )
        host_counts = checkpoint(
            evaluated.where(col("host").isNotNull()).groupBy("host").agg(*count_aggs)
        )
        alpha, beta = fit_beta_prior(host_counts)
        smoothed_rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
        host_rates = materialize(
            host_counts.select("host", smoothed_rate.alias("host_failure_rate"))
        )

    is_host_accepted = coalesce(
        col("host_failure_rate") <= rules.max_host_failure_rate, lit(True)
    )
    output_cols = (*QUALITY_METRICS, "failed_rules", "host", "host_failure_rate")
    return unpack_doc_columns(
        corpus.beside(lookup_join(evaluated, host_rates, "host", "left")),
        **{name: col(name) for name in output_cols},
        kept=is_host_accepted & ~has_failures,
    )


def extract_host(origin: Column) -> Column:
    """Extract the host from a URL or plain source name, lowercased and without a leading ``www.``."""
    host = regexp_extract(
        lower(trim(origin)), r"^(?:\w+://(?:[^/?#@]*@)?)?([^/?#]*)", 1
    )
    return nullif(regexp_replace(host, r"^www\.|:\d+$", ""), lit(""))


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates using the method of moments.

    The prior's variance is the between-host variance that sampling noise does not explain.
    """
    documents = col("documents").cast("double")
    failures = col("failures").cast("double")
    moments = (
        documents,
        failures,
        documents * documents,
        failures * failures / documents,
    )
    n_hosts, n_docs, n_failures, sum_sq_docs, weighted_sq_rates = host_counts.agg(
        count("*"), *map(F.sum, moments)
    ).first()
    if not n_hosts:
        return 1.0, 1.0

    mean, (min_weight, max_weight) = n_failures / n_docs, _PRIOR_WEIGHTS
    weight = min_weight
    denominator = n_docs - sum_sq_docs / n_docs - (n_hosts - 1)
    if 0 < mean < 1 and denominator > 0:
        chi_square = (weighted_sq_rates - n_failures * mean) / (mean * (1 - mean))
        correlation = (chi_square - (n_hosts - 1)) / denominator
        weight = (
            min(max(1 / correlation - 1, min_weight), max_weight)
            if correlation > 0
            else max_weight
        )
    return mean * weight, (1 - mean) * weight


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the :data:`QUALITY_METRICS` for each text.

    Only non-blank lines are counted, and a line is a duplicate if it equals an earlier one. A word
    counts as repeated if it is part of a trigram that occurs more than once in the same text.
    """
    words = arrays.words(texts)
    text_bytes, offsets = arrays.texts_to_bytes(texts)

    starts = words.window_starts(_REPEAT_WINDOW)
    doc_word_hashes = arrays.mix64(words.owners * len(words.distinct) + words.codes)
    ngram_hashes = arrays.window_hashes(doc_word_hashes, _REPEAT_WINDOW)[starts]
    repeat_starts = starts[pd.Index(ngram_hashes).duplicated(keep=False)]
    is_repeat = arrays.coverage_mask(
        repeat_starts, repeat_starts + _REPEAT_WINDOW, len(words.codes)
    )

    lines = arrays.TokenBatch.of(pc.split_pattern(texts, "\n"))
    is_non_blank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.distinct)).to_numpy()[
            lines.codes
        ]
        > 0
    )
    is_duplicate = pd.Index(
        lines.owners * len(lines.distinct) + lines.codes
    ).duplicated()

    word_chars = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    return arrays.to_struct_array(
        n_words=words.sizes,
        word_chars=arrays.segment_sums(word_chars, words.offsets),
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[text_bytes]), offsets)
        ),
        n_dup_lines=arrays.segment_sums(is_non_blank & is_duplicate, lines.offsets),
        n_repeat_words=arrays.segment_sums(is_repeat, words.offsets),
        n_lines=arrays.segment_sums(is_non_blank, lines.offsets),
    )
