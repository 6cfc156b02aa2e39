"""Tests that every operator handles null and duplicate ids, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from feedhouse.llm.decontamination import find_contamination
from feedhouse.llm.host_quality import judge_quality
from feedhouse.llm.line_dedup import dedup_lines
from feedhouse.llm.near_dedup import find_near_duplicates
from feedhouse.llm.piece_encoding import round_trip
from feedhouse.llm.substring_dedup import remove_repeated_passages
from feedhouse.llm.suffix_dedup import remove_repeated_bytes
from feedhouse.llm.suffix_tree import SuffixTreeModel
from feedhouse.llm.token_counts import count_tokens
from tests.comparison import collect_row_counts
from tests.llm.samples import DOCUMENTS_SCHEMA, TextGenerator
from tests.samples import make_dataframe

REPEATED = TextGenerator(1).words(100)
SINGLE = TextGenerator(2).words(80)
ROWS = [
    (5, REPEATED, "site"),
    (5, REPEATED, "site"),
    (None, REPEATED, None),
    (5, SINGLE, "site"),
    (None, None, None),
    (-1, "", "other"),
]
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "spans",
    "lines",
    "cut",
    "root",
    "count",
    "odd.name",
)


def decontaminate(docs):
    benchmark_df = make_dataframe(
        docs.sparkSession, "item_id long, text string", [(1, SINGLE)]
    )
    return find_contamination(docs, benchmark_df)


def score(docs):
    return SuffixTreeModel.fit(docs).score(docs)


# Maps each operator to one of its output columns and that column's expected values for ROWS.
OPERATORS = {
    dedup_lines: ("n_lines", [1, 1, 1, 1, 0, 0]),
    remove_repeated_passages: ("n_removed", [100, 100, 100, 0, 0, 0]),
    decontaminate: ("contaminated", [False, False, False, True, False, False]),
    count_tokens: ("n_bytes", [len((text or "").encode()) for _, text, _ in ROWS]),
    score: ("n_known", [101, 101, 101, 81, 1, 1]),
    find_near_duplicates: ("component_id", [5, 5, 5, 5, None, -1]),
    remove_repeated_bytes: ("n_removed", [len(REPEATED.encode())] * 3 + [0] * 3),
    judge_quality: ("kept", [True, True, True, True, False, False]),
    round_trip: ("decoded", [text or "" for _, text, _ in ROWS]),
}
EXPECTED_TEXTS = {
    dedup_lines: [REPEATED, "", "", SINGLE, None, ""],
    remove_repeated_passages: ["", "", "", SINGLE, None, ""],
    remove_repeated_bytes: ["", "", "", SINGLE, None, ""],
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_edge_case_rows_and_preserves_input_columns(spark, operator):
    output_col, expected_values = OPERATORS[operator]
    extra_cols = {
        name: lit(name) for name in (*CONFLICTING_COLUMNS, output_col.upper())
    }
    result_df = operator(
        make_dataframe(spark, DOCUMENTS_SCHEMA, ROWS).withColumns(extra_cols)
    )
    expected_texts = EXPECTED_TEXTS.get(operator, [text for _, text, _ in ROWS])
    expected = [
        (doc_id, source, text, value, *CONFLICTING_COLUMNS)
        for (doc_id, _, source), text, value in zip(
            ROWS, expected_texts, expected_values
        )
    ]
    columns = (
        "doc_id",
        "source",
        "text",
        output_col,
        *(f"`{name}`" for name in CONFLICTING_COLUMNS),
    )
    assert collect_row_counts(result_df, *columns) == Counter(expected)


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_empty_result(spark, operator):
    result_df = operator(make_dataframe(spark, DOCUMENTS_SCHEMA, []))
    assert OPERATORS[operator][0] in result_df.columns
    assert result_df.collect() == []
