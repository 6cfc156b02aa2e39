"""Tests for the corpus pipeline, from raw documents to token ids."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from feedhouse.llm.piece_encoding import decode
from tests.comparison import collect_row_counts
from tests.llm.samples import DOCUMENTS_SCHEMA, TextGenerator, collect_by_id, documents
from tests.samples import make_dataframe

BENCHMARK_ITEM = TextGenerator(9).words(30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_dataframe(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    generator = TextGenerator()
    first_body = generator.words(200)
    second_body = generator.words(30_000)
    footer = generator.words(10)
    rewrapped = "\n".join(
        " ".join(first_body.split()[start : start + 40]) for start in range(0, 200, 40)
    )
    texts = [
        f"{first_body}\n{footer}",
        "too short",
        f"{second_body}\n{footer}",
        f"{first_body}\n{footer}",
        rewrapped,
        f"{generator.words(60)} {BENCHMARK_ITEM}",
        None,
    ]
    docs_df = documents(spark, texts).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{folder}/documents.parquet")
    result_df = decode(corpus_pipeline.run(spark, folder))
    assert collect_by_id(result_df, "doc_id", "decoded", "n_chars", "round_trips") == [
        (0, texts[0], len(texts[0]), True),
        (2, second_body, len(second_body), True),
    ]


def test_line_dedup_does_not_mask_contamination(spark, tmp_path):
    generator = TextGenerator()
    item_line_lengths = (20, 25, 6), (8, 25, 8)
    items = [
        "\n".join(map(generator.words, words_per_line))
        for words_per_line in item_line_lengths
    ]
    contaminated = [
        f"{generator.words(60)} {item} {generator.words(60)}" for item in items * 2
    ]
    benchmark_df = make_dataframe(spark, "item_id long, text string", enumerate(items))
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(spark, [generator.words(100), *contaminated]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_id(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [0]


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("quality_rules", [1, 1, None]),
        ("line_dedup", [1, None, 2, 3]),
        ("near_dedup", [1, None, 2, 3]),
        ("decontamination", [1, 1, None, 2, 3]),
        ("sentencepiece", [1, 1, None, 2, 3]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage, kept_ids):
    generator = TextGenerator()
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    rows = [(1, generator.words(60), "a")] * 2
    rows += [(None, generator.words(60), None), (2, None, "b"), (3, "", "b")]
    conflicting_cols = {
        name: lit(name) for name in ("kept", "others", "contaminated", "n_lines", "a.b")
    }
    docs_df = make_dataframe(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        conflicting_cols
    )
    result_df = run_stage(spark, docs_df, folder)
    actual = collect_row_counts(
        result_df, "doc_id", *(f"`{name}`" for name in conflicting_cols)
    )
    assert actual == Counter((doc_id, *conflicting_cols) for doc_id in kept_ids)
    assert stage == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert run_stage(spark, docs_df.limit(0), folder).isEmpty()
