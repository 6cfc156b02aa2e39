"""Tests for detecting benchmark contamination without flagging clean documents."""

import numpy as np
import pyarrow as pa
import pytest

from feedhouse.llm import arrays, queries
from feedhouse.llm.decontamination import find_contamination
from feedhouse.llm.simhash import HammingIndex, WindowSimHash, word_weights
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    sliding_windows,
)
from tests.samples import make_dataframe

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(0, 1 << 64, 300, np.uint64)
    bit_flips = rng.permuted(np.arange(64) < rng.integers(0, 14, (3000, 1)), axis=1)
    query_hashes = np.repeat(indexed_hashes, 10) ^ np.packbits(bit_flips).view(
        np.uint64
    )
    expected = np.nonzero(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert set(zip(*HammingIndex(indexed_hashes, radius).search(query_hashes))) == set(
        zip(*expected)
    )


def test_window_simhash_is_unchanged_after_counter_overflow():
    generator = TextGenerator()
    window = generator.words(30)
    words = arrays.words(pa.array([window, f"{generator.words(60_000)} {window}"]))
    simhash = WindowSimHash(words.hashes, word_weights(words))
    first, last, other = simhash.at(np.array([0, 60_030, 500]), 30)
    assert first == last != other


@pytest.mark.parametrize("shard_words", [50_000, 3000])
def test_detects_exact_matches_at_any_length_and_offset(spark, shard_words):
    generator = TextGenerator()
    items = [generator.words(size) for size in (*range(5, 70), 300, 6000)]
    contaminated = [
        f"{generator.words(i % 13)} {item} {generator.words(i % 3)}"
        for i, item in enumerate(items)
    ]
    parts = [items[40][:100], items[40][100:]]
    shingles = sliding_windows(items[40].split(), 5)
    overlap_counts = [
        sum(shingle in shingles for shingle in sliding_windows(part.split(), 5))
        for part in parts
    ]
    clean = [
        generator.words(300),
        *(" ".join(part.split()[:12]) for part in parts),
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *contaminated,
        f"{items[9]} {generator.words(40_000)} {items[3]}",
        *parts,
        *clean,
    ]
    benchmark_df = make_dataframe(spark, ITEMS_SCHEMA, enumerate(items))
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, shard_words=shard_words
    )
    assert collect_by_id(result_df, "contaminated", "item_ids", "similarity") == [
        *((True, [item_id], 1.0) for item_id in range(len(items))),
        (True, [3, 9], 1.0),
        *(
            (True, [40], pytest.approx(count / len(shingles)))
            for count in overlap_counts
        ),
        *[(False, [], None)] * len(clean),
    ]


def test_detects_reformatted_and_lightly_edited_items(spark):
    generator = TextGenerator()
    items = [generator.words(50) for _ in range(100)]
    reformatted = [item.upper().replace(" ", ",\n") for item in items]
    edited = [
        f"{generator.words(9)} {generator.edited(item, 2)} {generator.words(9)}"
        for item in items
    ]
    reordered = [" ".join(sorted(item.split())) for item in items]
    docs_df = documents(spark, [*reformatted, *edited, *reordered])
    flags = collect_by_id(
        find_contamination(
            docs_df, make_dataframe(spark, ITEMS_SCHEMA, enumerate(items))
        ),
        "contaminated",
    )
    assert all(flags[:100]) and sum(flags[100:200]) >= 95 and not any(flags[200:])


def test_detects_13_word_excerpts_from_anywhere_in_item(spark):
    generator = TextGenerator()
    items = [generator.words(size) for size in (30, 59, 300)]
    excerpts = [
        (item_id, excerpt)
        for item_id, item in enumerate(items)
        for excerpt in sliding_windows(item.split(), 13)
    ]
    contaminated = [
        f"{generator.words(i % 7)} {' '.join(excerpt)}"
        for i, (_, excerpt) in enumerate(excerpts)
    ]
    truncated = [" ".join(excerpt[:12]) for _, excerpt in excerpts]
    non_contiguous = [
        " ".join([*excerpt[:7], generator.word(), *excerpt[7:]])
        for _, excerpt in excerpts
    ]
    docs_df = documents(spark, [*contaminated, *truncated, *non_contiguous])
    result_df = find_contamination(
        docs_df, make_dataframe(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert collect_by_id(result_df, "item_ids", "similarity") == [
        *(
            ([item_id], pytest.approx(9 / (len(items[item_id].split()) - 4)))
            for item_id, _ in excerpts
        ),
        *[([], None)] * (2 * len(excerpts)),
    ]


def test_excerpt_shared_by_few_items_reports_all_item_ids(spark):
    generator = TextGenerator()
    shared_excerpt = generator.words(20)
    items = [
        f"{shared_excerpt if item_id < 4 else ''} {generator.words(40)}"
        for item_id in range(100)
    ]
    result_df = find_contamination(
        documents(spark, [shared_excerpt]),
        make_dataframe(spark, ITEMS_SCHEMA, enumerate(items)),
    )
    assert collect_by_id(result_df, "item_ids") == [[0, 1, 2, 3]]


def test_shared_template_and_edge_case_items_cause_no_false_positives(spark):
    generator = TextGenerator()
    template = generator.words(60)
    null_id_text = generator.words(20)
    items = [(item_id, f"{template} {generator.words(8)}") for item_id in range(50)]
    edge_case_items = [
        items[0],
        (50, None),
        (51, ""),
        (52, "word"),
        (None, null_id_text),
    ]
    docs_df = documents(
        spark, [f"{template} {generator.words(8)}", items[0][1], "word", null_id_text]
    )
    result_df = find_contamination(
        docs_df, make_dataframe(spark, ITEMS_SCHEMA, items + edge_case_items)
    )
    assert collect_by_id(result_df, "contaminated") == [False, True, False, True]
    assert collect_by_id(result_df, "item_ids") == [[], [0], [], []]
    assert not any(
        collect_by_id(
            find_contamination(docs_df, make_dataframe(spark, ITEMS_SCHEMA, [])),
            "contaminated",
        )
    )


def test_query_finds_all_exact_substring_matches(spark, large_data_dir):
    items = queries.load(spark, large_data_dir, "benchmark").collect()
    texts = collect_by_id(queries.load(spark, large_data_dir), "text")
    exact_matches = [
        {item.item_id for item in items if item.text in text} for text in texts
    ]
    actual = collect_by_id(queries.decontamination(spark, large_data_dir), "item_ids")
    assert all(
        exact_ids <= set(actual_ids)
        for exact_ids, actual_ids in zip(exact_matches, actual, strict=True)
    )
    assert 0 < sum(map(len, actual)) <= 1.2 * sum(map(len, exact_matches))
