"""Tests for fuzzy line deduplication and union-find against brute-force references."""

import random
import string
from itertools import combinations, pairwise

import pytest

from feedhouse.llm import queries
from feedhouse.llm.corpus import steps
from feedhouse.llm.line_dedup import dedup_lines
from feedhouse.llm.line_similarity import ArrowLineSimilarity, LineSimilarity
from feedhouse.llm.union_find import find_roots
from feedhouse.sources import workspace
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    find_component_roots,
    sliding_windows,
)
from tests.samples import make_dataframe

parametrize_implementations = pytest.mark.parametrize(
    "form", [LineSimilarity, ArrowLineSimilarity]
)


def brute_force_removed_lines(texts):
    shingle_sets = {}
    for doc_id, text in enumerate(texts):
        for line_number, line in enumerate((text or "").split("\n")):
            if line := line.strip(" \t\x0b\x0c\r").lower():
                shingle_sets[doc_id, line_number] = set(
                    sliding_windows(line, 8) or [line]
                )
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if 180 * len(x & y) >= 80 * (len(x) + len(y))
    ]
    duplicates = [
        line_key
        for line_key, root in find_component_roots(shingle_sets, edges).items()
        if line_key != root
    ]
    return [
        [line_number for doc_id, line_number in duplicates if doc_id == i]
        for i in range(len(texts))
    ]


def test_keeps_first_occurrence_of_similar_lines(spark):
    notice = (
        "All rights to this made-up page are reserved by its made-up owner, since 2023."
    )
    texts = [
        f"Title\n\n{notice}\n\ntitle ",
        f"{notice.upper().replace('2023', '2024')}\r\nSomething else\n",
        f"Titles\n{notice[:50]}",
        "TITLE",
    ]
    assert collect_by_id(
        dedup_lines(documents(spark, texts)), "text", "n_lines", "removed_lines"
    ) == [
        (f"Title\n\n{notice}\n", 5, [4]),
        ("Something else\n", 3, [0]),
        (texts[2], 2, []),
        ("", 1, [0]),
    ]


@parametrize_implementations
def test_finds_all_duplicates_in_large_lsh_bucket(spark, form, without_broadcast):
    """Single-row bands put hundreds of lines in one bucket, most dissimilar to its representative."""
    generator = TextGenerator()
    lines = [generator.words(30)]
    for _ in range(40):
        lines.append(generator.edited(lines[-1], 1))
    lines += [generator.edited(lines[0], 1 + i % 4) for i in range(400)]
    long_line = generator.words(20_000)
    lines += [long_line, generator.edited(long_line, 300)]
    generator.random.shuffle(lines)
    texts = [
        *("\n".join(lines[i::60]) for i in range(60)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    result_df = dedup_lines(documents(spark, texts), form(bands=10, band_rows=1))
    assert collect_by_id(result_df, "removed_lines") == brute_force_removed_lines(texts)


@parametrize_implementations
def test_detects_pairs_just_above_similarity_threshold(spark, form):
    generator = TextGenerator()
    texts = [
        f"{line}\n{generator.edited(line, 1)}"
        for line in (generator.words(22) for _ in range(500))
    ]
    expected = [brute_force_removed_lines([text])[0] for text in texts]
    actual = collect_by_id(
        dedup_lines(documents(spark, texts), form()), "removed_lines"
    )
    assert all(
        actual_lines in (expected_lines, [])
        for actual_lines, expected_lines in zip(actual, expected)
    )
    assert sum(map(len, actual)) >= 0.98 * sum(map(len, expected)) > 200


def make_threshold_pairs(length, count):
    """Pair random lines with their longest extension that still meets the similarity threshold."""
    rng = random.Random(length)
    extended_length = length + (length - 7) // 4
    lines = (
        "".join(rng.choices(string.ascii_lowercase, k=extended_length))
        for _ in range(count)
    )
    return [f"{line[:length]}\n{line}" for line in lines]


@parametrize_implementations
def test_detects_lines_with_few_shingles_at_threshold(spark, form):
    groups = [make_threshold_pairs(length, 500) for length in (*range(11, 21), 23, 27)]
    periodic_lines = [text[:8] * 10 for text in groups[0]]
    groups += [
        [f"{line}\n{line}!?" for line in periodic_lines],
        ["Back to top\nBack to top."],
    ]
    texts = [text for group in groups for text in group]
    assert all(brute_force_removed_lines([text]) == [[1]] for text in texts)
    actual = iter(
        collect_by_id(dedup_lines(documents(spark, texts), form()), "removed_lines")
    )
    recalls = [sum(next(actual) == [1] for _ in group) / len(group) for group in groups]
    assert min(recalls) >= 0.98


def test_dedup_lines_uses_no_python_udfs_by_default(spark, monkeypatch, capsys):
    original_write = workspace._write_and_read
    line = TextGenerator().words(30)

    def explain_and_write(spark, df, path):
        df.explain()
        return original_write(spark, df, path)

    monkeypatch.setattr(workspace, "_write_and_read", explain_and_write)
    dedup_lines(documents(spark, [line, f"{line}."])).explain()
    plans = capsys.readouterr().out
    assert "array_except" in plans
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas"))


def test_query_uses_no_python_udfs(spark, tmp_path, monkeypatch, capsys):
    original_write = workspace._write_and_read
    line = TextGenerator().words(30)
    documents(spark, [line, f"{line}."]).write.parquet(f"{tmp_path}/documents.parquet")

    def explain_and_write(spark, df, path):
        df.explain()
        return original_write(spark, df, path)

    monkeypatch.setattr(workspace, "_write_and_read", explain_and_write)
    result_df = queries.line_dedup(spark, str(tmp_path))
    result_df.explain()
    plans = capsys.readouterr().out
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas"))
    assert collect_by_id(result_df, "n_removed", "text") == [(0, line), (1, "")]


def test_union_find_handles_chains_stars_and_self_loops(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled_nodes),
        *((999, leaf) for leaf in range(300, 400)),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    edges_df = make_dataframe(
        spark, "a long, b long", [*edges, *edges[:5], (7, 7), (500, 500), (None, 3)]
    )
    with steps(spark) as materialize:
        roots = find_roots(edges_df, materialize).collect()
    assert sorted(roots) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
