"""Tests for near-duplicate document detection against a brute-force all-pairs reference."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedhouse.llm import queries
from feedhouse.llm.near_dedup import MinHasher, find_near_duplicates
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, documents


def brute_force_duplicate_groups(texts):
    tokenized_texts = [
        tuple(samples.split_words(samples.ascii_lower(text))) for text in texts
    ]
    shingle_sets = [
        set(samples.sliding_windows(words, min(len(words), 5) or 1))
        for words in tokenized_texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 175 * len(x & y) >= 75 * (len(x) + len(y))
    ]
    roots = samples.find_component_roots(range(len(texts)), edges)
    return [
        (len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts():
    """Build a corpus of near-duplicate test cases.

    Includes a chain of successive edits, a large cluster of loosely similar texts, pairs around
    the similarity threshold, and texts that share only a passage.
    """
    generator = TextGenerator()
    texts = [generator.words(100)]
    for _ in range(25):
        texts.append(generator.edited(texts[-1], 2))
    original = generator.words(120)
    shared_passage = generator.words(40)
    long_text = generator.words(30_000)
    texts += [generator.edited(original, i % 7) for i in range(150)]
    texts += [f"{shared_passage} {generator.words(25)}" for _ in range(30)]
    for num_shingles in (29, 30, 31):
        words = generator.words(44).split(" ")
        texts += [" ".join(words), "\n".join(words[: num_shingles + 4])]
    texts += [
        long_text,
        generator.edited(long_text, 500),
        "Few Words",
        "few  words",
        "É",
        "é",
    ]
    generator.random.shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("cell_bytes", [4 << 20, 20_000])
def test_connected_components_match_brute_force(
    spark, texts, cell_bytes, without_broadcast
):
    result_df = find_near_duplicates(documents(spark, texts), cell_bytes=cell_bytes)
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_duplicate_groups(texts)


def test_query_matches_brute_force_on_sample_documents(spark, data_dir):
    expected = brute_force_duplicate_groups(
        collect_by_id(queries.load(spark, data_dir), "text")
    )
    result_df = queries.near_dedup(spark, data_dir)
    assert collect_by_id(result_df, "n_shingles", "component_id", "kept") == expected


@pytest.mark.parametrize(
    "signatures", [MinHasher(), MinHasher(16, 6, 7, 2), MinHasher(32, 9, 3, 0)]
)
def test_signatures_within_radius_share_bucket_with_evenly_spread_mismatches(
    signatures,
):
    def count_shared_buckets(num_mismatches):
        shape = signatures.chunk_symbols, signatures.chunks
        symbols = np.zeros(shape, f"<u{signatures.bits // 8}")
        original = symbols.tobytes()
        symbols.flat[:num_mismatches] = 1
        return np.intersect1d(
            *signatures.buckets(pa.array([original, symbols.T.tobytes()]))
        ).size

    assert count_shared_buckets(signatures.radius) == 1
    assert count_shared_buckets(signatures.radius + 1) == 0
