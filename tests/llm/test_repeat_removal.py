"""Compare word- and byte-level substring deduplication with a brute-force reference."""

from collections import Counter
from hashlib import sha256
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedhouse.llm import queries
from feedhouse.llm.difference_cover import DifferenceCover
from feedhouse.llm.substring_dedup import remove_repeated_passages
from feedhouse.llm.suffix_dedup import remove_repeated_bytes
from feedhouse.llm.suffix_sort import rank_suffixes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    sliding_windows,
    split_words,
)


def brute_force_remove_repeats(sequences, width):
    """Remove all repeated windows, yielding each sequence's retained items and removed ranges."""
    counts = Counter(
        window for items in sequences for window in sliding_windows(items, width)
    )
    for items in sequences:
        removal_mask = np.zeros(len(items), bool)
        for start, window in enumerate(sliding_windows(items, width)):
            if counts[window] > 1:
                removal_mask[start : start + width] = True
        runs = (
            list(run)
            for removed, run in groupby(range(len(items)), removal_mask.__getitem__)
            if removed
        )
        retained = [item for item, removed in zip(items, removal_mask) if not removed]
        yield retained, [(run[0], run[-1] + 1) for run in runs]


@pytest.fixture(scope="module")
def texts():
    """Build duplicate passages near both window sizes at many offsets, plus self-repeating texts."""
    generator, texts = TextGenerator(), []
    for shift in range(24):
        for passage in (
            generator.words(34 + shift % 3),
            "".join(generator.random.choices("xyz", k=398)),
        ):
            texts.append(
                f"{generator.words(shift)} {passage} {generator.words(shift % 4)}"
            )
            texts.append(
                f"{generator.words(shift % 5 * 7)} {passage}{' ' * (shift % 4)}"
            )
    shared_text = generator.words(90)
    text_to_chunk = generator.words(100)
    texts += [
        f"{generator.words(n)} {generator.edited(shared_text, n % 3)} {generator.words(n)}"
        for n in range(30)
    ]
    texts += [shared_text.replace(" ", "\t\n"), text_to_chunk]
    texts += [text_to_chunk[start : start + 150] for start in range(0, 700, 150)]
    texts += [
        "la " * 35,
        "lo " * 36,
        "é" * 200,
        "ñ" * 201,
        "ab" * 3000,
        generator.words(40) * 3,
    ]
    return [
        *texts,
        f"{generator.words(30_000)} {shared_text}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("longest", [0, 3, 7, 13, 21, 31, 57])
def test_difference_cover_aligns_any_two_positions(longest):
    cover = DifferenceCover.sparsest(longest)
    left, right = np.array(list(product(range(2 * cover.period), repeat=2))).T
    positions = cover.position(np.arange(cover.count_below(3 * cover.period)))
    shift = cover.shift(left, right)
    assert (
        np.isin(left + shift, positions).all()
        and np.isin(right + shift, positions).all()
    )
    assert shift.max() < cover.period


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 70, b"ab" * 20]), min_size=1),
    st.data(),
)
def test_suffix_ranks_match_naive_sort(parts, data):
    text = b"".join(parts)
    depth = data.draw(st.integers(1, len(text)))
    prefixes = sliding_windows(text, depth)
    rank_by_prefix = {
        prefix: rank for rank, prefix in reversed(list(enumerate(sorted(prefixes))))
    }
    ranks = rank_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(prefixes)), depth
    )
    assert ranks.tolist() == [rank_by_prefix[prefix] for prefix in prefixes]


@pytest.mark.parametrize("width", [35, 2])
def test_passage_dedup_matches_brute_force(spark, texts, width, without_broadcast):
    result = remove_repeated_passages(documents(spark, texts), width)
    sequences = [tuple(split_words(text)) for text in texts]
    actual = collect_by_id(result, "text", "n_words", "n_removed", "removed_words")
    expected = brute_force_remove_repeats(sequences, width)
    for text, row, (retained, ranges) in zip(texts, actual, expected, strict=True):
        assert split_words(row[0]) == retained
        assert row[1:] == (
            len(split_words(text)),
            len(split_words(text)) - len(retained),
            ranges,
        )
        assert ranges or row[0] == text


def test_passage_dedup_preserves_whitespace_in_retained_text(spark):
    result = remove_repeated_passages(
        documents(spark, [" a\tx y\n\nb  c\n", "x  y"]), 2
    )
    assert collect_by_id(result, "text") == [" a\tb  c\n", ""]


@pytest.mark.parametrize(("width", "part_stretches"), [(400, 2048), (400, 2), (9, 16)])
def test_byte_dedup_matches_brute_force(
    spark, texts, width, part_stretches, without_broadcast
):
    result = remove_repeated_bytes(documents(spark, texts), width, part_stretches)
    contents = [(text or "").encode() for text in texts]
    expected = [
        (len(content), len(content) - len(retained), ranges, bytes(retained))
        for content, (retained, ranges) in zip(
            contents, brute_force_remove_repeats(contents, width)
        )
    ]
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "removed_bytes", "kept_bytes")
        == expected
    )


def test_retained_byte_digests_match_brute_force(spark, data_dir):
    contents = [
        text.encode() for text in collect_by_id(queries.load(spark, data_dir), "text")
    ]
    expected = [
        (
            len(content),
            len(content) - len(retained),
            len(ranges),
            sha256(bytes(retained)).hexdigest(),
        )
        for content, (retained, ranges) in zip(
            contents, brute_force_remove_repeats(contents, 400)
        )
    ]
    result = queries.suffix_array_dedup(spark, data_dir)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_passage_dedup_recovers_from_shuffle_file_loss(
    spark, texts, without_broadcast, losing_shuffle_files
):
    result = remove_repeated_passages(documents(spark, texts).repartition(5, "doc_id"))
    expected = brute_force_remove_repeats(
        [tuple(split_words(text)) for text in texts], 35
    )
    assert collect_by_id(result, "removed_words") == [ranges for _, ranges in expected]
