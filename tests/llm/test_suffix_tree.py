"""Test the probabilistic suffix tree against a reference implementation and on held-out texts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from feedhouse.llm import arrays, contexts, queries, suffix_tree
from feedhouse.llm.suffix_tree import GrowthConfig, SuffixTreeModel
from feedhouse.sources import workspace
from feedhouse.sources.locations import Location
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    split_words,
)

START, END = object(), object()


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree model."""

    def __init__(self, texts, config):
        self.depth = config.max_depth
        self.next = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(self.depth + 1):
                    self.next[history[start:]][token] += 1
        self.totals = {context: counts.total() for context, counts in self.next.items()}
        min_support = max(config.min_share * self.totals[()], config.min_count)
        self.states = {()} | {
            context
            for context, total in self.totals.items()
            if context and total >= min_support
            if self.divergence(context, context[1:]) >= config.min_divergence
            if self.divergence(context, ()) >= config.min_divergence
        }

    def events(self, text):
        tokens = (START,) * self.depth + (*split_words(ascii_lower(text)), END)
        return [
            (tokens[i - self.depth : i], tokens[i])
            for i in range(self.depth, len(tokens))
        ]

    def probability(self, context, token, n_held_out=0):
        count = self.next[context][token] - n_held_out
        total = self.totals[context] - n_held_out
        if not context:
            return (count + 0.5) / (total + (len(self.next[()]) + 1) / 2)
        n_distinct = len(self.next[context]) - (n_held_out and not count)
        backoff_mass = 1.75 * n_distinct * self.probability((), token, n_held_out)
        return (max(count - 0.75, 0) + backoff_mass) / (total + n_distinct)

    def divergence(self, context, base_context):
        def likelihood_ratio(token):
            return self.probability(context, token, 1) / self.probability(
                base_context, token, 1
            )

        gains = (
            count * math.log10(likelihood_ratio(token))
            for token, count in self.next[context].items()
        )
        return sum(gains) / self.totals[context]

    def scores(self, text):
        events = self.events(text)
        states = [
            next(
                history[i:] for i in range(self.depth + 1) if history[i:] in self.states
            )
            for history, _ in events
        ]
        tokens = [token for _, token in events]
        return pytest.approx(
            (
                len(tokens),
                sum(self.next[()][token] > 0 for token in tokens),
                sum(math.log10(self.probability((), token)) for token in tokens),
                sum(map(math.log10, map(self.probability, states, tokens))),
            )
        )


def generate_markov_text(rng):
    """Generate text in which most words are determined by the previous two."""
    word_ids = [rng.randrange(6), rng.randrange(6)]
    for _ in range(rng.randrange(80)):
        word_ids.append(
            sum(word_ids[-2:]) % 6 if rng.random() < 0.8 else rng.randrange(400)
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


def test_scores_match_reference_tree(spark, without_broadcast):
    rng = random.Random(0)
    config = GrowthConfig(min_share=0.002)
    train_texts = [
        *(generate_markov_text(rng) for _ in range(300)),
        *EDGE_CASE_TEXTS[:5],
        "w1 w1 w2 " * 3000,
    ]
    eval_texts = [
        *train_texts[-20:],
        *(generate_markov_text(rng) for _ in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    reference = ReferenceSuffixTree(train_texts, config)
    model = SuffixTreeModel.fit(documents(spark, train_texts), config)
    assert {len(state) for state in reference.states} == {0, 1, 2, 3}
    for broadcast_rows in (0, 100, 10**6):
        result = model.score(documents(spark, eval_texts), broadcast_rows)
        actual = collect_by_id(result, "n_tokens", "n_known", "base_score", "score")
        assert actual == list(map(reference.scores, eval_texts))


def test_rare_contexts_become_states_in_large_corpus(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_JOIN_PART_BYTES", 1)
    rng = random.Random(2)
    train_texts = [
        *(generate_markov_text(rng) for _ in range(300)),
        *["a rare phrase"] * 10,
        "pad " * 200_000,
    ]
    eval_texts = ["so rare phrase", *(generate_markov_text(rng) for _ in range(30))]
    reference = ReferenceSuffixTree(train_texts, GrowthConfig(min_share=0))
    assert ("rare",) in reference.states and reference.totals[
        ("rare",)
    ] < 5e-5 * reference.totals[()]
    model = SuffixTreeModel.fit(documents(spark, train_texts), broadcast_rows=20)
    result = model.score(documents(spark, eval_texts), broadcast_rows=20)
    actual = collect_by_id(result, "n_tokens", "n_known", "base_score", "score")
    assert actual == list(map(reference.scores, eval_texts))
    assert model.states.count() == len(reference.states - {()})


def test_lookup_disk_usage_is_bounded_for_large_corpus(spark, monkeypatch):
    rng = random.Random(3)
    config = GrowthConfig(max_depth=1)
    texts = [generate_markov_text(rng) for _ in range(200)]
    model = SuffixTreeModel.fit(documents(spark, texts), config)
    original_write = workspace._write_and_read
    counts_by_path = {}
    on_disk_counts = []

    def write_and_count(spark, df, path):
        written_df = original_write(spark, df, path)
        if "rare" in df.columns:
            counts_by_path[path] = written_df.count()
            on_disk_counts.append(
                sum(n for p, n in counts_by_path.items() if Location(spark, p).exists())
            )
        return written_df

    monkeypatch.setattr(suffix_tree, "_JOIN_PART_BYTES", 1)
    monkeypatch.setattr(workspace, "_write_and_read", write_and_count)
    result = model.score(documents(spark, texts), broadcast_rows=20)
    actual = collect_by_id(result, "n_tokens", "n_known", "base_score", "score")
    assert actual == list(map(ReferenceSuffixTree(texts, config).scores, texts))
    assert sum(counts_by_path.values()) == len(texts)
    assert max(on_disk_counts) < 0.6 * len(texts)


def test_scores_are_independent_of_tree_partitioning(spark, monkeypatch):
    """Use many buckets across several partitions and replicas, with no dedicated code for most tokens."""
    monkeypatch.setattr(contexts, "_BUCKET_TOKENS", 400)
    monkeypatch.setattr(
        contexts, "most_frequent", lambda df, *_: df.filter("count > 100")
    )
    monkeypatch.setattr(suffix_tree, "_JOIN_PART_BYTES", 1)
    rng = random.Random(4)
    config = GrowthConfig(min_count=3)
    texts = [
        *(generate_markov_text(rng) for _ in range(500)),
        *EDGE_CASE_TEXTS,
        "unseen " * 2000,
    ]
    reference = ReferenceSuffixTree(texts[:100], config)
    model = SuffixTreeModel.fit(documents(spark, texts[:100]), config, broadcast_rows=0)
    assert model.branches.count() > 5
    assert model.states.count() == len(reference.states - {()})
    result = model.score(documents(spark, texts), broadcast_rows=20)
    actual = collect_by_id(result, "n_tokens", "n_known", "base_score", "score")
    assert actual == list(map(reference.scores, texts))


def test_rare_states_do_not_write_lookup_row_per_token_and_depth(spark, monkeypatch):
    rng = random.Random(5)
    config = GrowthConfig(min_count=3)
    phrases = [
        " ".join(f"w{phrase_id}-{i}" for i in range(10)) for phrase_id in range(100)
    ]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(50)]
    model = SuffixTreeModel.fit(documents(spark, texts), config)
    original_write = workspace._write_and_read
    entry_counts = []

    def write_and_count(spark, df, path):
        written_df = original_write(spark, df, path)
        for row in written_df.drop("rare").collect():
            entry_counts.append(
                1 + sum(len(value) for value in row if isinstance(value, list))
            )
        return written_df

    monkeypatch.setattr(workspace, "_write_and_read", write_and_count)
    result = model.score(documents(spark, texts), broadcast_rows=0)
    actual = collect_by_id(result, "n_tokens", "n_known", "base_score", "score")
    assert actual == list(map(ReferenceSuffixTree(texts, config).scores, texts))
    assert sum(entry_counts) <= 10 * len(texts)


def test_word_hashes_are_consistent_and_collision_free():
    rng = random.Random(6)
    fragments = ["abcdefgh", "hgfedcba", "a", "\0", "é", " ", "\r", "\x0e"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=i % 40)) for i in range(2000)),
    ]
    hashes, offsets = arrays.word_hashes(pa.array(["left out", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert (
        offsets.tolist()
        == arrays.sizes_to_offsets([len(split_words(text)) for text in texts]).tolist()
    )
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_reference_probabilities_sum_to_one_per_state():
    rng = random.Random(1)
    reference = ReferenceSuffixTree(
        [generate_markov_text(rng) for _ in range(100)], GrowthConfig()
    )
    for state in reference.states:
        total = sum(
            reference.probability(state, token)
            for token in (*reference.next[()], "unknown")
        )
        assert total == pytest.approx(1)


def test_empty_training_corpus_gives_zero_scores(spark):
    result = SuffixTreeModel.fit(documents(spark, [])).score(
        documents(spark, ["two words"])
    )
    assert collect_by_id(result, "n_tokens", "n_known", "base_score", "score") == [
        (3, 0, 0.0, 0.0)
    ]


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    docs = sorted(queries.load(spark, data_dir).select("doc_id", "text").collect())
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs]
    reference = ReferenceSuffixTree(
        [doc.text for doc, is_held_out in zip(docs, held_out) if not is_held_out],
        GrowthConfig(),
    )
    rows = sorted(queries.suffix_tree_scores(spark, data_dir).collect())
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {reference.totals[()]}
    actual = [(row.n_tokens, row.n_known, row.base_score, row.score) for row in rows]
    assert actual == [reference.scores(doc.text) for doc in docs]
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows)
    assert gain > 0.05 * sum(row.n_tokens for row in held_out_rows)
