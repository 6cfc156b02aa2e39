"""Score documents with a word-level probabilistic suffix tree.

A frequent context is retained if its next-token distribution diverges from its parent's and from
the root's. Divergence uses a leave-one-out estimate, since otherwise every sparse context would
appear informative. A token is scored in the state of its longest retained context:

    root:    P(w) = (c(w) + 1/2) / (N + (V + 1) / 2)
    others:  P(w | s) = (max(c(s, w) - d, 0) + (1 + d) T(s) P(w)) / (c(s) + T(s))

N and V are the total and distinct token counts, T(s) is the number of distinct tokens after s, and
d is a discount. Both distributions sum to one over the vocabulary plus one unknown token.

Every context that meets the frequency threshold is evaluated. The few that are too frequent for one
task (the trunk) are counted and evaluated with joins and aggregations; the rest are processed in
buckets of whole branches. States and distributions grow with the corpus and stay in DataFrames;
only the trunk's contexts and its most frequent keys are broadcast. The columns ``uses``, ``count``,
``total`` and ``types`` are c(w), c(s, w), c(s) and T(s). A token's lift is log(P(w | s) / P(w)).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from feedhouse.functions.evaluation import estimate_size_bytes
from feedhouse.llm import arrays, branches
from feedhouse.llm.batches import Batches, Columns, map_batches, iter_text_slices
from feedhouse.llm.branches import Estimator, Trunk
from feedhouse.llm.contexts import (
    PACKED_TOKENS_SCHEMA,
    ROOT,
    Codebook,
    TreeLayout,
    TokenSequences,
    bucket_count,
    count_vocabulary,
    next_token_key,
)
from feedhouse.llm.corpus import Corpus, steps, unpack_doc_columns, sanitize_text
from feedhouse.llm.frequent import skew_join, most_frequent
from feedhouse.sources.workspace import Materializer, materialize

_ROOT_LOOKUP_SCHEMA = f"row long, n_tokens long, n_known long, base double, lift double, rare array<long>, {PACKED_TOKENS_SCHEMA}"
# Large joins run in parts, so only one part's lookups and shuffle files are on disk at a time.
_JOIN_PART_BYTES = 1 << 27
_MOST_JOIN_PARTS = 4
_MOST_TEXT_PARTS = 2
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class GrowthConfig:
    """Thresholds for retaining a context. ``min_divergence`` is in log10 units per token.

    For a smaller tree, set ``min_share``: the fraction of all tokens that a context must precede.
    """

    max_depth: int = 3
    min_share: float = 0.0
    min_count: int = 10
    min_divergence: float = 0.01


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree that scores documents by summing precomputed weights.

    A token's log probability is that of an ``unknown`` token, plus the state's backoff, plus the
    token's weights at the root and in the state if it was observed there. ``weights`` holds the
    root and ``trunk`` weights; ``branches`` holds the other states and their weights, by bucket.
    """

    layout: TreeLayout
    trunk: DataFrame
    weights: DataFrame
    branches: DataFrame
    train_tokens: int
    unknown: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        config: GrowthConfig = GrowthConfig(),
        broadcast_rows: int = 200_000,
    ) -> SuffixTreeModel:
        """Fit the model on all texts. Tokens are ASCII-lowercased words, followed by an end token.

        A null or empty text yields only the end token, and duplicate rows are all counted. With no
        training texts, every token is unknown and has probability 1. ``broadcast_rows`` limits the
        rows broadcast from large tables and does not affect the result.
        """
        texts = docs.select(sanitize_text("text").alias("text"))
        count = col("count")
        with steps(docs.sparkSession) as keep:
            vocabulary = materialize(count_vocabulary(texts))
            num_tokens, vocab_size = vocabulary.agg(
                coalesce(F.sum(count), lit(0)), F.count("*")
            ).first()
            min_count = max(config.min_share * num_tokens, config.min_count, 2)
            estimator = Estimator(
                num_tokens + (vocab_size + 1) / 2, min_count, config.min_divergence
            )

            codebook = Codebook(vocabulary)
            packed = keep(codebook.pack_texts(texts))
            layout = TreeLayout.of(
                packed, codebook, vocabulary, num_tokens, config.max_depth
            )
            counts = keep(layout.trunk_followers(packed))
            trunk, trunk_weights = _grow_trunk(
                counts, vocabulary, estimator, broadcast_rows
            )

            key_counts = vocabulary.union(counts.select(next_token_key(), count)).toDF(
                "key", "count"
            )
            trunk_lookup = Trunk(
                layout,
                _collect_trunk_nodes(trunk),
                _collect_top_keys(key_counts, "count", broadcast_rows),
            )
            branches_df = _grow_branches(
                packed, key_counts, trunk_lookup, estimator, keep
            )
        root_weights = vocabulary.select(
            "token", log10(1 + 2 * count), count, lit(True)
        )
        weights = root_weights.union(trunk_weights).toDF(
            "key", "weight", "count", "is_root"
        )
        return cls(
            layout,
            trunk,
            weights,
            branches_df,
            num_tokens,
            math.log10(0.5 / estimator.mass),
        )

    @property
    def max_depth(self) -> int:
        """The maximum context length in words."""
        return self.layout.max_depth

    @property
    def states(self) -> DataFrame:
        """Each retained ``context`` with its ``total`` and ``types``."""
        trunk_states = self.trunk.where("retained").select("context", "total", "types")
        return trunk_states.union(self.branches.select(inline("states")))

    def score(self, docs: DataFrame, broadcast_rows: int = 400_000) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` and the log10 probabilities ``score`` and ``base_score``.

        ``base_score`` uses only the root distribution. A null or empty text has just the end token;
        see :mod:`feedhouse.llm.corpus` for other edge cases. Up to ``broadcast_rows`` of the most
        frequent root and trunk weights are broadcast for map-side lookup; the rest are joined.
        """
        corpus = Corpus(docs)
        top_weights = _collect_top_keys(self.weights, "weight", broadcast_rows)
        shared = corpus.spark.sparkContext.broadcast(
            Trunk(self.layout, _collect_trunk_nodes(self.trunk), top_weights)
        )
        parts = map(corpus.texts.where, _parts(xxhash64("row"), docs, _MOST_TEXT_PARTS))
        sums = reduce(DataFrame.union, (self._sums(texts, shared) for texts in parts))

        base_score = col("base") + col("n_tokens") * self.unknown
        return unpack_doc_columns(
            corpus.beside(sums),
            n_tokens=col("n_tokens"),
            n_known=col("n_known"),
            base_score=base_score,
            score=base_score + col("lift"),
        )

    def _sums(self, texts: DataFrame, shared: Broadcast) -> DataFrame:
        """Sum all score terms per text, then release the packed tokens and lookup results."""
        with steps(texts.sparkSession) as keep:
            # Use sequential ids for intermediate results; they compress better than the originals.
            id_columns = {"origin": col("row"), "row": monotonically_increasing_id()}
            root_lookups = map_batches(
                texts, partial(_look_up_batches, shared), _ROOT_LOOKUP_SCHEMA
            )
            tokenized = keep(root_lookups.withColumns(id_columns))
            branch_lookups = reduce(
                DataFrame.union, map(keep, self._in_branches(tokenized, shared))
            )
            lift_arrays = branch_lookups.select("group", "rows", "lifts").repartition(
                "group"
            )
            lifts = keep(
                map_batches(lift_arrays, branches.add_lifts, "row long, lift double")
            )
            rare_keys = branch_lookups.select(inline("asked")).union(
                tokenized.select("row", explode("rare"))
            )
            terms = [
                tokenized.drop("rare", "codes", "spelled"),
                lifts,
                *map(
                    keep,
                    self._rare_weights(
                        rare_keys, _parts(col("key"), tokenized, _MOST_JOIN_PARTS)
                    ),
                ),
            ]
            all_terms = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), terms
            )
            return materialize(
                _sum_by_row(all_terms).drop("row").withColumnRenamed("origin", "row")
            )

    def _in_branches(
        self, tokenized: DataFrame, shared: Broadcast
    ) -> Iterator[DataFrame]:
        """Look up tokens in their branches, yielding one DataFrame per bucket range.

        If the input is larger than the training corpus, it is salted and each bucket is replicated.
        """
        num_groups = bucket_count(tokenized.agg(F.sum("n_tokens")).first()[0] or 0)
        num_salts = math.ceil(num_groups / self.layout.buckets)
        salt = pmod(xxhash64("rows"), lit(num_salts))
        all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
        for bucket_range in _bucket_ranges(self.layout, tokenized):
            num_tasks = _task_count(
                tokenized, len(bucket_range) * num_groups // self.layout.buckets
            )
            replicated = self.branches.where(_in_bucket_range(bucket_range)).withColumn(
                "copy", all_salts
            )
            bucketed = self.layout.deal(
                tokenized.select("row", "codes", "spelled").coalesce(num_tasks),
                bucket_range,
            )
            combined = bucketed.withColumn("copy", salt).unionByName(
                replicated, allowMissingColumns=True
            )
            partitioned = combined.repartition(num_tasks, "bucket", "copy")
            sorted_df = partitioned.sortWithinPartitions(
                2 * col("bucket") + isnull("states").cast("int")
            )
            yield map_batches(
                sorted_df,
                partial(branches.find_lifts, shared, num_groups),
                branches.LOOKUP_RESULT_SCHEMA,
            )

    def _rare_weights(
        self, rare_keys: DataFrame, predicates: list[Column]
    ) -> Iterator[DataFrame]:
        """Sum the non-broadcast weights per text, yielding one DataFrame per key predicate."""
        is_root = col("is_root").cast("long")
        weight = col("weight")
        for predicate in predicates:
            # There is no aggregation on the join key, so AQE can split skewed partitions.
            matched = rare_keys.where(predicate).join(
                self.weights.where(predicate), "key"
            )
            terms = matched.select(
                "row", lit(0), is_root, is_root * weight, (1 - is_root) * weight
            )
            yield _sum_by_row(terms.toDF("row", "n_tokens", "n_known", "base", "lift"))


def _grow_trunk(
    counts: DataFrame, vocabulary: DataFrame, estimator: Estimator, broadcast_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the trunk contexts and the token weights of the ``retained`` ones.

    A context is retained if its leave-one-out gain over both parent and root is large enough.
    """
    count, total, types, uses = map(col, ("count", "total", "types", "uses"))
    with steps(counts.sparkSession) as keep:
        aggregations = F.sum(count).alias("total"), F.count("*").alias("types")
        nodes = broadcast(keep(counts.groupBy("context").agg(*aggregations)))
        unigram_counts = vocabulary.toDF("token", "uses")
        next_tokens = keep(
            skew_join(counts, unigram_counts, "token", "uses", broadcast_rows)
        )
        next_tokens = next_tokens.join(nodes, "context")

        # A token that follows a context also follows its parent, so the inner joins drop no tokens.
        root_prob = estimator.root_left_out(uses)
        parent_columns = ("seen", "parent_total", "parent_types")
        first_level = next_tokens.where(col("parent") == ROOT).withColumn(
            "by_parent", root_prob
        )
        deeper_levels = (
            next_tokens.join(nodes.toDF("parent", *parent_columns[1:]), "parent")
            .withColumn("link", next_token_key("parent"))
            .join(counts.select(next_token_key(), count).toDF("link", "seen"), "link")
            .withColumn(
                "by_parent", estimator.left_out(*map(col, parent_columns), uses)
            )
        )
        context_prob = estimator.left_out(count, total, types, uses)
        gains = (
            F.sum(count * log10(context_prob / baseline))
            for baseline in (root_prob, col("by_parent"))
        )
        candidates = first_level.union(deeper_levels.select(first_level.columns))
        retained = estimator.is_retained(least(*gains), total).alias("retained")
        trunk = materialize(
            candidates.groupBy("context", "parent", total, types).agg(retained)
        )

        retained_tokens = next_tokens.join(
            broadcast(trunk.where("retained")), "context", "left_semi"
        )
        weight = log10(estimator.odds(count, types, uses)).alias("weight")
        weights = materialize(
            retained_tokens.select(next_token_key().alias("key"), weight, count)
        )
    return trunk, weights.withColumn("is_root", lit(False))


def _grow_branches(
    packed: DataFrame,
    counts: DataFrame,
    trunk: Trunk,
    estimator: Estimator,
    keep: Materializer,
) -> DataFrame:
    """Build the branches by bucket, first joining in the trunk ``counts`` each bucket lacks."""
    shared = packed.sparkSession.sparkContext.broadcast(trunk)
    missing_keys = map_batches(
        packed, partial(branches.ask_counts, shared), "bucket long, key long"
    )
    matched = missing_keys.join(counts.where(col("count") > 1), "key").select(
        "bucket", "key", "count"
    )
    trunk_counts = keep(
        map_batches(matched, branches.list_answers, branches.TRUNK_COUNTS_SCHEMA)
    )

    def grow_bucket_range(bucket_range: range) -> DataFrame:
        num_tasks = _task_count(packed, len(bucket_range))
        bucketed = trunk.layout.deal(packed.coalesce(num_tasks), bucket_range)
        combined = bucketed.unionByName(
            trunk_counts.where(_in_bucket_range(bucket_range)), allowMissingColumns=True
        )
        sorted_df = combined.repartition(num_tasks, "bucket").sortWithinPartitions(
            "bucket"
        )
        grow = partial(branches.grow, shared, estimator)
        return materialize(map_batches(sorted_df, grow, branches.BRANCHES_SCHEMA))

    return reduce(
        DataFrame.union, map(grow_bucket_range, _bucket_ranges(trunk.layout, packed))
    )


def _collect_trunk_nodes(trunk: DataFrame) -> pd.DataFrame:
    """Collect the root and trunk contexts, each with the state used to score its tokens."""
    nodes = {node.context: node for node in trunk.collect()}
    node_stats = {ROOT: (0, 0, ROOT, 0.0)}
    for context, node in nodes.items():
        state = node
        while state and not state.retained:
            state = nodes.get(state.parent)
        backoff = branches.compute_backoff(state.total, state.types) if state else 0.0
        node_stats[context] = (
            node.total,
            node.types,
            state.context if state else ROOT,
            backoff,
        )
    columns = ["total", "types", "state", "backoff"]
    return pd.DataFrame(
        list(node_stats.values()), np.array(list(node_stats), np.int64), columns
    )


def _parts(hashes: Column, df: DataFrame, max_parts: int) -> list[Column]:
    """Return one predicate per hash partition, deriving their number from the size of ``df``."""
    num_parts = min(estimate_size_bytes(df) // _JOIN_PART_BYTES + 1, max_parts)
    return [pmod(hashes, lit(num_parts)) == part for part in range(num_parts)]


def _bucket_ranges(layout: TreeLayout, packed: DataFrame) -> list[range]:
    """Split the buckets into ranges based on the estimated size of the token histories."""
    size_bytes = (layout.max_depth + 1) * estimate_size_bytes(packed)
    num_parts = min(
        size_bytes // _JOIN_PART_BYTES + 1, _MOST_JOIN_PARTS, layout.buckets
    )
    boundaries = (layout.buckets * part // num_parts for part in range(num_parts + 1))
    return [range(start, stop) for start, stop in pairwise(boundaries)]


def _task_count(df: DataFrame, num_buckets: int) -> int:
    """Choose a task count with several full buckets per task, unless that leaves cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_buckets // _BUCKETS_PER_TASK, min(num_buckets, cores), 1)


def _in_bucket_range(bucket_range: range) -> Column:
    return col("bucket").between(bucket_range.start, bucket_range.stop - 1)


def _collect_top_keys(df: DataFrame, value: str, max_rows: int) -> pd.Series:
    top_keys = most_frequent(df, "count", max_rows).select("key", value)
    return top_keys.toArrow().to_pandas().groupby("key")[value].sum()


def _sum_by_row(terms: DataFrame) -> DataFrame:
    return terms.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in terms.columns[1:])
    )


def _look_up_batches(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Yield each text's root and trunk-only sums, its ``rare`` keys and its packed tokens."""
    trunk = shared.value
    for batch in iter_text_slices(batches):
        sequences = TokenSequences.of(batch["text"])
        tokens = sequences.hashes
        offsets = sequences.offsets
        root_weights, is_rare = branches.look_up(trunk.head, tokens)
        trunk_contexts, _, buckets = trunk.layout.place(
            sequences.histories(trunk.layout.max_depth)
        )
        trunk_indices = np.flatnonzero(buckets < 0)
        lifts = np.zeros(len(tokens))
        lifts[trunk_indices], missing, missing_keys = trunk.lifts(
            trunk_contexts[trunk_indices], tokens[trunk_indices]
        )
        rare_indices = np.append(np.flatnonzero(is_rare), trunk_indices[missing])
        order = np.argsort(rare_indices, kind="stable")
        rare_keys = np.append(tokens[is_rare], missing_keys)[order]
        yield (
            batch["row"],
            np.diff(offsets),
            arrays.segment_sums(~is_rare, offsets),
            np.add.reduceat(root_weights, offsets[:-1]),
            np.add.reduceat(lifts, offsets[:-1]),
            arrays.to_list_array(rare_keys, rare_indices[order].searchsorted(offsets)),
            *trunk.layout.codebook.pack(tokens, offsets),
        )
