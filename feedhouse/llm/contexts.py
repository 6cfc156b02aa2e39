"""Count and partition a corpus's contexts (the words preceding a token) and their next tokens.

Contexts form a tree in which dropping a context's earliest word gives its parent. Tokens and
contexts are identified by 64-bit hashes, and a (context, token) pair is keyed by their XOR.

Contexts too frequent for a single task form the tree's trunk. Each non-trunk child of a trunk node
starts a branch, and whole branches are hashed into buckets. A token's stem is its longest context
in the trunk. Its history is a row of hashes: its own, then the preceding words', most recent first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedhouse.llm import arrays
from feedhouse.llm.arrays import HashIndex
from feedhouse.llm.batches import (
    Batches,
    Columns,
    coalesce_batches,
    map_batches,
    iter_partial_sum_batches,
    iter_text_slices,
)
from feedhouse.llm.frequent import most_frequent

# The hash of the empty context.
ROOT = 0
# Spark schema for the output of :meth:`Codebook.pack`.
PACKED_TOKENS_SCHEMA = "codes binary, spelled binary"
# Slice size in bytes of codes, chosen so that the decoded histories fit in the CPU cache.
CACHED_CODE_BYTES = 1 << 16

_START, _END = arrays.mix64(np.array([1, 2])).view(np.int64)
_ESCAPE_CODE = (1 << 16) - 1
# Target tokens per bucket. A branch stays below both that size and this fraction of all tokens.
_BUCKET_TOKENS, _BRANCH_SHARE = 1 << 19, 1 / 256
_MAX_BUFFERED_HISTORIES = 1 << 18

# Maps a batch of texts to tables of hashes, each a dict of column name to array.
HashExtractor = Callable[[pa.RecordBatch], Iterable[dict[str, np.ndarray]]]


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated token sequences: each text's ASCII-lowercased words, then an end token."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenSequences:
        """Tokenize texts, which must not be null."""
        hashes, offsets = arrays.word_hashes(pc.ascii_lower(texts))
        terminated = np.insert(hashes.view(np.int64), offsets[1:], _END)
        return cls(terminated, offsets + np.arange(len(offsets)))

    def histories(self, max_depth: int) -> np.ndarray:
        """Return each token's history, padded with start tokens at the beginning of a text."""
        columns = np.empty((max_depth + 1, len(self.hashes)), np.int64)
        columns[0] = self.hashes
        for current, lagged in pairwise(columns):
            lagged[1:] = current[:-1]
            lagged[self.offsets[:-1]] = _START
        return columns.T


class Codebook:
    """Lossless dictionary encoder: two-byte codes for frequent tokens, full hashes for the rest."""

    def __init__(self, vocabulary: DataFrame) -> None:
        frequent_df = most_frequent(vocabulary, "count", _ESCAPE_CODE - 1)
        self._index = HashIndex(
            np.append(_collect_to_numpy(frequent_df, "token"), _START)
        )

    def pack(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Encode each offset range as dictionary ``codes`` and literal (``spelled``) hashes."""
        is_frequent, idx = self._index.find(hashes)
        codes = idx.astype(np.uint16)
        rare_idx = np.flatnonzero(~is_frequent)
        codes[rare_idx] = _ESCAPE_CODE
        return arrays.pack_binary(codes, offsets), arrays.pack_binary(
            hashes[rare_idx], rare_idx.searchsorted(offsets)
        )

    def unpack(self, codes: pa.Array, literals: pa.Array) -> TokenSequences:
        """Decode the output of :meth:`pack`."""
        code_values, offsets = arrays.unpack_binary(codes, np.uint16)
        hashes = self._index.hashes.take(code_values, mode="clip")
        hashes[np.flatnonzero(code_values == _ESCAPE_CODE)] = arrays.unpack_binary(
            literals, np.int64
        )[0]
        return TokenSequences(hashes, offsets)

    def pack_texts(self, texts: DataFrame) -> DataFrame:
        """Encode each text as packed tokens, which are much faster to reread than raw text."""

        def pack_batches(batches: Batches) -> Iterator[Columns]:
            for batch in iter_text_slices(batches):
                sequences = TokenSequences.of(batch["text"])
                yield self.pack(sequences.hashes, sequences.offsets)

        return map_batches(texts, pack_batches, PACKED_TOKENS_SCHEMA)


@dataclass(frozen=True)
class TreeLayout:
    """Partitioning of a tree's contexts. It has no effect on the model.

    At each depth the ``trunk`` has at most ``max(256, buckets)`` contexts.
    """

    codebook: Codebook
    trunk: HashIndex
    buckets: int
    max_depth: int

    @classmethod
    def of(
        cls,
        packed: DataFrame,
        codebook: Codebook,
        vocabulary: DataFrame,
        n_tokens: int,
        depth: int,
    ) -> TreeLayout:
        """Build the layout by finding the trunk contexts in packed texts.

        Only hot words are considered, since a context is never more frequent than any of its words.
        """
        is_hot = col("count") >= max(min(_BUCKET_TOKENS, _BRANCH_SHARE * n_tokens), 2)
        hot_words = HashIndex(
            np.append(_collect_to_numpy(vocabulary.filter(is_hot), "token"), _START)
        )

        def extract_candidates(
            batch: pa.RecordBatch,
        ) -> Iterator[dict[str, np.ndarray]]:
            histories = codebook.unpack(batch["codes"], batch["spelled"]).histories(
                depth
            )
            idx = np.arange(len(histories))
            contexts = np.full(len(histories), ROOT)
            for prev_tokens in histories.T[1:]:
                hot_idx = hot_words.among(prev_tokens[idx])
                idx = idx[hot_idx]
                contexts = extend_contexts(contexts[hot_idx], prev_tokens[idx])
                yield {"context": contexts}

        hot_df = count_hashes(packed, extract_candidates, "context").filter(is_hot)
        return cls(
            codebook,
            HashIndex(_collect_to_numpy(hot_df, "context")),
            bucket_count(n_tokens),
            depth,
        )

    def histories(self, packed: pa.RecordBatch) -> np.ndarray:
        """Return the history of every token in a batch of packed texts."""
        return self.codebook.unpack(packed["codes"], packed["spelled"]).histories(
            self.max_depth
        )

    def place(self, histories: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's stem, stem depth and bucket (-1 if it has no branch)."""
        stems, depths, contexts = np.full((3, len(histories)), ROOT)
        idx = slice(None)
        for depth, prev_tokens in enumerate(histories.T[1:], 1):
            contexts[idx] = extended = extend_contexts(contexts[idx], prev_tokens[idx])
            trunk_idx = self.trunk.among(extended)
            idx = idx[trunk_idx] if depth > 1 else trunk_idx
            stems[idx], depths[idx] = extended[trunk_idx], depth
        buckets = (contexts & 0xFFFFFFFF) * self.buckets >> 32
        buckets[idx] = -1
        return stems, depths, buckets

    def trunk_followers(self, packed: DataFrame) -> DataFrame:
        """Return the ``count`` of each next ``token`` per trunk ``context``, with its ``parent``."""

        def extract_next_tokens(
            batch: pa.RecordBatch,
        ) -> Iterator[dict[str, np.ndarray]]:
            histories = self.histories(batch)
            idx = np.arange(len(histories))
            parents = np.full(len(histories), ROOT)
            for prev_tokens in histories.T[1:]:
                contexts = extend_contexts(parents, prev_tokens[idx])
                trunk_idx = self.trunk.among(contexts)
                idx = idx[trunk_idx]
                contexts = contexts[trunk_idx]
                yield {
                    "context": contexts,
                    "parent": parents[trunk_idx],
                    "token": histories[idx, 0],
                }
                parents = contexts

        return count_hashes(packed, extract_next_tokens, "context", "parent", "token")

    def deal(self, packed: DataFrame, bucket_range: range) -> DataFrame:
        """Partition histories into packed lists for each ``bucket`` in ``bucket_range``.

        A token belongs to at most one bucket. If the input has a ``row`` column, the output
        includes each token's row id in ``rows``.
        """

        def partition_histories(batches: Batches) -> Iterator[Columns]:
            chunks = iter_text_slices(batches, CACHED_CODE_BYTES, "codes")
            selected = (self._chosen(chunk, bucket_range) for chunk in chunks)
            for buckets, histories, *rows in coalesce_batches(
                selected, _MAX_BUFFERED_HISTORIES
            ):
                bucket_ids, order, offsets = arrays.group_indices(buckets)
                hashes = histories.take(order, axis=0).ravel()
                encoded = self.codebook.pack(hashes, offsets * (self.max_depth + 1))
                yield bucket_ids, *encoded, *(
                    arrays.delta_encode(row[order], offsets) for row in rows
                )

        rows_field = (
            f", rows {arrays.DELTA_ENCODED_TYPE}" if "row" in packed.columns else ""
        )
        return map_batches(
            packed,
            partition_histories,
            f"bucket long, {PACKED_TOKENS_SCHEMA}{rows_field}",
        )

    def dealt_histories(self, batch: pa.RecordBatch) -> np.ndarray:
        """Decode the histories in a batch of :meth:`deal` output."""
        hashes = self.codebook.unpack(batch["codes"], batch["spelled"]).hashes
        return hashes.reshape(-1, self.max_depth + 1)

    def _chosen(self, packed: pa.RecordBatch, bucket_range: range) -> list[np.ndarray]:
        sequences = self.codebook.unpack(packed["codes"], packed["spelled"])
        histories = sequences.histories(self.max_depth)
        buckets = self.place(histories)[2]
        idx = np.flatnonzero(
            (buckets >= bucket_range.start) & (buckets < bucket_range.stop)
        )
        columns = [
            buckets[idx],
            np.column_stack([hashes[idx] for hashes in histories.T]),
        ]
        if "row" in packed.column_names:
            sizes = np.diff(idx.searchsorted(sequences.offsets))
            columns.append(np.repeat(packed["row"].to_numpy(), sizes))
        return columns


def extend_contexts(contexts: np.ndarray, prev_tokens: np.ndarray) -> np.ndarray:
    """Return the child contexts formed by prepending one token to each context."""
    return arrays.mix64(contexts + prev_tokens).view(np.int64)


def bucket_count(n_tokens: int) -> int:
    """Return the number of buckets needed for ``n_tokens`` tokens."""
    return n_tokens // _BUCKET_TOKENS + 1


def next_token_key(context: str = "context") -> Column:
    """Return the key of the (context, ``token``) pair."""
    return col("token").bitwiseXOR(col(context))


def count_vocabulary(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token``."""
    return count_hashes(
        texts,
        lambda batch: [{"token": TokenSequences.of(batch["text"]).hashes}],
        "token",
    )


def count_hashes(
    texts: DataFrame, extract_hashes: HashExtractor, *names: str
) -> DataFrame:
    """Return the ``count`` of each distinct row of hashes extracted from raw or packed texts."""
    slice_args = () if "text" in texts.columns else (CACHED_CODE_BYTES, "codes")

    def count_partition(batches: Batches) -> Iterator[Columns]:
        extracted = (
            part
            for batch in iter_text_slices(batches, *slice_args)
            for part in extract_hashes(batch)
        )
        return iter_partial_sum_batches(
            pa.table({**part, "count": np.ones_like(part[names[0]])})
            for part in extracted
        )

    # Tasks already pre-aggregate frequent keys. Spark's partial aggregation would only spill the rest.
    partial_counts = map_batches(
        texts, count_partition, ", ".join(f"{name} long" for name in (*names, "count"))
    )
    return (
        partial_counts.repartition(*names)
        .groupBy(*names)
        .agg(F.sum("count").alias("count"))
    )


def _collect_to_numpy(df: DataFrame, column: str) -> np.ndarray:
    return df.select(column).toArrow()[column].to_numpy()
