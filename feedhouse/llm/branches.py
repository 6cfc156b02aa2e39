"""Growing the branches of a suffix tree, and looking tokens up in them, a bucket at a time.

A token travels once, with its history, to the bucket of its branch. There it meets every other
occurrence of its contexts at all depths, or the states that were learnt from them. The terms are
those of :mod:`feedhouse.llm.contexts`, and the model is that of :mod:`feedhouse.llm.suffix_tree`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column

from feedhouse.llm import arrays
from feedhouse.llm.batches import (
    Batches,
    Columns,
    coalesce_batches,
    iter_partial_sum_batches,
    iter_text_slices,
    iter_group_slices,
)
from feedhouse.llm.contexts import CACHED_CODE_BYTES, ROOT, TreeLayout, extend_contexts

# A bucket's states, and for each in turn the ``types`` tokens that follow it, with their weights.
BRANCHES_SCHEMA = (
    "bucket long, states array<struct<context: long, total: long, types: long>>, "
    "next_codes binary, next_spelled binary, weights binary"
)
# Some of the trunk's keys that a bucket asked for, with their counts.
TRUNK_COUNTS_SCHEMA = "bucket long, keys binary, counts binary"
# For a ``group`` of texts, the ``lifts`` of some ``rows`` and the trunk's keys that they lack.
LOOKUP_RESULT_SCHEMA = f"group long, rows {arrays.DELTA_ENCODED_TYPE}, lifts binary, asked array<struct<row: long, key: long>>"

_DISCOUNT = 0.75
_MAX_BUFFERED_TOKENS = 1 << 20
# A bucket grows in so many pieces, each of whole branches, because these fit into the CPU's cache.
_CHUNKS_PER_BUCKET = 16
_CACHED_HISTORY_BYTES = 1 << 19
_NEIGHBOURING_ROWS = 64

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class Estimator:
    """The model's formulas, for columns and arrays alike. ``mass`` is the root's denominator."""

    mass: float
    least_total: float
    min_divergence: float

    def root_left_out(self, uses: Numbers) -> Numbers:
        """A token's probability at the root, had one of its occurrences not been seen."""
        return (uses - 0.5) / (self.mass - 1)

    def left_out(
        self, count: Numbers, total: Numbers, types: Numbers, uses: Numbers
    ) -> Numbers:
        """A token's probability after a context, had one of its occurrences there not been seen."""
        stays = (count > 1).astype("int")
        types = types - 1 + stays
        inherited = (1 + _DISCOUNT) * types * self.root_left_out(uses)
        return (stays * (count - 1 - _DISCOUNT) + inherited) / (total - 1 + types)

    def is_retained(self, gain: Numbers, total: Numbers) -> Numbers:
        """Whether a context is a state, from the lesser of its gains over parent and root."""
        return (total >= self.least_total) & (gain / total >= self.min_divergence)

    def odds(self, count: Numbers, types: Numbers, uses: Numbers) -> Numbers:
        """How many times likelier a token is in a state than if it had not been seen there."""
        return 1 + (count - _DISCOUNT) / (
            (1 + _DISCOUNT) * types * (uses + 0.5) / self.mass
        )


@dataclass(frozen=True)
class Trunk:
    """What every task knows of a tree: the trunk's ``nodes``, and the ``head`` of its keys.

    A node has a ``total``, ``types``, and the ``state`` and ``backoff`` of its longest retained
    suffix. The head holds counts while the tree grows, and weights while it scores.
    """

    layout: TreeLayout
    nodes: pd.DataFrame
    head: pd.Series

    def lifts(self, stems: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """The lifts of tokens whose states lie in the trunk, which lack a weight, and its key."""
        nodes = self.nodes.index.get_indexer(stems)
        states, lifts = (
            self.nodes[name].to_numpy()[nodes] for name in ("state", "backoff")
        )
        at = np.flatnonzero(states != ROOT)
        keys = states[at] ^ tokens[at]
        weights, is_rare = look_up(self.head, keys)
        lifts[at] += weights
        return lifts, at[is_rare], keys[is_rare]


def compute_backoff(total: np.ndarray, types: np.ndarray) -> np.ndarray:
    """A state's log share for the root's estimate."""
    return np.log10((1 + _DISCOUNT) * types / (total + types))


def look_up(table: pd.Series, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each key or zero, and which keys are missing."""
    at = table.index.get_indexer(keys)
    return (
        np.where(at < 0, 0, table.to_numpy()[at] if len(table) else table.dtype.type()),
        at < 0,
    )


def ask_counts(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Each bucket with the keys at the root and at stems that it needs and the head lacks."""
    trunk = shared.value
    for batch in iter_text_slices(batches, CACHED_CODE_BYTES, "codes"):
        histories = trunk.layout.histories(batch)
        stems, _, buckets = trunk.layout.place(histories)
        tokens, is_dealt = histories[:, 0], buckets >= 0
        for keys, is_needed in (
            (tokens, is_dealt),
            (tokens ^ stems, is_dealt & (stems != ROOT)),
        ):
            at = np.flatnonzero(is_needed)
            at = at[trunk.head.index.get_indexer(keys[at]) < 0]
            yield buckets[at], keys[at]


def list_answers(batches: Batches) -> Iterator[Columns]:
    """Rows of ``bucket``, ``key`` and ``count``, in lists by bucket."""
    answers = ([column.to_numpy() for column in batch.columns] for batch in batches)
    for buckets, keys, counts in coalesce_batches(answers, _MAX_BUFFERED_TOKENS):
        numbers, order, offsets = arrays.group_indices(buckets)
        yield numbers, arrays.pack_binary(keys[order], offsets), arrays.pack_binary(
            counts[order], offsets
        )


def grow(
    shared: Broadcast, estimator: Estimator, batches: Batches
) -> Iterator[Columns]:
    """The branches of each bucket, from its histories and the answers to what it asked."""
    trunk = shared.value
    for batch, offsets in iter_group_slices(batches, ["bucket"], "codes"):
        for start, end in pairwise(offsets.tolist()):
            levels = _evaluate_bucket_levels(trunk, estimator, batch[start:end])
            contexts, totals, types, tokens, weights = map(np.concatenate, zip(*levels))
            states = arrays.to_struct_array(context=contexts, total=totals, types=types)
            whole = np.array([0, len(tokens)])
            yield (
                batch["bucket"][start : start + 1],
                arrays.to_list_array(states, [0, len(states)]),
                *trunk.layout.codebook.pack(tokens, whole),
                arrays.pack_binary(weights, whole),
            )


def find_lifts(shared: Broadcast, groups: int, batches: Batches) -> Iterator[Columns]:
    """Look up histories, which follow their bucket's branches, and list the results by text."""
    for found in coalesce_batches(
        _compute_lifts(shared.value, batches), _MAX_BUFFERED_TOKENS
    ):
        yield _pack_by_group(found, groups)


def add_lifts(batches: Batches) -> Iterator[Columns]:
    """Each ``row`` in some lists of :func:`find_lifts` with a sum of its lifts."""

    def entries(batch: pa.RecordBatch) -> pa.Table:
        rows = arrays.delta_decode(batch["rows"])
        return pa.table(
            {"row": rows, "lift": arrays.unpack_binary(batch["lifts"], np.float64)[0]}
        )

    return iter_partial_sum_batches(map(entries, batches))


def _evaluate_bucket_levels(
    trunk: Trunk, estimator: Estimator, bucket: pa.RecordBatch
) -> Iterator[Columns]:
    keys, counts = (
        arrays.unpack_binary(bucket[name], np.int64)[0] for name in ("keys", "counts")
    )
    answered = pd.Series(counts, keys)[~pd.Index(keys).duplicated()]
    histories = trunk.layout.dealt_histories(bucket)
    _, order, offsets = arrays.group_indices(histories[:, 1] % _CHUNKS_PER_BUCKET)
    for piece in np.split(order, offsets[1:-1]):
        yield from _evaluate_levels(
            trunk, estimator, answered, histories.take(piece, axis=0)
        )


def _evaluate_levels(
    trunk: Trunk, estimator: Estimator, answered: pd.Series, histories: np.ndarray
) -> Iterator[Columns]:
    """Test all frequent contexts of some branches, one word further from the trunk at a time."""
    contexts, depths, _ = trunk.layout.place(histories)
    at = np.arange(len(histories))
    tokens = histories[:, 0].copy()
    all_uses, by_parent = _estimate_at_stems(
        trunk, estimator, answered, contexts, tokens
    )
    while len(at):
        depths = depths + 1
        node_of, nodes = pd.factorize(extend_contexts(contexts, histories[at, depths]))
        totals = np.bincount(node_of)
        frequent = np.flatnonzero(totals[node_of] >= estimator.least_total)
        at = at[frequent]
        depths = depths[frequent]
        node_of = node_of[frequent]

        follower_of, keys = pd.factorize(nodes[node_of] ^ tokens[at])
        count, example = np.bincount(follower_of), np.empty(len(keys), np.int64)
        example[follower_of] = np.arange(len(at))
        owners, example = node_of[example], at[example]
        types = np.bincount(owners, minlength=len(nodes))
        uses = all_uses[example]
        own = estimator.left_out(count, totals[owners], types[owners], uses)
        rivals = estimator.root_left_out(uses), by_parent[example]
        gains = (
            np.bincount(owners, count * np.log10(own / rival), len(nodes))
            for rival in rivals
        )
        retained = estimator.is_retained(np.minimum(*gains), totals)

        kept = np.flatnonzero(retained[owners])
        kept = kept[arrays.group_indices(np.cumsum(retained)[owners[kept]])[1]]
        weights = np.log10(estimator.odds(count[kept], types[owners[kept]], uses[kept]))
        yield nodes[retained], totals[retained], types[retained], tokens[
            example[kept]
        ], weights

        by_parent[at] = own[follower_of]
        deeper = np.flatnonzero(depths < trunk.layout.max_depth)
        at = at[deeper]
        depths = depths[deeper]
        contexts = nodes[node_of[deeper]]


def _estimate_at_stems(
    trunk: Trunk,
    estimator: Estimator,
    answered: pd.Series,
    stems: np.ndarray,
    tokens: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Each token's uses and its left-out probability at its stem. Unanswered keys occur once."""

    def count_of(keys: np.ndarray) -> np.ndarray:
        found, is_rare = look_up(trunk.head, keys)
        found[is_rare] = np.maximum(look_up(answered, keys[is_rare])[0], 1)
        return found

    uses = count_of(tokens)
    at = np.flatnonzero(stems != ROOT)
    nodes = trunk.nodes.index.get_indexer(stems[at])
    total, types = (trunk.nodes[name].to_numpy()[nodes] for name in ("total", "types"))
    by_stem = estimator.root_left_out(uses)
    by_stem[at] = estimator.left_out(
        count_of(stems[at] ^ tokens[at]), total, types, uses[at]
    )
    return uses, by_stem


def _compute_lifts(trunk: Trunk, batches: Batches) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows with their tokens' lifts, and rows with the keys that they ask the trunk for."""
    current = None
    for batch in iter_text_slices(batches, _CACHED_HISTORY_BYTES, "codes"):
        numbers = batch["bucket"].to_numpy()
        for start, end in pairwise(arrays.group_offsets(numbers).tolist()):
            if numbers[start] != current:
                current = numbers[start]
                backoffs, weights = _build_lookup_tables(
                    trunk.layout, batch[start : start + 1]
                )
            histories = trunk.layout.dealt_histories(batch[start:end])
            rows = arrays.delta_decode(batch["rows"][start:end])
            tokens = histories[:, 0]
            contexts = np.full(len(rows), ROOT)
            nodes = np.full(len(rows), -1)
            for earlier in histories.T[1:]:
                contexts = extend_contexts(contexts, earlier)
                # A state is listed after its suffixes, so the longest has the greatest index.
                nodes = np.maximum(nodes, backoffs.index.get_indexer(contexts))

            lifts = np.empty(len(rows))
            at = np.flatnonzero(nodes >= 0)
            others = np.flatnonzero(nodes < 0)
            keys = backoffs.index.to_numpy()[nodes[at]] ^ tokens[at]
            lifts[at] = backoffs.to_numpy()[nodes[at]] + look_up(weights, keys)[0]
            stems = trunk.layout.place(histories.take(others, axis=0))[0]
            lifts[others], rare, keys = trunk.lifts(stems, tokens[others])
            yield rows, lifts, rows[others[rare]], keys


def _build_lookup_tables(
    layout: TreeLayout, branches: pa.RecordBatch
) -> tuple[pd.Series, pd.Series]:
    """A bucket's backoffs by state and weights by key. Both are empty if its branches are null."""
    contexts, total, types = (
        part.to_numpy() for part in branches["states"].flatten().flatten()
    )
    tokens = layout.codebook.unpack(
        branches["next_codes"], branches["next_spelled"]
    ).hashes
    weights = arrays.unpack_binary(branches["weights"], np.float64)[0]
    keys = np.repeat(contexts, types) ^ tokens
    return pd.Series(compute_backoff(total, types), contexts), pd.Series(weights, keys)


def _pack_by_group(found: Columns, groups: int) -> Columns:
    rows, lifts, asking, keys = found
    owners, rows = pd.factorize(rows, sort=True)
    numbers, order, offsets = arrays.group_indices(_assign_row_groups(rows, groups))
    asking_groups = _assign_row_groups(asking, groups)
    asks = arrays.group_indices(asking_groups)[1]
    bounds = np.append(asking_groups[asks].searchsorted(numbers), len(asks))
    return (
        numbers,
        arrays.delta_encode(rows[order], offsets),
        arrays.pack_binary(np.bincount(owners, lifts)[order], offsets),
        arrays.to_list_array(
            arrays.to_struct_array(row=asking[asks], key=keys[asks]), bounds
        ),
    )


def _assign_row_groups(rows: np.ndarray, groups: int) -> np.ndarray:
    """Neighbouring rows share a group, so that most steps between them are small."""
    return (arrays.mix64(rows // _NEIGHBOURING_ROWS) % groups).view(np.int64)
