"""Find the positions in a corpus that have duplicate fingerprints.

Each task pre-aggregates its occurrences. Duplicates found locally are confirmed map-side and
run-length encoded, so even a very frequent fingerprint is shuffled only once per block.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, count, struct

from feedhouse.llm import arrays
from feedhouse.llm.batches import Batches, Columns, map_batches

# A mark covers positions [start, end) of a row; `known` flags a confirmed duplicate.
MARKS_SCHEMA = "high long, low long, row long, start int, end int, known boolean"

_BLOCK_OCCURRENCES = 1 << 19


class Occurrences(NamedTuple):
    """Fingerprints, split into high and low halves, with the row and position of each."""

    high: np.ndarray
    low: np.ndarray
    rows: np.ndarray
    positions: np.ndarray

    def marks(self, is_duplicate: np.ndarray) -> Columns:
        """Return :data:`MARKS_SCHEMA` columns with one mark per occurrence."""
        halves = self.high.view(np.int64), self.low.view(np.int64)
        return *halves, self.rows, self.positions, self.positions + 1, is_duplicate


def find_repeats(
    df: DataFrame, fingerprint_fn: Callable[[Batches], Iterator[Occurrences]]
) -> DataFrame:
    """Return, per ``row``, the ``spans`` of positions whose fingerprint occurs more than once."""

    def generate_marks(batches: Batches) -> Iterator[Columns]:
        block: list[Occurrences] = []
        for occurrences in fingerprint_fn(batches):
            block.append(occurrences)
            if sum(len(part.rows) for part in block) >= _BLOCK_OCCURRENCES:
                yield from _preaggregate_block(block)
                block = []
        if block:
            yield from _preaggregate_block(block)

    # Sort so a retried task forms the same blocks, as some of its earlier output may be in use.
    return find_repeated_spans(
        map_batches(df.sortWithinPartitions("row"), generate_marks, MARKS_SCHEMA)
    )


def find_repeated_spans(marks_df: DataFrame) -> DataFrame:
    """Collect, per ``row``, the ``spans`` that are confirmed duplicates or share a fingerprint."""
    is_shared = count("*").over(Window.partitionBy("high", "low")) > 1
    duplicates_df = marks_df.withColumn("known", col("known") | is_shared).where(
        "known"
    )
    spans = collect_list(struct("start", "end")).alias("spans")
    # A row's marks are spread across all tasks, so map-side aggregation would not help.
    return duplicates_df.repartition("row").groupBy("row").agg(spans)


def build_known_marks(rows: np.ndarray, positions: np.ndarray) -> Columns:
    """Run-length encode confirmed duplicates, using synthetic fingerprints to avoid skew."""
    run_offsets = arrays.group_offsets(rows, positions - np.arange(len(positions)))
    rows = rows[run_offsets[:-1]]
    starts = positions[run_offsets[:-1]]
    shuffle_keys = arrays.mix64(arrays.mix64(rows) + starts.astype(np.uint64)).view(
        np.int64
    )
    return (
        shuffle_keys,
        np.zeros_like(shuffle_keys),
        rows,
        starts,
        starts + np.diff(run_offsets),
        starts >= 0,
    )


def read_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten lists of spans into arrays of parent list indices, starts and ends."""
    sizes = pc.list_value_length(spans).fill_null(0).to_numpy()
    flat = spans.flatten()
    starts, ends = (
        flat.field(name).to_numpy().astype(np.int64) for name in ("start", "end")
    )
    return np.repeat(np.arange(len(spans)), sizes), starts, ends


def _preaggregate_block(block: list[Occurrences]) -> Iterator[Columns]:
    occurrences = Occurrences(*map(np.concatenate, zip(*block)))
    codes, _ = pd.factorize(occurrences.high)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    first_indices = np.flatnonzero(is_first)[codes]
    is_duplicate = ~is_first & (occurrences.low == occurrences.low[first_indices])
    has_duplicate = np.zeros(len(codes), bool)
    has_duplicate[first_indices[is_duplicate]] = True
    yield Occurrences(*(column[~is_duplicate] for column in occurrences)).marks(
        has_duplicate[~is_duplicate]
    )
    yield build_known_marks(
        occurrences.rows[is_duplicate], occurrences.positions[is_duplicate]
    )
