"""Running array code on executors, in slices whose size does not depend on the input's."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from feedhouse.llm import arrays

# Array code needs some tens of bytes for each byte of text, and is fastest within the CPU's cache.
SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
# Equally long Arrow arrays, numpy arrays or lists, in the order of a schema's columns.
Columns = Iterable


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a task that yields plain columns, which are given the schema's types."""
    _prepare_workers()
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def typed(batches: Batches) -> Batches:
        for columns in task(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    typed.__name__ = getattr(task, "func", task).__name__
    return rows.mapInArrow(typed, schema)


def map_column(
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    data_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function from an array to as many results.

    The array holds texts, lists, or structs that begin with one of these.
    """
    _prepare_workers()
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def sliced(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for part in _slice_by_bytes(array, slice_bytes):
                yield function(array[part]).cast(arrow_type)
        pa.default_memory_pool().release_unused()

    # Spark would copy a deterministic call into every filter that mentions its result.
    return arrow_udf(sliced, data_type).asNondeterministic()(column)


def iter_text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """Batches with about so many bytes of text. A longer text is never cut."""
    for batch in batches:
        for part in _slice_by_bytes(batch[column], slice_bytes):
            yield batch[part]


def iter_group_slices(
    batches: Batches, keys: Sequence[str], column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of sorted rows that cut no group, with their groups' offsets.

    Unlike ``applyInArrow`` this hands over many small groups at once. The caller bounds their size.
    """

    def grouped(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return batch, arrays.group_offsets(*(batch[key].to_numpy() for key in keys))

    unfinished: list[pa.RecordBatch] = []
    for part in iter_text_slices(batches, column=column):
        batch, offsets = grouped(pa.concat_batches([*unfinished, part]))
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
        unfinished = [batch[offsets[-2] :]]
    yield from map(grouped, unfinished)


def coalesce_batches(
    parts: Iterable[Sequence[np.ndarray]], most_rows: int
) -> Iterator[Columns]:
    """Columns joined end to end, until the first of them has about so many rows."""
    held, size = [], 0
    for columns in parts:
        held.append(columns)
        size += len(columns[0])
        if size >= most_rows:
            yield map(np.concatenate, zip(*held))
            held, size = [], 0
    if size:
        yield map(np.concatenate, zip(*held))


def iter_partial_sum_batches(
    parts: Iterable[pa.Table], most_rows: int = 1 << 20
) -> Iterator[Columns]:
    """The :func:`partial_sums` of some tables, in batches for a task to yield."""
    for table in iter_partial_sums(parts, most_rows):
        yield from (batch.columns for batch in table.to_batches())


def iter_partial_sums(
    parts: Iterable[pa.Table], most_rows: int = 1 << 20
) -> Iterator[pa.Table]:
    """Add up the last column of tables by all their others, holding about so many rows at most."""

    def add_up(tables: list[pa.Table]) -> pa.Table:
        *keys, value = names = tables[0].column_names
        groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
        return groups.aggregate([(value, "sum")]).rename_columns(names)

    held: list[pa.Table] = []
    for part in parts:
        held.append(part)
        if sum(map(len, held)) >= most_rows:
            held = [add_up(held)]
            if 2 * len(held[0]) >= most_rows:
                yield held.pop()
    if held:
        yield add_up(held)


def _slice_by_bytes(array: pa.Array, slice_bytes: int) -> Iterator[slice]:
    if pa.types.is_struct(array.type):
        array = array.field(0)
    measure = pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    sizes = measure(array).fill_null(0).to_numpy().astype(np.int64)
    firsts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    return map(slice, firsts.tolist(), [*firsts[1:].tolist(), len(array)])


def _prepare_workers() -> None:
    """Let Python workers import this library even if it is not installed, and send them less.

    Spark's batches of 64 MB leave buffers of several times that size outside the heap, in the JVM
    and in each worker. The limit is read when a query runs, so unless set, it is set here for good.
    """
    spark = SparkSession.active()
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(4 * SLICE_BYTES))
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
