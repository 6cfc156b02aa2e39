"""Lake tables: plain folders of Parquet files that any Spark job can read.

A table supports one writer at a time. If a write is interrupted, the table is either complete and
readable, or detectably incomplete and recovered by the next write.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from feedhouse.session import run_concurrently, setting, get_shuffle_partitions
from feedhouse.sources.locations import Location, TemporaryFolder

log = logging.getLogger(__name__)

# A partition column value as a string; None represents the null partition.
Partition = str | None
# Wildcard for all partitions, and the only partition of an unpartitioned table.
WHOLE_TABLE = "*"

# With fewer shuffle partitions, several days would hash to one task while other tasks sit idle.
_MIN_SHUFFLE_PARTITIONS = 128

_NULL_PARTITION_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_DRAFT_FOLDER = "rows"
_REPLACED_MANIFEST = "replaced.json"
_EMPTIED_MARKER = "emptied"
_APPLIED_MARKER = "applied"
_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class IncompleteTableError(RuntimeError):
    """Raised when a table was never written or its last write did not finish."""


@contextmanager
def gathered_by_folder(rows: DataFrame, *folders: str) -> Iterator[DataFrame]:
    """Yield ``rows`` rebalanced by the partition columns ``folders``, to be written inside the block.

    Each partition gets few files, but large partitions are split. Even small inputs are spread
    across all cores, because opening the files dominates their cost.
    """
    spark = rows.sparkSession
    num_partitions = max(get_shuffle_partitions(spark), _MIN_SHUFFLE_PARTITIONS)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"):
        yield rows.hint("rebalance", num_partitions, *folders)


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, optionally partitioned by a date or string column.

    Writes to a partitioned table ``rebalance`` their rows, so each day is written to few files and
    a day too large for one task is split. Rows read from a table with the same partitioning can
    skip this shuffle. Each file is sorted by ``sort_by``, so lookups on that column skip most
    Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    sort_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has been created, in which case later runs merge into it."""
        return self._is_written() or bool(self._pending_revisions())

    def read(self) -> DataFrame:
        """Read all rows, raising :class:`IncompleteTableError` rather than returning partial data."""
        if not self._is_written() or self._pending_revisions():
            raise IncompleteTableError(
                f"{self.path} is missing or its last write did not finish"
            )
        return self._load(self.path)

    def recovered_rows(self) -> DataFrame:
        """Recover and read the table for a merge, returning no rows if it was never created."""
        self.recover()
        if not self._is_vacant():
            return self.read()
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_columns).limit(0)

    def files(self) -> DataFrame:
        """Return the ``partition``, ``file_path`` and ``file_size`` of each non-empty data file."""
        metadata_columns = ("_metadata.file_path", "_metadata.file_size")
        return (
            self.read()
            .select(self.partition.alias("partition"), *metadata_columns)
            .distinct()
        )

    def overwrite(self, rows: DataFrame, *, rebalance: bool = True) -> Table:
        """Create or overwrite the table. Existing rows are kept until all new rows are staged."""
        self.recover()
        if self._is_vacant():
            self._write(rows, "overwrite", rebalance=rebalance)
        else:
            self.revise(rows, [WHOLE_TABLE], rebalance=rebalance)
        return self

    def revise(
        self,
        rows: DataFrame,
        replacing: Collection[Partition] = (),
        *,
        rebalance: bool = True,
    ) -> None:
        """Stage and commit rows, replacing the given partitions. The rows may come from this table."""
        with StagedWrite(self) as staged_write:
            staged_write.draft.append(rows, rebalance=rebalance)
            staged_write.commit(replacing)

    def append(self, rows: DataFrame, *, rebalance: bool = True) -> Table:
        """Append rows without staging. An interrupted write may leave partial data."""
        self.recover()
        self._write(rows, "append", rebalance=rebalance)
        return self

    def recover(self) -> None:
        """Finish applying any revision committed by an interrupted run."""
        for folder in self._pending_revisions():
            log.warning(
                "Finishing %s, left by a stopped run; it can then be removed",
                folder.uri,
            )
            self._apply(folder)
            (folder / _APPLIED_MARKER).write_text("")

    @property
    def partition(self) -> Column:
        """A column expression for each row's partition value."""
        return (
            col(self.partition_by).cast("string")
            if self.partition_by
            else lit(WHOLE_TABLE)
        )

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Return a partition-pruning predicate that never evaluates to null."""
        non_null_values = sorted(value for value in partitions if value is not None)
        partition = self.partition
        return when(partition.isNull(), None in partitions).otherwise(
            partition.isin(non_null_values)
        )

    def partitions(self) -> set[Partition]:
        """List partitions from their folder names, including empty ones, without reading files."""
        if not self.partition_by:
            return {WHOLE_TABLE}
        name_parts = (
            child.name.partition("=")
            for child in Location(self.spark, self.path).children()
        )
        values = (
            value for column, _, value in name_parts if column == self.partition_by
        )
        return {
            None if value == _NULL_PARTITION_FOLDER else unquote(value)
            for value in values
        }

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of ``rows``, at most one per partition folder."""
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    @property
    def _revisions(self) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}.revisions")

    def _is_written(self) -> bool:
        return Location(self.spark, f"{self.path}/{_SUCCESS_MARKER}").exists()

    def _is_vacant(self) -> bool:
        """Return whether the folder has neither a success marker nor any data files."""
        if self._is_written():
            return False
        children = Location(self.spark, self.path).children()
        return all(child.name.startswith(("_", ".")) for child in children)

    def _pending_revisions(self) -> list[Location]:
        return [
            folder
            for folder in self._revisions.children()
            if (folder / _REPLACED_MANIFEST).exists()
            and not (folder / _APPLIED_MARKER).exists()
        ]

    def _load(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def _write(self, rows: DataFrame, mode: str, *, rebalance: bool) -> None:
        options = {"partitionOverwriteMode": "static", _SUCCESS_MARKER_CONF: "true"}
        with ExitStack() as stack:
            rows = rows.select(*self.schema.names)
            if rebalance and self.partition_by:
                rows = stack.enter_context(gathered_by_folder(rows, self.partition_by))
            if self.sort_by:
                rows = rows.sortWithinPartitions(
                    *filter(None, (self.partition_by, self.sort_by))
                )
            rows.write.options(**options).parquet(self.path, mode, self.partition_by)

    def _empty(self, folder: Location) -> None:
        """Truncate a folder with an empty overwrite, partitioned so that it creates no files."""
        empty_df = self.spark.range(0, 0, 1, 1).withColumn("partition", lit(0))
        options = {"partitionOverwriteMode": "static", _SUCCESS_MARKER_CONF: "false"}
        empty_df.write.options(**options).parquet(folder.uri, "overwrite", "partition")

    def _folder_of(self, partition: Partition) -> str:
        return f"{self.partition_by}={quote(partition or _NULL_PARTITION_FOLDER, safe='+')}"

    def _apply(self, revision: Location) -> None:
        """Apply a committed revision. This is idempotent and safe to retry after a partial run."""
        root = Location(self.spark, self.path)
        staging_folder = revision / _DRAFT_FOLDER
        replaced_partitions = json.loads((revision / _REPLACED_MANIFEST).read_text())
        if replaced_partitions and not (revision / _EMPTIED_MARKER).exists():
            folders = [
                root / self._folder_of(partition) for partition in replaced_partitions
            ]
            folders = (
                [root]
                if WHOLE_TABLE in replaced_partitions
                else filter(Location.exists, folders)
            )
            run_concurrently(
                self.spark, *(partial(self._empty, folder) for folder in folders)
            )
            (revision / _EMPTIED_MARKER).write_text("")

        staged_paths = [
            child
            for child in staging_folder.children()
            if child.name != _SUCCESS_MARKER
        ]
        run_concurrently(
            self.spark, *(partial(child.move_into, root) for child in staged_paths)
        )
        if (staging_folder / _SUCCESS_MARKER).exists():
            (staging_folder / _SUCCESS_MARKER).move_into(root)


class StagedWrite:
    """A change written to an adjacent staging table (``draft``) before the target is modified.

    On commit, replaced partitions are truncated and the staged files are moved in. If the run is
    interrupted midway, :meth:`Table.recover` completes the change from the committed files.
    Uncommitted data is deleted on exit, for example after a failed validation.
    """

    def __init__(self, table: Table) -> None:
        table.recover()
        self._table = table
        self._folder = TemporaryFolder(table._revisions, "revision")
        self.draft = replace(table, path=(self._folder / _DRAFT_FOLDER).uri)

    def __enter__(self) -> StagedWrite:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if not (self._folder / _REPLACED_MANIFEST).exists():
            self._folder.remove()

    def commit(self, replacing: Collection[Partition] = ()) -> None:
        """Commit the staged rows to the table, replacing the given partitions.

        Staged files are moved rather than rewritten, so each row is written only once.
        """
        if self._table._is_vacant():
            replacing = ()
        elif not self._table._is_written() and WHOLE_TABLE not in replacing:
            raise IncompleteTableError(
                f"{self._table.path} holds files but no finished table"
            )
        (self._folder / _REPLACED_MANIFEST).write_text(json.dumps([*replacing]))
        self._table._apply(self._folder)
        self._folder.remove_file(_REPLACED_MANIFEST)
