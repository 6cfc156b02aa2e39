"""Merge batches into data lake tables by key, without a transactional table format.

Insert-only partitions are never rewritten: new rows are appended as new files. Every merge can
be retried after a failure without losing rows or duplicating non-null keys.
"""

from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from feedhouse.operators.joins import fits_broadcast, lookup_join
from feedhouse.operators.key_ranges import filter_by_key_ranges
from feedhouse.operators.versions import DeduplicationRule
from feedhouse.sources.tables import Partition, StagedWrite, Table
from feedhouse.sources.workspace import Materializer, ScratchSpace


def delete_insert(
    table: Table,
    batch: DataFrame,
    key: str,
    *,
    replacing: Collection[Partition] = (),
    deleting: DataFrame | None = None,
) -> None:
    """Delete the stored rows whose key is in the batch, then insert every batch row.

    Null keys never match, and duplicates within the batch are kept. Stored rows in the
    ``replacing`` partitions or with a key in ``deleting`` are also deleted. The table is created
    if it does not exist.
    """
    if not table.exists():
        table.revise(batch)
        return

    with StagedWrite(table) as staged_write:
        keys = staged_write.draft.append(batch).read().select(key)
        keys = keys if deleting is None else keys.union(deleting.select(key))
        stored_df = table.read().filter(~table.in_partitions(replacing))
        stale_partitions = _find_matching_partitions(
            table, filter_by_key_ranges(stored_df, keys, key), keys, key
        )
        if stale_partitions:
            _copy_retained_rows(
                stored_df.filter(table.in_partitions(stale_partitions)),
                keys,
                staged_write,
            )
        staged_write.commit(replacing=stale_partitions | set(replacing))


def read_matching_rows(
    table: Table, batch: DataFrame, key: str, keep: Materializer | None = None
) -> DataFrame:
    """Return stored rows whose key is in the batch, reading full rows only in matching partitions.

    With ``keep``, a large batch is first reduced to the keys already in the table, which are
    materialized and reused by both joins.
    """
    stored_df = table.recovered_rows()
    if not fits_broadcast(stored_df):
        stored_df = filter_by_key_ranges(stored_df, batch, key)
        if keep and not fits_broadcast(batch.select(key)):
            batch = keep(_find_common_keys(stored_df, batch, key))
        stored_df = stored_df.filter(
            table.in_partitions(_find_matching_partitions(table, stored_df, batch, key))
        )
    return lookup_join(stored_df, batch, key, "left_semi").select(*stored_df.columns)


def find_missing_or_duplicate_keys(
    df: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return distinct non-null keys missing or duplicated in the dimension, with ``matches``."""
    source_keys = df.filter(col(key).isNotNull()).select(
        key, lit(False).alias("is_stored")
    )
    stored_keys = dimension.select(key, lit(True).alias("is_stored"))
    return (
        source_keys.union(stored_keys)
        .groupBy(key)
        .agg(
            count_if("is_stored").alias("matches"),
            bool_and("is_stored").alias("is_unused"),
        )
        .filter(~col("is_unused") & (col("matches") != 1))
        .select(key, "matches")
    )


def merge_keys(table: Table, df: DataFrame, key: str) -> None:
    """Upsert the distinct non-null keys of ``df`` into a table that has only the key column.

    Keys already stored exactly once would be no-op updates and are skipped, so a typical run
    appends a few new keys and does not rewrite the table.
    """
    delete_insert(
        table, find_missing_or_duplicate_keys(df, table.recovered_rows(), key), key
    )


def compute_version_changes(
    table: Table,
    batch: DataFrame,
    rule: DeduplicationRule,
    revoked_keys: DataFrame | None = None,
    *,
    rivals: DataFrame | None = None,
) -> DataFrame:
    """Return the changes needed to keep the best version, stored or new, of each batch key.

    The table has one row per key. ``previous`` is that row, or null for a new key. Stored versions
    of ``revoked_keys`` are not candidates; such a key is marked ``is_deleted`` if absent from the
    batch. Pass the stored rows for all these keys as ``rivals`` if they have already been read.
    """
    columns, key = table.schema.names, rule.key

    def tag_versions(df: DataFrame, role: str) -> DataFrame:
        return df.select(
            key, lit(role).alias("role"), rule.version(columns).alias("version")
        )

    def select_best_version(condition: Column) -> Column:
        return rule.extreme(when(condition, col("version")))

    incoming_df = tag_versions(batch, "new")
    if revoked_keys is not None:
        incoming_df = incoming_df.union(
            revoked_keys.select(key, lit("revoked"), lit(None))
        )
    if rivals is None:
        rivals = read_matching_rows(table, incoming_df, key)
    role = col("role")
    versions = (
        incoming_df.union(tag_versions(rivals, "stored"))
        .groupBy(key)
        .agg(
            select_best_version(role == "new").alias("new"),
            select_best_version(role == "stored").alias("previous"),
            rule.extreme(col("version")).alias("best"),
            bool_or(role == "revoked").alias("is_revoked"),
        )
        .withColumn("best", when(col("is_revoked"), col("new")).otherwise(col("best")))
    )
    changed_df = versions.filter(~col("best").eqNullSafe(col("previous")))
    flat_df = changed_df.select(
        key, "best.*", "previous", isnull("best").alias("is_deleted")
    )
    return flat_df.select(*columns, "previous", "is_deleted")


def apply_changes(
    table: Table, changes: DataFrame, key: str, *, rivals: DataFrame | None = None
) -> None:
    """Apply changes from :func:`compute_version_changes`, using ``previous`` to locate old rows.

    Changes without deletes are read only once if the matching stored rows are passed as
    ``rivals``: the rows to replace are then those whose key appears in the staged data.
    """
    with ScratchSpace(table.spark) as scratch, StagedWrite(table) as staged_write:
        staging_table = staged_write.draft.append(changes.filter(~col("is_deleted")))
        if rivals is None:
            replaced_df = changes.filter(col("previous").isNotNull()).select(
                key, "previous.*"
            )
        else:
            unused_cols = set(rivals.columns) - {key, table.partition_by}
            replaced_df = scratch.keep(
                rivals.drop(*unused_cols).join(staging_table.read().select(key), key)
            )
        stale_partitions = table.partitions_of(replaced_df)
        if stale_partitions:
            affected_df = table.read().filter(table.in_partitions(stale_partitions))
            _copy_retained_rows(affected_df, replaced_df.select(key), staged_write)
        staged_write.commit(replacing=stale_partitions)


def add_to_counts(
    table: Table,
    steps: DataFrame,
    count: str,
    batch_id: str,
    keep: Materializer | None = None,
    *,
    touched: Collection[Partition] | None = None,
) -> DataFrame | None:
    """Idempotently apply per-group deltas to the stored counts.

    ``steps`` holds one delta row per group, in the table's schema. ``updated_by`` records the last
    ``batch_id`` that changed a row, so a batch retried after a failure is not applied twice. Groups
    that reach zero are deleted, and only the ``touched`` partitions are read and written. These
    must cover every delta; passing them avoids an extra scan of ``steps``.

    With ``keep``, the changed groups are returned with their ``old`` and ``new`` values. Without
    it only the table is written, so the old values are no longer available.
    """
    group_cols = [
        name for name in table.schema.names if name not in (count, "updated_by")
    ]
    steps = steps.select(*group_cols, col(count).alias("step")).filter(col("step") != 0)
    if touched is None:
        steps = keep(steps) if keep else steps
        touched = table.partitions_of(steps)
    stored_df = table.recovered_rows().filter(table.in_partitions(touched))

    old_count = coalesce(count, lit(0))
    needs_update = col("step").isNotNull() & ~col("updated_by").eqNullSafe(batch_id)
    new_count = when(needs_update, greatest(old_count + col("step"), lit(0))).otherwise(
        old_count
    )
    updated_by = (
        when(needs_update, batch_id).otherwise(col("updated_by")).alias("updated_by")
    )
    joined_df = stored_df.join(steps, group_cols, "full")
    counts = joined_df.select(
        *group_cols, old_count.alias("old"), new_count.alias("new"), updated_by
    )
    counts = keep(counts) if keep else counts
    table.revise(
        counts.filter(col("new") > 0).withColumnRenamed("new", count), replacing=touched
    )
    return counts.filter(col("old") != col("new")).drop("updated_by") if keep else None


def upsert_best_versions(
    table: Table, batch: DataFrame, rule: DeduplicationRule
) -> None:
    """Upsert a batch, keeping the best version of each key regardless of batch arrival order."""
    if not table.exists():
        table.revise(rule.choose(batch))
        return
    with ScratchSpace(table.spark) as scratch:
        # Spark cannot prune a micro-batch's columns, so each key scan would reread it in full.
        keys = batch.select(rule.key).persist(StorageLevel.DISK_ONLY)
        try:
            matched_df = scratch.keep(
                read_matching_rows(table, keys, rule.key, scratch.keep)
            )
        finally:
            keys.unpersist()
        changes = compute_version_changes(table, batch, rule, rivals=matched_df)
        apply_changes(table, changes, rule.key, rivals=matched_df)


def _find_common_keys(stored_df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys in both inputs. Duplicates are combined before the shuffle."""
    keys = stored_df.select(key, lit(True).alias("is_stored")).union(
        batch.select(key, lit(False))
    )
    is_shared = bool_or("is_stored") & ~bool_and("is_stored")
    return (
        keys.groupBy(key)
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select(key)
    )


def _find_matching_partitions(
    table: Table, stored_df: DataFrame, batch: DataFrame, key: str
) -> set[Partition]:
    """Find partitions with a batch key. Keys can move, so the key column is scanned in all."""
    unused_cols = set(stored_df.columns) - {key, table.partition_by}
    return table.partitions_of(
        lookup_join(stored_df.drop(*unused_cols), batch, key, "left_semi")
    )


def _copy_retained_rows(
    df: DataFrame, deleted_keys: DataFrame, staged_write: StagedWrite
) -> None:
    """Stage the retained rows. A broadcast join preserves partitioning, so needs no rebalance."""
    retained_df = lookup_join(df, deleted_keys, deleted_keys.columns, "left_anti")
    staged_write.draft.append(retained_df, rebalance=not fits_broadcast(deleted_keys))
