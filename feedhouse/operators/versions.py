"""Deterministic deduplication of rows by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from feedhouse.operators.joins import lookup_join
from feedhouse.operators.repetition import repeat_rows
from feedhouse.sources.workspace import materialize


@dataclass(frozen=True)
class DeduplicationRule:
    """A rule that keeps the minimum or maximum row per key, compared by the ``order`` columns.

    Uses an aggregation rather than a ranking window. The result is independent of input order,
    and duplicates are combined map-side before the shuffle.
    """

    key: str
    order: tuple[str, ...]
    extreme: Callable[[Column], Column]

    def version(self, columns: Sequence[str]) -> Column:
        """Pack the non-key columns into a struct that sorts by the ``order`` columns first."""
        other_cols = [
            name for name in columns if name != self.key and name not in self.order
        ]
        return struct(*self.order, *other_cols)

    def choose(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key."""
        selected_version = self.extreme(self.version(df.columns)).alias("best")
        return (
            df.groupBy(self.key)
            .agg(selected_version)
            .select(self.key, "best.*")
            .select(*df.columns)
        )

    def losers(self, df: DataFrame) -> DataFrame:
        """Return the duplicate rows that :meth:`choose` drops. Keys must not be null.

        ``exceptAll`` is equivalent, but materializes all duplicates of a row in one task's memory.
        """
        duplicate_keys = df.groupBy(self.key).count().filter(col("count") > 1)
        duplicate_rows = lookup_join(
            df, materialize(duplicate_keys), self.key, "left_semi"
        )
        version_counts = materialize(duplicate_rows.groupBy(*df.columns).count())
        retained_rows = self.choose(version_counts.drop("count")).withColumn(
            "count", lit(-1)
        )
        dropped_counts = (
            version_counts.union(retained_rows)
            .groupBy(*df.columns)
            .agg(F.sum("count").alias("count"))
        )
        return repeat_rows(dropped_counts, "count").select(*df.columns)
