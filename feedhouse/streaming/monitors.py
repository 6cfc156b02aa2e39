"""Streaming counters over warehouse loads. There is no watermark, so late rows are never dropped."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedhouse import schemas
from feedhouse.functions.event_types import WAREHOUSE_TYPES
from feedhouse.functions.times import HOUR, date_of, hour_floor
from feedhouse.operators.joins import fits_broadcast
from feedhouse.operators.key_ranges import filter_by_key_ranges
from feedhouse.operators.merge import add_to_counts
from feedhouse.operators.sliding import SlidingWindows
from feedhouse.session import setting
from feedhouse.sources.tables import StagedWrite, Table
from feedhouse.sources.workspace import Materializer, ScratchSpace


def load_counters(source: DataFrame) -> DataFrame:
    """Compute volume, data quality and lateness metrics per hourly load, in streaming or batch."""
    event_time = col("created_at_ts")
    load_hour = hour_floor(col("loaded_at"))
    is_incomplete = greatest(*(isnull(name) for name in schemas.FLAT_EVENT.names))
    return source.groupBy(load_hour.alias("load_hour")).agg(
        count("*").alias("loaded_rows"),
        count_if(is_incomplete).alias("incomplete_rows"),
        count_if(~col("type").isin(*WAREHOUSE_TYPES)).alias("unaccepted_rows"),
        count_if(event_time < load_hour - lit(HOUR)).alias("late_rows"),
        count_if(event_time > col("loaded_at")).alias("future_rows"),
        F.max(event_time).alias("newest_event"),
    )


def load_counters_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of :func:`load_counters`."""
    categories = ("loaded", "incomplete", "unaccepted", "late", "future")
    count_fields = {f"{category}_rows": schemas.LONG for category in categories}
    schema = schemas.columns(
        load_hour=schemas.TIMESTAMP_NTZ,
        **count_fields,
        newest_event=schemas.TIMESTAMP_NTZ,
    )
    return Table(spark, path, schema)


def keep_load_counters_current(source: DataFrame, counters: Table) -> DataStreamWriter:
    """Overwrite the counters table after each micro-batch. Streaming state is one row per hour."""
    writer = load_counters(source).writeStream.outputMode("complete")
    return writer.foreachBatch(lambda batch_df, _: counters.overwrite(batch_df))


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the number of shuffle partitions.

    Start streams with few groups in this context, since each shuffle partition gets a state store.
    """
    return setting(spark, "spark.sql.shuffle.partitions", "2")


@dataclass(frozen=True)
class DistinctCounter:
    """Exact counts of distinct ``member`` values per ``group`` and event-time window.

    Without a watermark, every member must be retained indefinitely, so members are stored in a
    table partitioned by day instead of in streaming state. Each micro-batch looks up its members
    in that table, increments the counts for those new to a window, and stores them. Counts are
    never recomputed.
    """

    group: str
    member: str
    windows: SlidingWindows
    at_least: int = 1

    def current(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the counts for windows with ``at_least`` or more distinct members."""
        counts_df = self.counts_table(spark, folder).recovered_rows()
        return counts_df.filter(col("members") >= self.at_least).drop("updated_by")

    def counts_table(self, spark: SparkSession, folder: str) -> Table:
        """Return the table of distinct member counts per group and ``window_start``."""
        key_fields = {self.group: schemas.TEXT, "window_start": schemas.TIMESTAMP_NTZ}
        schema = schemas.columns(
            **key_fields, members=schemas.LONG, updated_by=schemas.TEXT
        )
        return _day_partitioned_table(spark, f"{folder}/counts", schema)

    def marks_table(self, spark: SparkSession, folder: str) -> Table:
        """Return the table of bitmasks recording which windows each member appeared in."""
        key_fields = {self.group: schemas.TEXT, self.member: schemas.TEXT}
        schema = schemas.columns(**key_fields, block=schemas.LONG, marks=schemas.LONG)
        return _day_partitioned_table(spark, f"{folder}/marks", schema, self.member)

    def keep_current(self, source: DataFrame, folder: str) -> DataStreamWriter:
        """Update the counts and marks tables under ``folder`` from a stream of flattened events."""
        marks = self.marks_table(source.sparkSession, folder)
        counts = self.counts_table(source.sparkSession, folder)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = marks.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with ScratchSpace(marks.spark) as scratch, StagedWrite(
                marks
            ) as staged_write:
                new_marks = staged_write.draft.append(
                    self._unseen(batch_df, marks, scratch.keep)
                )
                increments_df = self.windows.count(
                    new_marks.read(), [self.group, "day"], self.member
                )
                batch_tag = f"{query_id}/{batch_id}"
                add_to_counts(
                    counts,
                    increments_df,
                    "members",
                    batch_tag,
                    touched=new_marks.partitions(),
                )
                staged_write.commit()

        events_df = source.select(self.group, self.member, "created_at_ts").dropna()
        day = date_of(self.windows.start_of(col("block")))
        marks_df = self.windows.mark(events_df, "created_at_ts").withColumn("day", day)
        return marks_df.writeStream.foreachBatch(process_batch)

    def _unseen(
        self, batch_df: DataFrame, marks: Table, keep: Materializer
    ) -> DataFrame:
        """Return one row per group, member and block with the window bits not yet stored."""
        key_cols = [self.group, self.member, "block", "day"]
        batch_marks_df = batch_df.groupBy(*key_cols).agg(bit_or("marks").alias("marks"))
        stored_df = marks.recovered_rows()
        if not marks.exists():
            return batch_marks_df

        batch_marks_df = keep(batch_marks_df)
        stored_df = stored_df.filter(
            marks.in_partitions(marks.partitions_of(batch_marks_df))
        )
        stored_df = filter_by_key_ranges(stored_df, batch_marks_df, self.member)
        # The semi join only filters the stored marks before the shuffle if it is broadcast.
        if fits_broadcast(batch_marks_df.select(*key_cols)):
            stored_df = stored_df.join(batch_marks_df, key_cols, "left_semi")
        incoming_df = batch_marks_df.select(*key_cols, "marks", lit(0).alias("seen"))
        combined_df = incoming_df.union(stored_df.select(*key_cols, lit(0), "marks"))
        new_bits = bit_or("marks").bitwiseAND(bitwise_not(bit_or("seen")))
        return (
            combined_df.groupBy(*key_cols)
            .agg(new_bits.alias("marks"))
            .filter(col("marks") != 0)
        )


# Event counts per hour and type, deduplicated by id so that redelivered events count once.
HOURLY_EVENTS = DistinctCounter("type", "id", SlidingWindows(length=HOUR, slide=HOUR))

# One-hour windows, sliding every 15 minutes, in which a repository has at least three active actors.
REPO_SURGES = DistinctCounter(
    "repo_name", "actor_login", SlidingWindows(length=HOUR, slide=HOUR / 4), at_least=3
)


def _day_partitioned_table(
    spark: SparkSession, path: str, schema: StructType, sort_by: str | None = None
) -> Table:
    return Table(spark, path, schemas.columns(schema, day=schemas.DATE), "day", sort_by)
