"""Shared operator helpers for assigning row ids to documents and joining results back to them.

A document table has an integer ``doc_id``, a string ``text`` and any other columns. Every
operator returns one row per input row and handles edge cases the same way:

- Null text is treated as empty. Texts are never truncated.
- Every row is a separate document, even if it is a duplicate or its id is null. Ties between
  documents are broken by lowest id, with nulls last.
- Other columns pass through. A result column replaces any input column of the same name.
- An empty table produces an empty result with the usual schema.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from feedhouse.session import setting
from feedhouse.sources.workspace import Materializer, ScratchSpace, materialize


def sanitize_text(column: str = "doc.text") -> Column:
    """Replace null text with an empty string and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def pack_doc_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("doc"))


def unpack_doc_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add the result columns, replacing any of the same name."""
    names = df.schema["doc"].dataType.names
    columns = {name.lower(): col("doc")[name].alias(name) for name in names}
    columns |= {name: result.alias(name) for name, result in results.items()}
    return df.select(*columns.values())


def coalesce_zero(column: str) -> Column:
    """Return a count column as a long, defaulting to zero for documents with no result."""
    return coalesce(column, lit(0)).cast("long")


class Corpus:
    """Documents keyed by a unique ``row`` id that increases with ``doc_id``.

    Unique, non-null ids are reused. Otherwise the table is materialized with surrogate keys.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.spark = docs.sparkSession
        self.size, n_distinct_ids = docs.select(
            count("*"), count_distinct("doc_id")
        ).first()
        if self.size == n_distinct_ids:
            self.rows = pack_doc_columns(docs).withColumn(
                "row", col("doc.doc_id").cast("long")
            )
        else:
            # Salt the sort key with the input partition id to avoid skew from many identical rows.
            sort_keys = asc_nulls_last("doc.doc_id"), xxhash64("doc.text"), "task"
            sorted_df = (
                pack_doc_columns(docs)
                .withColumn("task", spark_partition_id())
                .orderBy(*sort_keys)
            )
            row_id = monotonically_increasing_id().alias("row")
            self.rows = materialize(sorted_df.select("doc", row_id))

    @property
    def texts(self) -> DataFrame:
        """The ``row`` id and full sanitized ``text`` of each document."""
        return self.rows.select("row", sanitize_text().alias("text"))

    def beside(self, results_df: DataFrame) -> DataFrame:
        """Left join results to the documents on ``row``. The key is unique, so there is no skew."""
        return self.rows.join(results_df, "row", "left")


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes each step of an operator to shared cluster storage.

    Losing an executor then recomputes only part of one step. Shuffle files are cleaned up after each
    step and the tables on exit, so disk usage depends on the largest step rather than the total.
    Shuffled hash joins replace sort-merge joins when the measured partitions are small enough.
    """
    with (
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        setting(
            spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "128m"
        ),
        ScratchSpace(spark) as scratch,
    ):
        yield scratch.keep
