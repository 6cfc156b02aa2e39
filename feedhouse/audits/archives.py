"""Audits of the downloaded archives."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lag,
    lit,
    map_entries,
    map_keys,
    struct,
    when,
)

from feedhouse.functions.strict_json import json_type, member
from feedhouse.functions.times import HOUR, time_bucket_index, time_bucket_start
from feedhouse.operators.contract import (
    validate_fetches,
    parse_lines,
    parse_valid_records,
)
from feedhouse.operators.joins import lookup_join
from feedhouse.sources.workspace import materialize

_JSON_OBJECT_TYPE = "map<string, variant>"


def find_coverage_gaps(verdicts: DataFrame) -> DataFrame:
    """Return each maximal range of consecutive hours with no accepted fetch, for refetching.

    Includes hours that were never attempted, between the first and last attempted hour.
    """
    hourly_df = verdicts.groupBy(
        time_bucket_index(col("archive_hour"), HOUR).alias("hour")
    ).agg(
        bool_or(col("verdict") == "accepted").alias("is_covered"),
        count("*").alias("attempts"),
        count_if(col("verdict") == "rejected").alias("rejected_files"),
    )

    # An unpartitioned window is safe: one row per hour, under 9,000 a year regardless of file size.
    preceding_window = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    covered_hour = when(col("is_covered"), col("hour"))

    def sum_uncovered(column: str) -> Column:
        return F.sum(when(col("is_covered"), 0).otherwise(col(column))).alias(column)

    ranges_df = (
        hourly_df.withColumn("after", F.max(covered_hour).over(preceding_window))
        .groupBy("after")
        .agg(
            coalesce(col("after") + 1, F.min("hour")).alias("first"),
            coalesce(F.max(covered_hour) - 1, F.max("hour")).alias("last"),
            sum_uncovered("attempts"),
            sum_uncovered("rejected_files"),
        )
    )
    return ranges_df.filter(col("first") <= col("last")).select(
        time_bucket_start(col("first"), HOUR).alias("first_hour"),
        time_bucket_start(col("last"), HOUR).alias("last_hour"),
        (col("last") - col("first") + 1).alias("hours"),
        "attempts",
        "rejected_files",
    )


def diff_replaced_files(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the ids kept, added and dropped whenever an hour's accepted file is replaced.

    Landing keeps only the latest file per hour, so dropped ids are silently removed from bronze.
    """
    hour_window = Window.partitionBy("archive_hour")
    retried_df = fetches.withColumn("attempts", count("*").over(hour_window)).filter(
        "attempts > 1"
    )
    lines = lookup_join(lines, retried_df, "fetch_id", "left_semi")
    fetch_order_window = hour_window.orderBy("fetched_at", "fetch_id")
    replacement_keys = ["archive_hour", "old_fetch_id", "new_fetch_id"]
    replacements_df = materialize(
        validate_fetches(retried_df, lines)
        .filter(col("verdict") == "accepted")
        .select("archive_hour", lag("fetch_id").over(fetch_order_window), "fetch_id")
        .toDF(*replacement_keys)
        .dropna()
        .withColumn("fetch_id", explode(array("old_fetch_id", "new_fetch_id")))
    )

    ids_df = lookup_join(
        parse_valid_records(lines, "fetch_id").select("fetch_id", "id"),
        replacements_df,
        "fetch_id",
    )
    is_event = col("id").isNotNull()
    in_old, in_new = col("in_old"), col("in_new")
    return (
        # Null-id placeholder rows ensure a replacement is reported even if both files are empty.
        ids_df.unionByName(replacements_df, allowMissingColumns=True)
        .groupBy(*replacement_keys, "id")
        .agg(
            bool_or(is_event & (col("fetch_id") == col("old_fetch_id"))).alias(
                "in_old"
            ),
            bool_or(is_event & (col("fetch_id") == col("new_fetch_id"))).alias(
                "in_new"
            ),
        )
        .groupBy(*replacement_keys)
        .agg(
            count_if(in_old & in_new).alias("kept_ids"),
            count_if(~in_old & in_new).alias("added_ids"),
            count_if(in_old & ~in_new).alias("dropped_ids"),
        )
    )


def build_key_inventory(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Count lines per key path (up to two levels) and JSON type, with first and last hour seen."""
    # A path can only repeat within a line if a key contains a dot. Group those lines individually
    # to avoid double counting.
    has_dot = array_join(map_keys("document"), "").contains(".")
    dotted_line = when(has_dot, col("line_no")).alias("dotted_line")
    line_count = when(isnull("dotted_line"), count("*")).otherwise(1)
    per_file_df = (
        parse_lines(lines)
        .filter("is_json")
        .withColumn("document", member(as_type=_JSON_OBJECT_TYPE))
        .select("fetch_id", dotted_line, "document")
        .select(
            "fetch_id", "dotted_line", explode("document").alias("top_key", "top_value")
        )
        .select("*", inline(_flatten_json_entries(col("top_value"))))
        .withColumn("path", concat_ws(".", "top_key", "key"))
        .groupBy(
            "fetch_id",
            "dotted_line",
            "path",
            json_type(col("value")).alias("json_type"),
        )
        .agg(line_count.alias("lines"))
    )
    return (
        lookup_join(per_file_df, fetches, "fetch_id")
        .groupBy("path", "json_type")
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("archive_hour").alias("first_hour"),
            F.max("archive_hour").alias("last_hour"),
        )
    )


def _flatten_json_entries(value: Column) -> Column:
    """Return (``key``, ``value``) entries for the value itself (null key) and any members."""
    root_entry = struct(lit(None).cast("string").alias("key"), value.alias("value"))
    child_entries = map_entries(value.try_cast(_JSON_OBJECT_TYPE))
    return concat(array(root_entry), coalesce(child_entries, array()))
