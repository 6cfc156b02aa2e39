"""Column profiling, reconciliation and integrity checks for the warehouse tables."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, isnull, lit, when

from feedhouse.functions.event_types import fact_category
from feedhouse.functions.times import date_of, hour_floor
from feedhouse.operators.star import build_staging_rows

_VERSION_COLUMNS = (
    "event_id",
    "event_type",
    "actor_login",
    "repo_name",
    "created_at_ts",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null, empty and exact distinct counts and top value frequency."""
    value, count = col("value"), col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return (
        df.select(*(col(name).cast("string") for name in df.columns))
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", value)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == "").alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_value_rows"),
        )
    )


def reconcile(source: DataFrame, staging: DataFrame) -> DataFrame:
    """Return event ids whose distinct versions differ between the source and staging.

    Uses a union and aggregation instead of a join to avoid fan-out on duplicate rows.
    """
    combined_df = (
        build_staging_rows(source)
        .select(*_VERSION_COLUMNS, lit(True).alias("in_source"))
        .union(staging.select(*_VERSION_COLUMNS, lit(False)))
        .filter(col("event_id").isNotNull())
    )
    in_source = col("source_rows") > 0
    in_staging = col("staging_rows") > 0
    per_id_df = (
        combined_df.groupBy(*_VERSION_COLUMNS)
        .agg(
            count_if("in_source").alias("source_rows"),
            count_if(~col("in_source")).alias("staging_rows"),
        )
        .groupBy("event_id")
        .agg(
            bool_and(in_source & in_staging).alias("agrees"),
            F.sum("source_rows").alias("source_rows"),
            F.sum("staging_rows").alias("staging_rows"),
        )
    )
    status = (
        when(~in_staging, "missing_in_staging")
        .when(~in_source, "missing_in_source")
        .otherwise("different")
    )
    return per_id_df.filter(~col("agrees")).select(
        "event_id", status.alias("status"), "source_rows", "staging_rows"
    )


def check_fact_integrity(
    facts: DataFrame, staging: DataFrame, actors: DataFrame, repos: DataFrame
) -> DataFrame:
    """Count fact rows with orphan keys, null names or inconsistent derived columns, per day."""
    event_time = col("created_at_ts")
    row_checks_df = facts.groupBy("event_day").agg(
        F.count("*").alias("fact_rows"),
        count_if(isnull("actor_login") | isnull("repo_name")).alias("null_names"),
        count_if(
            ~col("event_category").eqNullSafe(fact_category(col("event_type")))
        ).alias("wrong_categories"),
        count_if(
            ~col("event_day").eqNullSafe(date_of(event_time))
            | ~col("event_hour").eqNullSafe(hour_floor(event_time))
        ).alias("wrong_times"),
    )
    orphans = {
        "orphan_actors": _count_unmatched_keys(facts, actors, "actor_login"),
        "orphan_repos": _count_unmatched_keys(facts, repos, "repo_name"),
        "not_staged": _count_unmatched_keys(facts, staging, "event_id"),
    }
    orphan_dfs = [
        df.select("event_day", col("count").alias(name)) for name, df in orphans.items()
    ]
    counts_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        orphan_dfs,
        row_checks_df,
    )
    metrics = ("fact_rows", "null_names", *orphans, "wrong_categories", "wrong_times")
    return (
        counts_df.fillna(0)
        .groupBy("event_day")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def _count_unmatched_keys(
    facts: DataFrame, reference_df: DataFrame, join_key: str
) -> DataFrame:
    """Count rows per day for each key not in ``reference_df``, pre-aggregating to avoid skew."""
    key_counts_df = (
        facts.filter(col(join_key).isNotNull()).groupBy("event_day", join_key).count()
    )
    return key_counts_df.join(
        reference_df.select(join_key).distinct(), join_key, "left_anti"
    )
