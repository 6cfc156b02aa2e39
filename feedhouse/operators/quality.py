"""Declarative data quality checks that can report results, list failures, or fail a job."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)


class QualityError(ValueError):
    """Raised when a table fails required data quality checks."""


@dataclass(frozen=True)
class RowCheck:
    """A check that counts the rows whose column value matches the ``fails`` predicate."""

    name: str
    column: str
    fails: Callable[[Column], Column]

    @property
    def label(self) -> str:
        """The column alias for this check, unique within a suite."""
        return f"{self.name}_{self.column}"

    def tally(self) -> Column:
        """Return an aggregate expression that counts the failing rows."""
        return count_if(self.fails(col(self.column))).alias(self.label)


@dataclass(frozen=True)
class ValueCheck:
    """A check that sums ``failures(value, occurrences)`` over a column's distinct values."""

    name: str
    column: str
    failures: Callable[[Column, Column], Column]
    expects_few_values: bool = False

    def per_value(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return each distinct ``value`` with its ``occurrences`` and ``failures`` counts."""
        value_counts = df.groupBy(col(self.column).alias("value")).agg(
            F.count("*").alias("occurrences"), *aggregates
        )
        failures = self.failures(col("value"), col("occurrences")).cast("long")
        return value_counts.withColumn("failures", failures)


def not_null(column: str) -> RowCheck:
    """Build a check that counts rows with a null value."""
    return RowCheck("not_null", column, isnull)


def allowed_values(column: str, values: Collection[str]) -> RowCheck:
    """Build a check that counts rows with a value not in ``values``, ignoring nulls."""
    return RowCheck("allowed_values", column, lambda value: ~value.isin(*values))


def accepted_values(column: str, values: Collection[str]) -> ValueCheck:
    """Build a check that counts distinct values not in ``values``, ignoring nulls."""
    return ValueCheck(
        "accepted_values", column, lambda value, _: ~value.isin(*values), True
    )


def unique(column: str) -> ValueCheck:
    """Build a check that counts distinct values occurring more than once, ignoring nulls."""
    return ValueCheck(
        "unique", column, lambda value, count: value.isNotNull() & (count > 1)
    )


def one_row_per(column: str) -> ValueCheck:
    """Build a check that counts duplicate rows after the first for each value, including null."""
    return ValueCheck("unique", column, lambda _, count: count - 1)


@dataclass(frozen=True)
class CheckSuite:
    """The data quality checks for one table.

    Each value check scans its column and pre-aggregates before the shuffle, so skewed values add
    no extra cost. All row checks share a single scan, reusing that of a low-cardinality value
    check if there is one.
    """

    name: str
    checks: tuple[RowCheck | ValueCheck, ...]

    def report(self, df: DataFrame) -> DataFrame:
        """Return one row per check, with the table's ``row_count``, ``failures`` and ``passed``."""
        self._require_columns(df)
        pending = [check for check in self.checks if isinstance(check, RowCheck)]
        results = []
        for check in self.checks:
            if isinstance(check, ValueCheck):
                shared_scan_checks, pending = (
                    (pending, []) if check.expects_few_values else ([], pending)
                )
                value_counts = check.per_value(
                    df, *map(RowCheck.tally, shared_scan_checks)
                )
                results.append(
                    _aggregate_outcomes(
                        value_counts,
                        shared_scan_checks,
                        _build_outcome(check, _sum_or_zero("failures")),
                    )
                )
        if pending:
            aggregates = F.count("*").alias("occurrences"), *map(
                RowCheck.tally, pending
            )
            results.append(_aggregate_outcomes(df.select(*aggregates), pending))
        return (
            reduce(DataFrame.unionByName, results)
            .select("row_count", inline("outcomes"))
            .select("check_name", "column_name", "row_count", "failures")
            .withColumn("passed", col("failures") == 0)
        )

    def enforce(self, df: DataFrame) -> int:
        """Return the row count, or raise :class:`QualityError` listing every failed check."""
        outcomes = self.report(df).collect()
        self._raise_for(
            [(row.check_name, row.column_name, row.failures) for row in outcomes]
        )
        return outcomes[0].row_count

    def enforce_during(
        self, df: DataFrame, action: Callable[[DataFrame], object]
    ) -> int:
        """Enforce row checks like :meth:`enforce`, using metrics observed while ``action`` runs."""
        self._require_columns(df)
        observation = Observation()
        row_count = F.count("*").alias("rows")
        action(df.observe(observation, row_count, *map(RowCheck.tally, self.checks)))
        # Spark prunes plan nodes that produce no rows, discarding their observed metrics too.
        if not (metrics := _get_observed_metrics(observation)).get("rows"):
            return self.enforce(df)
        self._raise_for(
            [(check.name, check.column, metrics[check.label]) for check in self.checks]
        )
        return metrics["rows"]

    def failing_rows(self, df: DataFrame, check_name: str) -> DataFrame:
        """Return the rows that fail the named row check, once per failing ``column_name``."""
        failed_columns = [
            when(check.fails(col(check.column)), check.column)
            for check in self.checks
            if check.name == check_name
        ]
        return df.withColumn(
            "column_name", explode(array_compact(array(*failed_columns)))
        )

    def failing_values(self, df: DataFrame, check_name: str) -> DataFrame:
        """Return each ``value`` that fails the named value check, with its ``occurrences``."""
        results = [
            check.per_value(df).withColumn("column_name", lit(check.column))
            for check in self.checks
            if check.name == check_name
        ]
        return reduce(DataFrame.unionByName, results).filter(col("failures") > 0)

    def _require_columns(self, df: DataFrame) -> None:
        missing = sorted({check.column for check in self.checks} - set(df.columns))
        if missing:
            raise QualityError(f"{self.name}: missing column {', '.join(missing)}")

    def _raise_for(self, outcomes: list[tuple[str, str, int]]) -> None:
        failed = [
            f"{name} on {column} ({count})" for name, column, count in outcomes if count
        ]
        if failed:
            raise QualityError(f"{self.name}: failed {', '.join(failed)}")


def _get_observed_metrics(observation: Observation) -> dict[str, int]:
    try:
        return observation.get
    except Py4JJavaError:
        return {}


def _aggregate_outcomes(
    counts: DataFrame, row_checks: Sequence[RowCheck], *outcomes: Column
) -> DataFrame:
    row_outcomes = (
        _build_outcome(check, _sum_or_zero(check.label)) for check in row_checks
    )
    return counts.select(
        _sum_or_zero("occurrences").alias("row_count"),
        array(*outcomes, *row_outcomes).alias("outcomes"),
    )


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))


def _build_outcome(check: RowCheck | ValueCheck, failures: Column) -> Column:
    return struct(
        lit(check.name).alias("check_name"),
        lit(check.column).alias("column_name"),
        failures.alias("failures"),
    )
