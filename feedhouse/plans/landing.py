"""The landing job: validate downloaded archives and write the accepted ones to bronze."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit

from feedhouse import schemas
from feedhouse.functions.strict_json import is_blank
from feedhouse.functions.times import timestamp_literal
from feedhouse.operators.contract import validate_lines, validate_fetches
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.key_ranges import filter_by_key_ranges
from feedhouse.operators.quality import QualityError
from feedhouse.operators.versions import DeduplicationRule
from feedhouse.sources import bronze
from feedhouse.sources.tables import StagedWrite, Table

log = logging.getLogger(__name__)

FIRST_FETCH = DeduplicationRule("archive_hour", ("fetched_at", "fetch_id"), F.min)
LAST_FETCH = DeduplicationRule("archive_hour", ("fetched_at", "fetch_id"), F.max)


class BadFilesError(QualityError):
    """Raised when some files could not be landed. All other files were still landed."""


@dataclass(frozen=True)
class LandingSummary:
    """Counts of new fetches by verdict, and the number of valid lines in the accepted ones."""

    accepted: int = 0
    rejected: int = 0
    failed: int = 0
    not_available: int = 0
    valid_lines: int = 0

    def enforce(self) -> None:
        """Raise :class:`BadFilesError` if a file was rejected or failed. A 404 is not a failure."""
        if self.rejected or self.failed:
            raise BadFilesError(
                f"{self.rejected} files were rejected and {self.failed} failed; the ledger says why"
            )


def ledger_table(spark: SparkSession, bronze_path: str) -> Table:
    """Return the ledger of verdicts for all processed fetches. It is hidden from bronze readers."""
    return Table(spark, f"{bronze_path}/_ledger/fetches", schemas.FETCH_VERDICTS)


def land(
    fetches: DataFrame,
    lines: DataFrame,
    bronze_path: str,
    hours: Collection[datetime] | None = None,
    on_written: Callable[[], object] = lambda: None,
) -> LandingSummary:
    """Write each hour's latest accepted file to its partition, optionally limited to ``hours``.

    Only fetches not yet in the ledger are validated. A partition is overwritten only if its latest
    accepted fetch is new, so a 404, a failed download, a rejected file or an older copy leaves it
    unchanged. The ledger is committed last, after ``on_written`` is called, so retrying an
    interrupted run lands the same hours again.
    """
    ledger = ledger_table(fetches.sparkSession, bronze_path)
    if hours is not None:
        fetches = fetches.filter(
            col("archive_hour").isin([timestamp_literal(hour) for hour in hours])
        )
    processed_fetches = ledger.recovered_rows()
    fetches = fetches.join(processed_fetches, "fetch_id", "left_anti")
    lines = filter_by_key_ranges(lines, fetches, "fetch_id")

    with StagedWrite(ledger) as staged_write:
        new_lines = lookup_join(lines, fetches, "fetch_id", "left_semi")
        verdicts = staged_write.draft.append(
            validate_fetches(fetches, new_lines)
        ).read()
        summary = _summarize_verdicts(verdicts)
        if summary.accepted:
            accepted = verdicts.unionByName(processed_fetches).filter(
                col("verdict") == "accepted"
            )
            new_files = LAST_FETCH.choose(accepted).join(
                processed_fetches, "fetch_id", "left_anti"
            )
            bronze.replace_hours(_get_file_lines(new_files, lines), bronze_path)
        on_written()
        staged_write.commit()

    level = logging.WARNING if summary.rejected or summary.failed else logging.INFO
    log.log(
        level, "Landed in %s: %s; verdicts are in %s", bronze_path, summary, ledger.path
    )
    return summary


def read_landed_lines(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read the non-blank bronze lines with their date partition columns and ``hour_key``."""
    hour_key = format_string("%04d-%02d-%02d-%02d", "year", "month", "day", "hour")
    lines = bronze.read_lines(spark, bronze_path).filter(~is_blank(col("raw_line")))
    return lines.select("year", "month", "day", hour_key.alias("hour_key"), "raw_line")


def split_lines(lines: DataFrame, path: str) -> Table:
    """Write each line to the ``outcome=accepted`` or ``outcome=quarantined`` partition of ``path``.

    This is the lenient alternative to :func:`land`: an invalid line does not reject its whole file.
    """
    table = Table(lines.sparkSession, path, schemas.CHECKED_LINES, "outcome")
    return table.overwrite(validate_lines(lines), rebalance=False)


def _get_file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's lines. An empty file yields one blank line so it still overwrites its hour."""
    non_blank_lines = lookup_join(
        lines.filter(~is_blank(col("raw_line"))),
        files.select("fetch_id", "archive_hour"),
        "fetch_id",
    )
    placeholder_lines = files.filter(col("valid_lines") == 0).select(
        "archive_hour", lit("")
    )
    return non_blank_lines.select("archive_hour", "raw_line").union(placeholder_lines)


def _summarize_verdicts(verdicts: DataFrame) -> LandingSummary:
    totals = verdicts.groupBy("verdict").agg(count("*"), F.sum("valid_lines")).collect()
    return LandingSummary(
        **{verdict: fetch_count for verdict, fetch_count, _ in totals},
        valid_lines=sum(
            line_count for verdict, _, line_count in totals if verdict == "accepted"
        ),
    )
