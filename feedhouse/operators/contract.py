"""The raw data contract that each line of an archive file must satisfy before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    is_variant_null,
    lit,
    struct,
    when,
)

from feedhouse import schemas
from feedhouse.functions.evaluation import compute_once
from feedhouse.functions.strict_json import (
    is_blank,
    is_object,
    is_string,
    member,
    parse_json,
)

# Required keys and their JSON type checks, in validation order.
# Extra keys are allowed, and timestamp format validation is left to the silver job.
REQUIRED_KEYS = {
    "id": is_string,
    "type": is_string,
    "actor": is_object,
    "repo": is_object,
    "created_at": is_string,
}

HTTP_OK = 200
HTTP_NOT_FOUND = 404


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest as JSON."""
    return parse_json(lines.filter(~is_blank(col("raw_line"))), "raw_line")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each non-blank line, adding its ``outcome`` and, if quarantined, the reason.

    ``violation`` is ``invalid_json``, ``not_object``, ``missing_key`` or ``wrong_type``; for the
    last two, ``field`` names the first key that fails.
    """
    validated_df = compute_once(parse_lines(lines), breach=_first_violation())
    outcome = when(col("breach").isNull(), "accepted").otherwise("quarantined")
    return validated_df.select(*lines.columns, "breach.*", outcome.alias("outcome"))


def parse_valid_records(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse lines that satisfy the contract into bronze records and drop the rest."""
    valid_df = parse_lines(lines).filter(_first_violation().isNull())
    record_cols = [
        member(field.name, as_type=field.dataType.simpleString()).alias(field.name)
        for field in schemas.BRONZE_RECORD
    ]
    return valid_df.select(*record_cols, *passthrough_cols)


def extract_required_values(lines: DataFrame) -> DataFrame:
    """Extract the value of each required key from non-blank lines, regardless of its type.

    A value is null if it is absent or JSON null, or if the line is not exactly one JSON object.
    """
    values = [
        when(col("is_json") & ~is_variant_null(member(key)), member(key)).alias(key)
        for key in REQUIRED_KEYS
    ]
    return parse_lines(lines).select(*values)


def validate_fetches(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign each download attempt a ``verdict`` and count its valid and invalid lines.

    A file with any invalid line is ``rejected``, with ``violation`` and ``field`` from the first.
    A 404 is ``not_available``, which only means that the hour is not published yet. No response or
    any other status is ``failed``, with the optional ``failure`` column used as the violation.
    """
    is_invalid = col("violation").isNotNull()
    line_count = col("lines")
    first_violation = struct("first_invalid_line_no", "violation", "field")
    counts = (
        validate_lines(lines)
        .groupBy("fetch_id", "violation", "field")
        .agg(count("*").alias("lines"), F.min("line_no").alias("first_invalid_line_no"))
        .groupBy("fetch_id")
        .agg(
            F.sum(when(~is_invalid, line_count)).alias("valid_lines"),
            F.sum(when(is_invalid, line_count)).alias("invalid_lines"),
            F.min(when(is_invalid, first_violation)).alias("breach"),
        )
        .select("fetch_id", "valid_lines", "invalid_lines", "breach.*")
    )
    failure = col("failure") if "failure" in fetches.columns else lit(None)
    status = col("http_status")
    verdict = (
        when(status == HTTP_NOT_FOUND, "not_available")
        .when(~status.eqNullSafe(HTTP_OK), "failed")
        .when(col("invalid_lines") > 0, "rejected")
        .otherwise("accepted")
    )
    return (
        fetches.join(counts, "fetch_id", "left")
        .fillna(0, ["valid_lines", "invalid_lines"])
        .withColumns({"violation": coalesce(failure, "violation"), "verdict": verdict})
        .drop("failure")
    )


def _first_violation() -> Column:
    """Return a parsed line's first (``violation``, ``field``), or null if the line is valid."""

    def build_violation(violation: Column | str, field: str | None = None) -> Column:
        return struct(
            lit(violation).alias("violation"), lit(field).cast("string").alias("field")
        )

    result = when(~col("is_json"), build_violation("invalid_json"))
    result = result.when(~is_object(member()), build_violation("not_object"))
    for key, has_expected_type in REQUIRED_KEYS.items():
        value = member(key)
        violation = when(value.isNull(), "missing_key").otherwise("wrong_type")
        result = result.when(~has_expected_type(value), build_violation(violation, key))
    return result
