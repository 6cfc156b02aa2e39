"""Tests for raw data contract validation. The corrupted lines are synthetic."""

import json
import random

from feedhouse.operators import contract
from tests.comparison import collect_row_counts
from tests.samples import make_archive_tables, make_dataframe, make_archive_line

VALID_LINE = make_archive_line("1")
ACCEPTED = (None, None)
INVALID_JSON = ("invalid_json", None)


def get_violations(spark, lines):
    validated_df = contract.validate_lines(
        make_dataframe(spark, "raw_line string", [(line,) for line in lines])
    )
    return {row.raw_line: (row.violation, row.field) for row in validated_df.collect()}


def append_json_member(member):
    return f"{VALID_LINE[:-1]}, {member}}}"


def get_reference_violation(line):
    try:
        value = json.loads(line)
    except ValueError:
        return INVALID_JSON
    if not isinstance(value, dict):
        return ("not_object", None)
    required_types = {
        "id": str,
        "type": str,
        "actor": dict,
        "repo": dict,
        "created_at": str,
    }
    for key, expected_type in required_types.items():
        if not isinstance(value.get(key), expected_type):
            return ("wrong_type" if key in value else "missing_key", key)
    return ACCEPTED


def test_line_must_be_exactly_one_strict_json_value(spark):
    lines = [
        VALID_LINE + VALID_LINE,
        f"{VALID_LINE},{VALID_LINE}",
        f"{VALID_LINE},1]",
        f"{VALID_LINE}]",
        f"{VALID_LINE} x",
    ]
    lines += [
        VALID_LINE.replace('"', "'"),
        append_json_member(""),
        "<html>",
        f"{VALID_LINE} // note",
        ",",
    ]
    lines += [
        append_json_member(f'"n": {number}')
        for number in ("NaN", "Infinity", "01", "1.", "+1")
    ]
    lines += [
        append_json_member('"s": "\t"'),
        append_json_member('"s": "\\x"'),
        "\xa0",
        VALID_LINE[:-1],
    ]
    assert get_violations(spark, lines) == dict.fromkeys(lines, INVALID_JSON)


def test_non_object_values_are_rejected(spark):
    lines = ["[]", f"[{VALID_LINE}]", "7", '"text"', "null", "true"]
    assert get_violations(spark, lines) == dict.fromkeys(lines, ("not_object", None))


def test_first_invalid_key_is_reported(spark):
    expected = {
        "{}": ("missing_key", "id"),
        '{"ID": "1"}': ("missing_key", "id"),
        '{"id": 1}': ("wrong_type", "id"),
        '{"id": "1", "type": null}': ("wrong_type", "type"),
        '{"id": "1", "type": "", "actor": "{}"}': ("wrong_type", "actor"),
        '{"id": "1", "type": "", "actor": {}, "repo": []}': ("wrong_type", "repo"),
        '{"id": "1", "type": "", "actor": {}, "repo": {}}': (
            "missing_key",
            "created_at",
        ),
        '{"id": "", "type": "", "actor": {}, "repo": {}, "created_at": "x"}': ACCEPTED,
    }
    assert get_violations(spark, expected) == expected


def test_duplicate_key_uses_last_value(spark):
    expected = {
        append_json_member('"repo": null'): ("wrong_type", "repo"),
        '{"id": 7,' + VALID_LINE[1:]: ACCEPTED,
    }
    assert get_violations(spark, expected) == expected


def test_whitespace_escapes_and_extra_keys_are_accepted(spark):
    lines = [
        f" \t{VALID_LINE}\r",
        VALID_LINE.replace('"type"', '"\\u0074ype"'),
        append_json_member('"n": 1e999'),
    ]
    lines.append(append_json_member(f'"payload": "{"long " * 100_000}"'))
    assert get_violations(spark, lines) == dict.fromkeys(lines, ACCEPTED)


def test_blank_lines_are_skipped(spark):
    assert get_violations(spark, ["", " ", "\t\r\f\v"]) == {}


def test_validation_matches_python_parser_on_fuzzed_lines(spark):
    rng = random.Random(1)
    lines = set()
    for _ in range(2000):
        position = rng.randrange(len(VALID_LINE))
        inserted = rng.choice([*'{}[]",:\\ 0ex', ""])
        lines.add(
            VALID_LINE[:position] + inserted + VALID_LINE[position + rng.randrange(3) :]
        )
    assert get_violations(spark, lines) == {
        line: get_reference_violation(line) for line in lines
    }


def test_validate_fetches_reports_verdicts_and_line_counts(spark):
    fetches_df, lines_df = make_archive_tables(
        spark,
        (1, "22 10:00", "22 11:05", 200, [VALID_LINE, "", VALID_LINE]),
        (2, "22 10:00", "22 11:06", 200, [VALID_LINE, "", "[]", "{"]),
        (3, "22 10:00", "22 11:07", 200, []),
        (4, "22 10:00", "22 11:08", 404, []),
        (5, "22 10:00", "22 11:09", 500, [VALID_LINE]),
        (6, "22 10:00", "22 11:10", None, []),
    )
    columns = (
        "fetch_id",
        "verdict",
        "valid_lines",
        "invalid_lines",
        "first_invalid_line_no",
    )
    assert set(
        collect_row_counts(contract.validate_fetches(fetches_df, lines_df), *columns)
    ) == {
        (1, "accepted", 2, 0, None),
        (2, "rejected", 1, 2, 3),
        (3, "accepted", 0, 0, None),
        (4, "not_available", 0, 0, None),
        (5, "failed", 1, 0, None),
        (6, "failed", 0, 0, None),
    }
