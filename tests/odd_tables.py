"""Generate small input tables full of edge cases: nulls, duplicates, ties and boundary timestamps.

All rows, including the corrupted lines, are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from feedhouse.functions.event_types import SILVER_TYPES
from feedhouse.sources.inputs import INPUT_SCHEMAS
from tests.samples import make_arrow_table, at

_TYPES = [
    *SILVER_TYPES,
    "PushEvent",
    "IssuesEvent",
    "PullRequestEvent",
    "PullRequestEvent",
]
_EDGE_CASE_TYPES = ["WatchEvent", "pushevent", "PushEvent ", ""]
_LOGINS = [
    "ann",
    " Ann ",
    "bo",
    "\tbo",
    "cy",
    "di",
    "Éva",
    "森",
    "ci[bot]",
    "X[BOT]",
    "",
    None,
]
_REPOS = [
    "ann/app",
    "Ann/App ",
    "ann/lib",
    "org/a",
    "org/b/c",
    "org",
    "/",
    "ann",
    "Ж/я",
    "",
    None,
]
_START_TIMES = [
    datetime(2023, 12, 31, 23),
    datetime(2024, 5, 29, 23),
    *(at(f"{day:02} 23:00") for day in (2, 9, 10, 12, 14, 20, 21)),
    *(at(f"22 {hour:02}:00") for hour in (6, 10, 11, 12)),
]
_TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 10, 15, 30, 40, 60, 70, 100)
]
_TIME_JITTERS = [timedelta(0)] * 4 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
]


def write_input_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet, leaving those missing from ``tables`` empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class EdgeCaseRowGenerator(random.Random):
    """Generate random rows from low-cardinality values to force key collisions and ties."""

    def tables(self) -> dict[str, list[tuple]]:
        fetches = [self._fetch(fetch_id) for fetch_id in range(40)]
        non_null_logins = [login for login in _LOGINS if login is not None]
        return {
            "archive_fetches": fetches,
            # The last file has no matching row in archive_fetches.
            "archive_lines": [
                row for fetch_id in range(41) for row in self._file(fetch_id)
            ],
            "bronze_events": self._with_copies(
                [self._bronze_event() for _ in range(500)]
            ),
            "warehouse_events": self._with_copies(
                [self._loaded_event() for _ in range(500)]
            ),
            "stored_staging": self._with_copies(
                [self._staged_event() for _ in range(150)]
            ),
            "stored_facts": self._with_copies([self._fact() for _ in range(150)]),
            "stored_actors": [(login,) for login in self.choices(_LOGINS, k=12)],
            "stored_repos": [(name,) for name in self.choices(_REPOS, k=12)],
            "account_labels": [
                (login, self.random() < 0.5, date(2024, 6, self.choice([1, 14, 15])))
                for login in non_null_logins
            ],
        }

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def _or_null(self, value):
        return None if self.random() < 0.1 else value

    def _id(self) -> str:
        return str(self.randrange(200))

    def _type(self) -> str:
        return self.choice(_TYPES if self.random() < 0.85 else _EDGE_CASE_TYPES)

    def _time(self) -> datetime:
        return (
            self.choice(_START_TIMES)
            + self.choice(_TIME_OFFSETS)
            + self.choice(_TIME_JITTERS)
        )

    def _time_text(self) -> str:
        if self.random() < 0.1:
            return self.choice(
                ["", "soon", "22/06/2024 12:00", "2024-06-31T00:00:00Z", "2024"]
            )
        tz_suffix = self.choice(["Z", "Z", "", "+05:30", "-07:00"])
        return self._time().isoformat(self.choice("TT ")) + tz_suffix

    def _payload(self) -> dict:
        commit = {"sha": self.choice(["a1", None]), "message": 'fix "it"\n\\ 🙂'}
        number = self.choice([1, 1, 2, "3", 4.5, None])
        return {
            "ref": self.choice(["main", None]),
            "commits": self.choice([[], [commit], [commit, commit, {}], None]),
            "action": self.choice(["opened", "opened", "closed", "reopened", None]),
            "issue": {"number": number},
            "pull_request": {
                "number": number,
                "merged": self.choice([True, False, None]),
            },
            "review": {"state": self.choice(["approved", "commented"])},
        }

    def _record(self) -> dict:
        return {
            "id": self._id(),
            "type": self._type(),
            "actor": {
                "id": self._or_null(self.randrange(3)),
                "login": self.choice(_LOGINS),
            },
            "repo": {
                "id": self._or_null(self.randrange(3)),
                "name": self.choice(_REPOS),
            },
            "created_at": self._time_text(),
        }

    def _fetch(self, fetch_id: int) -> tuple:
        hour = self.choice(_START_TIMES[-7:])
        delay = timedelta(minutes=self.choice([70, 70, 130]))
        return (
            fetch_id,
            hour,
            hour + delay,
            self.choice([200, 200, 200, 200, 404, 500, None]),
        )

    def _file(self, fetch_id: int) -> list[tuple]:
        valid_lines = [
            json.dumps(
                {**self._record(), "payload": self._payload()}, ensure_ascii=bool(i % 2)
            )
            for i in range(self.choice([0, 20, 30, 40]))
        ]
        lines = [*valid_lines, *valid_lines[:1], "", " \t"]
        if valid_lines:
            lines.append(' {"type": 7, ' + valid_lines[1][1:] + "\r")
        if valid_lines and self.random() < 0.3:
            line = valid_lines[0]
            corrupt_lines = [
                line[:50],
                line + line,
                f"[{line}]",
                line.replace('"', "'"),
                "<html>",
                "7",
            ]
            lines += [
                *self.sample(corrupt_lines, 2),
                "null",
                "{}",
                line[:-1] + ', "repo": null}',
            ]
        self.shuffle(lines)
        return [(fetch_id, 2 * i, line) for i, line in enumerate(lines)]

    def _bronze_event(self) -> tuple:
        payload = json.dumps(self._payload())
        payload = self.choice(
            [payload] * 8 + [None, "[]", payload[:60], payload + " and more"]
        )
        return (*self._record().values(), None, payload, self.choice(_START_TIMES[1:]))

    def _flat_event(self) -> tuple:
        event_id, event_type, created_at = map(
            self._or_null, (self._id(), self._type(), self._time())
        )
        return (
            event_id,
            event_type,
            self.choice(_LOGINS),
            self.choice(_REPOS),
            created_at,
        )

    def _loaded_event(self) -> tuple:
        row = self._flat_event()
        delay = timedelta(minutes=self.choice([-90, 0, 10, 70, 120, 6000]))
        return (*row, (row[-1] or self._time()) + delay)

    def _staged_event(self) -> tuple:
        row = self._flat_event()
        timestamp = row[-1] if row[-1] and self.random() < 0.8 else self._time()
        hour = timestamp.replace(minute=0, second=0, microsecond=0)
        return (*row, self._or_null(timestamp.date()), self._or_null(hour))

    def _fact(self) -> tuple:
        event_id, event_type, login, repo, *time_fields = self._staged_event()
        return (
            event_id,
            login,
            event_type,
            self.choice(["Code", "PR", "Other", None]),
            repo,
            *time_fields,
        )
