"""End-to-end tests for the scheduled hourly job. The corrupted line is synthetic."""

from pathlib import Path

import pytest

from feedhouse.operators.quality import QualityError
from feedhouse.plans import hourly_run, landing, queries
from feedhouse.plans.gold import Lookback
from feedhouse.plans.lakehouse import Lakehouse
from feedhouse.sources.tables import Table
from tests.comparison import collect_row_counts
from tests.samples import Stop, make_archive_tables, at, make_archive_line, write_gzip

LOOKBACK = Lookback(at("22 13:10"))
OLD_LINE = make_archive_line("old", "2024-06-01T10:00:00Z", "bo")
FETCHES = [
    (1, "01 10:00", "01 11:05", 200, [OLD_LINE]),
    (2, "22 12:00", "22 13:05", 200, [make_archive_line("new")]),
]


def snapshot_tables(lakehouse):
    tables = {"silver": lakehouse.silver, **lakehouse.warehouse.tables()}
    return {name: collect_row_counts(table.read()) for name, table in tables.items()}


def get_fact_ids(lakehouse):
    return sorted(row.event_id for row in lakehouse.warehouse.facts.read().collect())


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(spark, f"{tmp_path}/lake")


def test_retries_after_failure_in_each_stage_match_uninterrupted_run(
    spark, lakehouse, tmp_path, monkeypatch
):
    baseline = Lakehouse(spark, f"{tmp_path}/undisturbed")
    hourly_run.run_all(*make_archive_tables(spark, *FETCHES), baseline, LOOKBACK)

    failure_paths = [
        "/lake/silver",
        "/lake/staging",
        "/lake/gold/dim_repos",
        "/lake/gold/fact_events",
    ]
    original_write = Table._write

    def simulate_partial_write(table, df, *args, **kwargs):
        if not failure_paths or failure_paths[0] not in table.path:
            return original_write(table, df, *args, **kwargs)
        del failure_paths[0]
        df.limit(1).write.parquet(table.path, "overwrite", table.partition_by)
        Path(table.path, "_SUCCESS").unlink()
        raise Stop

    monkeypatch.setattr(Table, "_write", simulate_partial_write)
    while failure_paths:
        with pytest.raises(Stop):
            hourly_run.run_all(
                *make_archive_tables(spark, *FETCHES), lakehouse, LOOKBACK
            )
    hourly_run.run_all(*make_archive_tables(spark, *FETCHES), lakehouse, LOOKBACK)

    assert get_fact_ids(lakehouse) == ["new", "old"]
    assert snapshot_tables(lakehouse) == snapshot_tables(baseline)


def test_failed_quality_gate_aborts_run(spark, lakehouse, tmp_path):
    write_gzip(
        tmp_path / "lake/bronze/year=2024/month=6/day=2/hour=1/stray.json.gz", "<html>"
    )
    with pytest.raises(QualityError, match="bronze gate"):
        hourly_run.run_all(*make_archive_tables(spark, *FETCHES), lakehouse, LOOKBACK)
    assert not lakehouse.silver.exists()
    assert not lakehouse.warehouse.staging.exists()


def test_restart_simulation_first_fails_between_landing_and_ledger_write(
    spark, data_dir, monkeypatch
):
    original_run_all, states = hourly_run.run_all, []

    def run_and_record_state(fetches, lines, lakehouse, *args, **kwargs):
        try:
            original_run_all(fetches, lines, lakehouse, *args, **kwargs)
        finally:
            ledger = landing.ledger_table(spark, lakehouse.bronze_path)
            tables = ledger, lakehouse.warehouse.staging, lakehouse.warehouse.facts
            landed_count = landing.read_landed_lines(
                spark, lakehouse.bronze_path
            ).count()
            states.append((landed_count, [table.exists() for table in tables]))

    monkeypatch.setattr(hourly_run, "run_all", run_and_record_state)
    queries.archive_to_gold_restart(spark, data_dir)
    landed_counts, tables_exist = zip(*states)
    assert 0 < landed_counts[0] < landed_counts[1] == landed_counts[2]
    assert tables_exist == (
        [False, False, False],
        [True, True, False],
        [True, True, True],
    )
