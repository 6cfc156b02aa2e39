"""The end-to-end scheduled job: land archives, refresh silver, load the warehouse and update gold."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from feedhouse.functions.times import timestamp_literal
from feedhouse.plans import gold
from feedhouse.plans.gold import Lookback
from feedhouse.plans.lakehouse import Lakehouse
from feedhouse.plans.landing import LandingSummary, land, read_landed_lines
from feedhouse.plans.silver import refresh_silver
from feedhouse.plans.warehouse_load import copy_to_warehouse
from feedhouse.sources.tables import Table

log = logging.getLogger(__name__)


class Copy(NamedTuple):
    """The warehouse source table and the load timestamp for the rows a run copies into it."""

    source: Table
    loaded_at: datetime


def run_all(
    fetches: DataFrame,
    lines: DataFrame,
    lakehouse: Lakehouse,
    lookback: Lookback | None = None,
    *,
    update_silver: Callable[[str, Table], object] = refresh_silver,
    copy: Copy | None = None,
    on_step: Callable[[str], object] = partial(log.info, "Finished step %s"),
) -> LandingSummary:
    """Run the pipeline stages sequentially.

    A failure aborts the run. Every stage is idempotent, so recover by rerunning on the same
    directories. Bad files do not abort the run; call ``enforce()`` on the result to raise for them.
    ``update_silver`` takes the bronze path and the silver table. If ``copy`` is given, gold reads
    the warehouse source instead of silver. ``on_step`` is called with each completed step's name.
    """
    silver = lakehouse.silver
    warehouse = lakehouse.warehouse
    summary = land(
        fetches, lines, lakehouse.bronze_path, on_written=partial(on_step, "hours")
    )
    on_step("ledger")
    update_silver(lakehouse.bronze_path, silver)
    on_step("silver")
    if copy:
        copy_to_warehouse(silver.read(), copy.source, copy.loaded_at)
        on_step("source")
    events = copy.source.read() if copy else silver.read()
    gold.update_staging(events, warehouse.staging, lookback, by_day=True)
    on_step("staging")
    gold.update_star_schema(warehouse.staging.read(), warehouse, lookback)
    on_step("star")
    return summary


def get_fetches_as_of(fetches: DataFrame, run_time: datetime) -> DataFrame:
    """Return the download attempts made at or before ``run_time``."""
    return fetches.filter(col("fetched_at") <= timestamp_literal(run_time))


def count_rows_by_layer(lakehouse: Lakehouse) -> DataFrame:
    """Return the ``row_count`` of each stored ``layer``."""
    layers = {
        "bronze": read_landed_lines(lakehouse.spark, lakehouse.bronze_path),
        "silver": lakehouse.silver.read(),
        **lakehouse.warehouse.relations(),
    }
    row_counts = (
        df.select(lit(layer).alias("layer"), count("*").alias("row_count"))
        for layer, df in layers.items()
    )
    return reduce(DataFrame.union, row_counts)
