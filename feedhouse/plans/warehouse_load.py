"""Load silver into a warehouse that maintains its own source table.

The gold job can read either table. This load is for warehouses that also hold events from other
sources, or that need a load timestamp for each row.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, struct, when, xxhash64

from feedhouse import schemas
from feedhouse.functions.times import timestamp_literal
from feedhouse.operators.merge import delete_insert, read_matching_rows
from feedhouse.sources.tables import Partition, Table
from feedhouse.sources.workspace import ScratchSpace

_DAY_DIGESTS_SCHEMA = schemas.columns(
    event_date=schemas.DATE, events=schemas.LONG, digest=schemas.LONG
)


def copy_to_warehouse(
    silver: DataFrame, target: Table, loaded_at: datetime
) -> set[Partition]:
    """Upsert silver into the warehouse table, one row per silver id, and return the days compared.

    An id already stored once with the same values keeps its ``loaded_at``, and ids not in silver are
    left as is. Silver is scanned to compute a checksum per day, and only the days that changed since
    the last load are joined.
    """
    checksum_table = Table(
        target.spark, f"{target.path}/_copied/days", _DAY_DIGESTS_SCHEMA
    )
    event = struct(*schemas.FLAT_EVENT.names)
    checksum_aggs = count("*").alias("events"), bit_xor(xxhash64(event)).alias("digest")
    with ScratchSpace(target.spark) as scratch:
        checksums = scratch.keep(silver.groupBy("event_date").agg(*checksum_aggs))
        changed_days = target.partitions_of(
            checksums.exceptAll(checksum_table.recovered_rows())
        )
        incoming = silver.filter(target.in_partitions(changed_days))
        existing = read_matching_rows(target, incoming, "id").groupBy("id")
        existing = existing.agg(when(count("*") == 1, F.min(event)).alias("held"))
        changed = incoming.join(existing, "id", "left").filter(
            ~col("held").eqNullSafe(event)
        )
        delete_insert(
            target, changed.withColumn("loaded_at", timestamp_literal(loaded_at)), "id"
        )
        checksum_table.overwrite(checksums)
    return changed_days
