"""Full table snapshots for external tools, in any format the session supports.

Snapshots are always overwritten, never merged into. Unlike lake tables, they can therefore use a
format with its own transaction log, such as ``delta``, if that format is installed.
"""

from pyspark.sql import DataFrame


def replace_snapshot(
    df: DataFrame, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite the snapshot at ``path`` and read it back."""
    df.write.save(path, table_format, "overwrite")
    return df.sparkSession.read.load(path, table_format)
