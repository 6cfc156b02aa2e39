"""Segment accounts by their distribution of event categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from feedhouse.functions.event_types import CATEGORIES, category_of
from feedhouse.sources.workspace import materialize

_SHARE_COLUMNS = {category: f"{category.lower()}_share" for category in CATEGORIES}


def compute_category_shares(events: DataFrame) -> DataFrame:
    """Compute each account's share of events per category."""
    valid_events = events.dropna(subset=["actor_login", "type"])
    valid_events = valid_events.withColumn("category", category_of(col("type")))
    share_exprs = [
        (count_if(col("category") == category) / count("*")).alias(share_col)
        for category, share_col in _SHARE_COLUMNS.items()
    ]
    return valid_events.groupBy("actor_login").agg(*share_exprs)


def segment_accounts(
    events: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each account a k-means ``segment``. Identical category shares get the same segment."""
    shares = materialize(compute_category_shares(events))
    if shares.isEmpty():
        return shares.withColumn("segment", lit(0))

    assembled = VectorAssembler(
        inputCols=[*_SHARE_COLUMNS.values()], outputCol="features"
    ).transform(shares)
    # Use the row solver: the block solver fails with fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=50, solver="row", predictionCol="segment"
    )
    return k_means.fit(assembled).transform(assembled).drop("features")
