"""DataFrame size estimation and broadcast hints. Sizes are Spark optimizer estimates derived from file sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_THRESHOLD_KEY = "spark.tallymill.lookupBytes"
_DEFAULT_BROADCAST_THRESHOLD_BYTES = 16 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast a lookup table within the size threshold, to avoid shuffling on skewed, low-cardinality join keys.

    Above the threshold, the join shuffles and adaptive query execution splits the skewed partitions.
    """
    threshold_bytes = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_THRESHOLD_BYTES)
        )
    )
    return (
        F.broadcast(lookup_df)
        if estimate_size_bytes(lookup_df) <= threshold_bytes
        else lookup_df
    )
