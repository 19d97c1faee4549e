"""Session settings the plans are designed for.

The plans rely on adaptive query execution: it coalesces small shuffle
partitions, splits skewed join partitions at run time, and turns a
sort-merge join into a broadcast join only after measuring that the smaller
side really is small.  Joins are never forced to broadcast by a hint.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Largest measured side Spark may broadcast in a join (bytes).
BROADCAST_THRESHOLD = 64 * 1024 * 1024


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Spark settings for the recommendation jobs.

    ``shuffle_partitions`` is the initial partition count of each shuffle;
    size it so a partition of the pair aggregation fits in executor memory
    (about 100-200 MB each), adaptive execution merges the small ones.
    """
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_THRESHOLD),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_THRESHOLD),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    }


def build_session(app_name: str = "cobuy", master: str | None = None, shuffle_partitions: int = 200) -> SparkSession:
    """A session with ``recommended_conf``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
